"""Substring joins as equi-joins.

"Which keywords occur in this text?" has no join key, and Spark would plan it as
a nested loop over both sides. Here the texts are indexed by their character
pairs, as an inverted index holds words. Every keyword is looked up by the one of
its pairs that the fewest texts have, and only those texts are compared with it.
Index rows name a text by its hash, so a text is copied once for each keyword
that may occur in it, however long it is.

Spark guesses the size of the index from the file that the texts come from, which
may be a hundred times too low, and would broadcast it. So all joins here merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(text: Column) -> Column:
    """Distinct neighbouring character pairs of a text."""
    chars = F.split(text, "")
    return F.array_distinct(F.transform(F.slice(chars, 1, F.size(chars) - 1), lambda c, k: F.concat(c, F.get(chars, k + 1))))


def contains_join(
    texts: DataFrame,
    text_col: str,
    keywords: DataFrame,
    keyword_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pairs of (text row, keyword row) where the keyword occurs in the text
    as an exact, case-sensitive substring, optionally within equal ``keys``.

    ``texts`` should be distinct on (``keys``, ``text_col``), and keywords unique
    within ``keys``; each pair is returned once. An empty keyword occurs in every
    text.
    """
    text, keyword, keys = F.col(text_col), F.col(keyword_col), list(keys)
    # Single characters are indexed too, for keywords of one character.
    terms = F.array_distinct(F.concat(_pairs(text), F.split(text, "")))
    index = texts.select(*keys, F.xxhash64(*keys, text_col).alias("_text"), F.explode(terms).alias("_term"))
    spread = index.groupBy(*keys, "_term").agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in keywords.columns if c not in (*keys, keyword_col)]
    own = F.when(F.char_length(keyword) > 1, _pairs(keyword)).otherwise(F.array(keyword))
    # Most keywords begin with a pair that no text has, and drop out before their pairs are listed.
    begun = keywords.filter(keyword != F.lit("")).withColumn("_own", own).withColumn("_term", F.coalesce(F.get("_own", F.lit(0)), F.lit(""))).join(
        spread.select(*keys, "_term").hint("merge"), [*keys, "_term"], "left_semi").drop("_term")
    # A keyword with a pair that no text has cannot occur: it has fewer rows here than pairs.
    found = begun.select("*", F.size("_own").alias("_pairs"), F.explode("_own").alias("_term")).drop("_own").join(
        spread.hint("merge"), [*keys, "_term"])
    rarest = found.groupBy(*keys, keyword_col).agg(
        F.min_by("_term", F.struct("_n", "_term")).alias("_term"), F.first("_pairs").alias("_pairs"),
        F.count(F.lit(1)).alias("_found"), F.first(F.struct(F.lit(0), *others)).alias("_row"),
    ).filter("_pairs = _found").drop("_pairs", "_found")
    maybe = rarest.join(index.hint("merge"), [*keys, "_term"]).drop("_term", *keys)
    hits = texts.withColumn("_text", F.xxhash64(*keys, text_col)).join(maybe.hint("merge"), "_text").filter(text.contains(keyword)).select(
        *texts.columns, keyword_col, *[F.col("_row")[c].alias(c) for c in others])
    empty = keywords.filter(keyword == F.lit(""))
    if keys:
        everywhere = texts.join(empty.hint("merge"), keys)
    else:
        # Keywords are unique, so at most one row is empty; it is read as a
        # scalar subquery and attached to every text without a join.
        row = empty.select(F.min(F.struct(*keywords.columns)).alias("_e")).scalar()
        everywhere = texts.select("*", row.alias("_e")).filter(F.col("_e").isNotNull()).select(
            *texts.columns, *[F.col("_e")[c].alias(c) for c in keywords.columns]
        )
    return hits.unionByName(everywhere.select(*hits.columns))
