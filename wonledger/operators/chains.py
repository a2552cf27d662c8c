"""Merchants that belong to one chain, whatever branch or spelling.

A merchant's name is its string in lower case without outer white space. A name
is a stem of every name that continues it with white space or a bracket, so
``bean harbor`` is a stem of ``bean harbor(중앙점)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger.functions.textcols import strip_space
from wonledger.operators.spend import is_spend


def merchant_chains(ledger: DataFrame) -> DataFrame:
    """One row per merchant string: its chain (the shortest name that is a stem of
    it), how many merchant strings that has, the category that most spend rows of
    the chain agree on (ties by category) and its share of these rows."""
    # Counted per merchant and category first: everything after works on distinct merchants.
    counts = ledger.groupBy("merchant", F.when(is_spend(), F.col("category")).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    merchants = counts.select("merchant").distinct().withColumn("name", strip_space(F.lower("merchant")))
    names = merchants.select("name").distinct()
    # A stem ends where white space or a bracket follows: cut there, and look each beginning up among the names.
    words = F.split("name", r"(?U)(?=[\s\x{1C}-\x{1F}(])")
    stem = F.array_join(F.slice(words, 1, F.col("length")), "")
    stems = names.select("name", F.explode(F.sequence(F.lit(1), F.size(words))).alias("length")).select("name", stem.alias("chain"))
    chains = stems.filter("chain <> '' OR name = ''").join(names.select(F.col("name").alias("chain")), "chain", "left_semi").groupBy("name").agg(
        F.min_by("chain", F.char_length("chain")).alias("chain"))
    placed = merchants.join(chains, "name").drop("name")
    sizes = placed.groupBy("chain").agg(F.count(F.lit(1)).alias("merchants"))
    agreed = counts.filter("category IS NOT NULL").join(placed, "merchant").groupBy("chain", "category").agg(F.sum("n").alias("n")).groupBy("chain").agg(
        F.min_by("category", F.struct(-F.col("n"), "category")).alias("category"), (F.max("n") / F.sum("n")).alias("share"))
    return placed.join(sizes, "chain").join(agreed, "chain", "left").select("merchant", "chain", "merchants", "category", "share")


MERCHANT_CHAINS_SQL = r"""
WITH m AS (
  SELECT DISTINCT merchant, regexp_replace(lower(merchant), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name
  FROM ledger
),
n AS (SELECT DISTINCT name FROM m),
c AS (
  SELECT a.name, arg_min(b.name, length(b.name)) AS chain FROM n a JOIN n b
    ON a.name = b.name OR (b.name <> '' AND starts_with(a.name, b.name)
       AND regexp_matches(substr(a.name, length(b.name) + 1, 1), '[\s\p{Z}\x{1c}-\x{1f}\x{85}(]'))
  GROUP BY 1
),
p AS (SELECT merchant, chain FROM m JOIN c USING (name)),
k AS (
  SELECT chain, category, count(*) AS n FROM ledger JOIN p USING (merchant)
  WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2
),
best AS (SELECT chain, arg_min(category, (-n, category)) AS category, max(n) / sum(n) AS share FROM k GROUP BY 1)
SELECT merchant, chain, count(*) OVER (PARTITION BY chain) AS merchants, category, share FROM p LEFT JOIN best USING (chain)
"""
