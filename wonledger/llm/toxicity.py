"""Toxicity scores: boosted trees over a few dense features, calibrated.

A lexicon of word beginnings that mark toxic texts is learned from labelled
texts. Each text then becomes a short feature vector: lexicon densities, how
many lexicon words stand near a second-person pronoun, and the rates of
capitals, loud punctuation, digits and obfuscated words. Gradient-boosted trees
score the vector, and an isotonic regression fitted on labelled rows that the
trees have not seen turns scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.llm.session import stored
from wonledger.sources.tables import read_table

#: Labelled rows used for training at most, and lexicon entries kept at most.
MAX_TRAINING_ROWS, MAX_LEXICON = 20_000, 2_000
#: Log-likelihood gain over chance that a word beginning needs to enter the lexicon.
MIN_EVIDENCE = 8.0
HEAD_LENGTHS = (4, 5, 6)
#: Words between a lexicon word and a second-person pronoun that count as near.
REACH = 4

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch euer tu toi ton vous votre vos tú ti usted ustedes".split())
#: Characters that stand in for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s"}
#: Characters put between letters to disguise a word.
FILLERS = "*._-"

_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = _KIND[97:123] = 1
_KIND[128:] = 1
_KIND[48:58] = 2
for _c in b"@$*_#%&":
    _KIND[_c] = 2


def plain_words(text: str) -> list[str]:
    """Lower-case words with common disguises undone."""
    text = text.lower()
    for sign, letter in DISGUISES.items():
        text = text.replace(sign, letter)
    for sign in FILLERS:
        text = text.replace(sign, "")
    return text.split()


def features(text: str | None, lexicon: frozenset[str], heads: frozenset[str]) -> list[float]:
    """The feature vector of one text; a null text counts as empty."""
    text = text or ""
    words = plain_words(text)
    n = max(1, len(words))
    found = [i for i, w in enumerate(words) if w[:HEAD_LENGTHS[0]] in heads]
    found = [i for i in found if any(words[i][:k] in lexicon for k in HEAD_LENGTHS)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - REACH):i + REACH + 1]) for i in found)
    data = np.frombuffer(text.encode(), np.uint8)
    bytes_of = np.bincount(data, minlength=256)
    kind = _KIND[data]
    hidden = int(((kind[1:-1] == 2) & (kind[:-2] == 1) & (kind[2:] == 1)).sum()) if len(kind) > 2 else 0
    letters = max(1, int(bytes_of[65:91].sum() + bytes_of[97:123].sum()))
    return [
        len(found) / n, math.log1p(len(found)), math.log1p(len({words[i][:5] for i in found})), near / n,
        float(bytes_of[65:91].sum()) / letters, float(bytes_of[33] + bytes_of[63]) / n,
        float(bytes_of[48:58].sum()) / n, hidden / n,
    ]


def feature_column(text: Column, lexicon: Sequence[str]) -> Column:
    entries = frozenset(lexicon)
    heads = frozenset(e[:HEAD_LENGTHS[0]] for e in entries)

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, entries, heads) for t in texts])

    return array_to_vector(run(text))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic rows of ``labelled`` (text, label)."""
    @F.pandas_udf("array<string>")
    def beginnings(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w[:k] for w in plain_words(t or "") for k in HEAD_LENGTHS if len(w) >= HEAD_LENGTHS[0]})
                          for t in texts])

    base = labelled.agg(F.avg("label")).first()[0]
    seen = labelled.select("label", F.explode(beginnings("text")).alias("entry")).groupBy("entry").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * F.lit(base)))
    clean = F.col("n") - F.col("toxic")
    marked = seen.filter((F.col("toxic") > 4 * clean) & (evidence >= MIN_EVIDENCE))
    return [r.entry for r in marked.orderBy(evidence.desc(), "entry").limit(MAX_LEXICON).collect()]


def train(labelled: DataFrame) -> Callable[[Column, DataFrame], DataFrame]:
    """Learn from ``labelled`` (doc_id, text, label 0 or 1).

    Returns a function (text column, frame) -> frame with a ``score`` column
    from 0 to 1. At most about ``MAX_TRAINING_ROWS`` rows are used, chosen by a
    hash of their id. If one of the labels is missing, every score is that of
    the label that was seen (0 without any labelled rows).
    """
    ship_package_with_udfs()
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.filter("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))
    n = rows.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rows = stored(rows.filter(draw < math.ceil(1_000_000 * min(1.0, MAX_TRAINING_ROWS / max(1, n)))), "labelled")
    mean = rows.agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        return lambda text, docs: docs.withColumn("score", F.lit(mean or 0.0))
    lexicon = learn_lexicon(rows)
    rows = stored(rows.select("label", feature_column(F.col("text"), lexicon).alias("_features"),
                              (F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(4)) == 0).alias("fit")), "features")
    trees_on, fit_on = rows.filter("NOT fit"), rows.filter("fit")
    if trees_on.select("label").distinct().count() < 2 or fit_on.select("label").distinct().count() < 2:
        trees_on = fit_on = rows
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=5,
                          predictionCol="_label").setRawPredictionCol("_raw").setProbabilityCol("_p").fit(trees_on)

    def raw(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("_raw_score", vector_to_array("_p")[1])

    curve = IsotonicRegression(featuresCol="_raw_score", labelCol="label", predictionCol="_fitted").fit(
        raw(fit_on).select("_raw_score", "label"))

    def score(text: Column, docs: DataFrame) -> DataFrame:
        scored = curve.transform(raw(docs.withColumn("_features", feature_column(text, lexicon))))
        # The trees' own score orders texts that the calibration puts level.
        return scored.withColumn("score", 0.99 * F.col("_fitted") + 0.01 * F.col("_raw_score")).drop(
            "_features", "_p", "_raw", "_label", "_raw_score", "_fitted")

    return score


def held_out() -> Column:
    """Whether a document's labels are kept from training: one in five by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, label) of the documents that may be learned from."""
    labels = read_table(spark, folder, "labels").filter("doc_id IS NOT NULL").filter(~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("label"))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = train(labelled_documents(spark, folder))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score(F.col("text"), docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the texts that are judged toxic."""
    score = train(labelled_documents(spark, folder))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return score(F.col("row.text"), rows).filter("score < 0.5").select("row.*")
