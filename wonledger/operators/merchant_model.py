"""A merchant-name classifier learned from the ledger's confirmed categories.

Multinomial naive Bayes over character 2- and 3-grams of the merchant name,
trained and applied with joins and aggregates only:

* label of a merchant = its most frequent spend category (ties: smallest);
* training counts per (gram, category) are a partial aggregate, so a hot
  merchant or gram costs no more than a rare one;
* a merchant's score for category c is
  log P(c) + sum over its grams of log((n(g, c) + 1) / (N(c) + V)),
  computed by joining its grams to the count table (unseen grams only add
  the smoothing term, which is folded in per category).

``score`` is the posterior probability of the chosen category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.operators.spend import spend_rows

GRAM_SIZES = (2, 3)
# Share of merchants held out for evaluation: the first byte of the name's
# SHA-256 below this value (52 / 256, about 20%).
HOLDOUT_BELOW = 52


def merchant_labels(ledger: DataFrame) -> DataFrame:
    """Per merchant with spend rows: the most frequent category."""
    counts = spend_rows(ledger).groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("merchant").agg(
        F.min_by("category", F.struct((-F.col("n")).alias("k"), F.col("category"))).alias("label")
    )


def is_held_out(merchant: Column) -> Column:
    first_byte = F.conv(F.substring(F.sha2(merchant, 256), 1, 2), 16, 10).cast("int")
    return first_byte < HOLDOUT_BELOW


def grams(df: DataFrame, col: str = "merchant") -> DataFrame:
    """(merchant, gram) for every character n-gram of the name, with repeats."""
    n = F.char_length(F.col(col))
    parts = []
    for size in GRAM_SIZES:
        parts.append(
            df.select(col, F.explode(F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))).alias("_p"))
            .select(col, F.substr(F.col(col), F.col("_p"), F.lit(size)).alias("gram"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(gram counts per category, per-category log prior and log denominator)."""
    g = grams(labelled.select("merchant")).join(labelled, "merchant")
    counts = g.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n"))
    vocab_size = counts.select(F.countDistinct("gram")).scalar()
    totals = g.groupBy("label").agg(F.count(F.lit(1)).alias("tokens"))
    priors = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    docs = labelled.select(F.count(F.lit(1))).scalar()
    per_class = priors.join(totals, "label").select(
        "label",
        F.log(F.col("docs") / docs).alias("log_prior"),
        F.log(F.col("tokens") + vocab_size).alias("log_denominator"),
    )
    return counts, per_class


def predict(targets: DataFrame, counts: DataFrame, per_class: DataFrame) -> DataFrame:
    """Category and posterior probability per target merchant."""
    tg = grams(targets.select("merchant"))
    sizes = tg.groupBy("merchant").agg(F.count(F.lit(1)).alias("n_grams"))
    seen = tg.join(counts, "gram").groupBy("merchant", "label").agg(
        F.sum(F.log(F.col("n") + 1)).alias("seen")
    )
    labels = F.array(*[F.lit(c) for c in vocab.CATEGORIES])
    classes = sizes.select("merchant", "n_grams", F.explode(labels).alias("label"))
    scored = (
        classes.join(per_class, "label")
        .join(seen, ["merchant", "label"], "left")
        .select("merchant", "label",
                (F.col("log_prior") + F.coalesce("seen", F.lit(0.0))
                 - F.col("n_grams") * F.col("log_denominator")).alias("s"))
    )
    best = scored.groupBy("merchant").agg(
        F.max_by("label", "s").alias("category"),
        F.max("s").alias("top"),
        F.collect_list("s").alias("all"),
    )
    return best.select(
        "merchant", "category",
        (F.lit(1.0) / F.aggregate("all", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top")))).alias("score"),
    )


def classify_merchants_learned(ledger: DataFrame) -> DataFrame:
    """Predicted category and score for merchants never confirmed and for
    held-out merchants; trained on the other labelled merchants."""
    labels = merchant_labels(ledger).withColumn("held_out", is_held_out(F.col("merchant")))
    counts, per_class = train(labels.filter(~F.col("held_out")).select("merchant", "label"))
    all_merchants = ledger.select("merchant").distinct()
    never = all_merchants.join(labels.select("merchant"), "merchant", "left_anti")
    targets = never.unionByName(labels.filter(F.col("held_out")).select("merchant"))
    return predict(targets, counts, per_class)
