"""The capture gate: duplicate, stale, unreadable or accepted.

Rules, first match wins, per capture:

1. *duplicate* – its exact text (SHA-256 of the UTF-8 bytes) was logged
   before in the same account, or an earlier capture of the account (by
   ``received_at``, then ``capture_id``) carries the same text;
2. *stale* – received more than 300 s after it was taken;
3. *parse_failed* – no payment could be extracted;
4. *accepted* – otherwise; *partial* when fewer payments than anchors.

A resent stale or unreadable text is therefore a duplicate: the hash is
logged before the other checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions.lineage import ensure_checkpoint_dir
from wonledger.operators.extract import readable_count, readable_payments
from wonledger.operators.lookup import only_matching


def text_hash(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def first_sightings(valid_captures: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Per (account_id, raw_text_hash) seen in this batch: the earliest
    capture and whether the log already had the pair.

    A partial aggregate on the hash key: copies of one hot text collapse
    map-side before the shuffle. The result is checkpointed (a few bytes a
    capture), so texts are hashed once, and the log is filtered by it where the
    log is read.
    """
    ensure_checkpoint_dir(valid_captures.sparkSession)
    keys = ["account_id", "raw_text_hash"]
    firsts = valid_captures.select(
        "account_id", text_hash(F.col("raw_text")).alias("raw_text_hash"),
        F.struct("received_at", "capture_id", "captured_at").alias("first"),
    ).groupBy(*keys).agg(F.min("first").alias("first")).checkpoint()
    logged = only_matching(capture_log.select(*keys), firsts, keys).distinct().withColumn("logged", F.lit(True))
    return firsts.join(logged.hint("merge"), keys, "left").select(*keys, "first", F.coalesce("logged", F.lit(False)).alias("logged"))


def dedup_captures(valid_captures: DataFrame, firsts: DataFrame) -> DataFrame:
    """``is_duplicate`` per capture_id, and its text hash, from ``first_sightings``.

    Only the first capture of an unlogged (account, hash) is new. Those ids
    are joined back on ``capture_id`` (a unique, evenly spread key), so a
    text resent a million times never lands in one task.
    """
    new_ids = firsts.filter(~F.col("logged")).select(
        F.col("first.capture_id").alias("capture_id"), F.lit(False).alias("_dup")
    )
    return valid_captures.select(
        "capture_id", "account_id", text_hash(F.col("raw_text")).alias("raw_text_hash")
    ).join(new_ids, "capture_id", "left").select(
        "capture_id", "account_id", "raw_text_hash",
        F.coalesce("_dup", F.lit(True)).alias("is_duplicate"),
    )


def new_log_entries(firsts: DataFrame, logged_at: Column) -> DataFrame:
    """Rows to append to capture_log: each unlogged (account, hash) once,
    with the capture time of its first capture."""
    return firsts.filter(~F.col("logged")).select(
        "raw_text_hash", "account_id", F.col("first.captured_at").alias("captured_at"),
        logged_at.alias("created_at"),
    )


def delay_micros() -> Column:
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("captured_at"))


def flag_stale(valid_captures: DataFrame) -> DataFrame:
    """Arrival delay in seconds and the stale flag (delay above 300 s;
    exactly 300 s and future capture times are fresh)."""
    return valid_captures.select(
        "capture_id", "account_id",
        (delay_micros() / F.lit(1_000_000.0)).alias("delay_s"),
        (delay_micros() > F.lit(vocab.STALE_AFTER_SECONDS * 1_000_000)).alias("is_stale"),
    )


def capture_status(valid_captures: DataFrame, firsts: DataFrame,
                   keep_payments: bool = False) -> DataFrame:
    """Gate status, anchor count, payment count and partial flag per capture;
    ``firsts`` are the batch's ``first_sightings``.

    Anchors and readable payments are read from each text's block array in
    place, so the only shuffles are the hash aggregate of the duplicate check
    and the join of first sightings back on capture_id. With
    ``keep_payments`` the readable payments stay on the row as an array
    (``payments``), so later steps explode them instead of reading the text
    again (see ``extract.explode_payments``).
    """
    new_ids = firsts.filter(~F.col("logged")).select(
        F.col("first.capture_id").alias("capture_id"), F.lit(True).alias("_new")
    )
    if keep_payments:
        n_anchors, pays = readable_payments(F.col("raw_text"), F.col("captured_at"), F.col("utc_offset_s"))
        counted = valid_captures.withColumn("_a", n_anchors).withColumn("payments", pays) \
            .withColumn("_n", F.size("payments"))
    else:
        n_anchors, n_readable = readable_count(F.col("raw_text"))
        counted = valid_captures.withColumn("_a", n_anchors).withColumn("_n", n_readable)
    stale = delay_micros() > F.lit(vocab.STALE_AFTER_SECONDS * 1_000_000)
    extracted = F.col("_n")
    status = (
        F.when(F.col("_new").isNull(), F.lit(vocab.STATUS_DUPLICATE))
        .when(stale, F.lit(vocab.STATUS_STALE))
        .when(extracted == 0, F.lit(vocab.STATUS_PARSE_FAILED))
        .otherwise(F.lit(vocab.STATUS_ACCEPTED))
    )
    accepted = status == F.lit(vocab.STATUS_ACCEPTED)
    anchors = F.col("_a").cast("int")
    extra = ["payments"] if keep_payments else []
    return (
        counted.join(new_ids.hint("merge"), "capture_id", "left")
        .select(
            "capture_id", "account_id", status.alias("status"), anchors.alias("anchors"),
            F.when(accepted, extracted).otherwise(F.lit(0)).cast("int").alias("payment_count"),
            (accepted & (extracted < anchors)).alias("partial"),
            "raw_text", "received_at", "captured_at", "utc_offset_s", *extra,
        )
    )
