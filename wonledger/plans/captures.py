"""Runnable capture-intake jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.operators import balances, extract, gate
from wonledger.sources.captures import read_captures as read
from wonledger.sources.store import new_run_root
from wonledger.sources.tables import Tables


def valid_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(Tables(spark, base_dir).captures).valid


def read_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_captures(spark, base_dir)


def rejected_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture rows that cannot be read, with the reason and original values."""
    return read(Tables(spark, base_dir).captures).rejected


def dedup_captures(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Mark captures whose text was seen before, and log the new texts in the
    store at ``root`` (a new one if not given)."""
    valid = valid_captures(spark, base_dir)
    t = Tables(spark, base_dir, root or new_run_root(spark, "dedup_captures"))
    firsts = gate.first_sightings(valid, t.capture_log)
    t.store.append("capture_log", gate.new_log_entries(firsts, F.current_timestamp()))
    return gate.dedup_captures(valid, firsts)


def flag_stale(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.flag_stale(valid_captures(spark, base_dir))


def split_payment_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.split_payment_blocks(valid_captures(spark, base_dir))


def extract_card_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.extract_card_payments(extract.blocks_with_context(valid_captures(spark, base_dir)))


def extract_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.extract_withdrawals(extract.blocks_with_context(valid_captures(spark, base_dir)))


def resolve_payment_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.payments_from_captures(valid_captures(spark, base_dir)).select(
        "capture_id", "block_index", "account_id", "occurred_at", "utc_offset_s"
    )


def capture_status(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_captures(spark, base_dir)
    status = gate.capture_status(valid, gate.first_sightings(valid, Tables(spark, base_dir).capture_log))
    return status.select("capture_id", "account_id", "status", "anchors", "payment_count", "partial")


def reconcile_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the payments of accepted captures against the balances beside them."""
    valid = valid_captures(spark, base_dir)
    status = gate.capture_status(valid, gate.first_sightings(valid, Tables(spark, base_dir).capture_log))
    accepted = status.filter(F.col("status") == F.lit(vocab.STATUS_ACCEPTED))
    return balances.reconcile_balances(balances.distinct_payments(extract.blocks_with_context(accepted)))
