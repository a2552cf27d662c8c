"""Input that once went wrong, with answers worked out by hand. All texts are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from wonledger.operators import extract, ranking
from wonledger.operators.questions import answer_unrouted_questions
from wonledger.sources.captures import read_captures
from wonledger.sources.store import LedgerStore, new_run_root

CAPTURE = "capture_id long, account_id long, raw_text string, captured_at string, received_at timestamp"
T0 = dt.datetime(2025, 6, 2, 3, 0, tzinfo=dt.timezone.utc)


def render(payments, header=""):
    """A notification text for known (merchant, amount) card payments."""
    return header + "".join(f"{amount:,}원 결제 | {merchant}\n잔액 1,000원\n" for merchant, amount in payments)


def test_rendered_payments_come_back(spark):
    header = "😀😀😀 우리은행 "
    payments = [("카페 하루", 4500), ("Bean Harbor", 12000)]
    caps = spark.createDataFrame([(1, 1, render(payments, header), "2025-06-02T12:00:00+09:00", T0)], CAPTURE)
    valid = read_captures(caps).valid
    blocks = extract.split_payment_blocks(valid).orderBy("block_index").collect()
    assert [b.header for b in blocks] == [header, header]
    got = extract.extract_card_payments(extract.blocks_with_context(valid)).orderBy("block_index").collect()
    assert [(r.merchant, r.amount) for r in got] == payments


def test_device_times(spark):
    times = ["2025-06-02T12:00:00+09:00\n", "2025-06-02T12:00:00." + "1" * 70 + "+09:00", "2025-06-02 12:00:00"]
    caps = spark.createDataFrame([(i, 1, "x", t, T0) for i, t in enumerate(times)], CAPTURE)
    got = {r.capture_id: r.utc_offset_s for r in read_captures(caps).valid.collect()}
    assert got == {1: 32400, 2: 0}


def test_uneven_values_of_one_key_are_ranked_in_several_ranges(spark):
    # Most values lie close together, as appended rows do, and one lies far away.
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.when(F.col("id") == 0, 1 << 60).otherwise(F.col("id")).alias("v"))
    ranked = ranking.range_rank(rows, ["k"], [F.desc("v")]).collect()
    assert [r.v for r in sorted(ranked, key=lambda r: r.rank)] == [1 << 60, *range(19_999, 0, -1)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # it would put so few rows together again
    spark.conf.set(coalesce, "false")
    ranges = rows.repartitionByRange("k", F.desc("v")).groupBy(F.spark_partition_id()).count().collect()
    spark.conf.unset(coalesce)
    assert max(r["count"] for r in ranges) < 10_000


def test_largest_payment_counts_all_rows(spark):
    ledger = spark.range(300).select(
        F.col("id").cast("string").alias("id"), F.lit(1).cast("long").alias("account_id"), F.lit("Bean").alias("merchant"),
        F.when(F.col("id") == 0, 1_000_000).otherwise(100).cast("long").alias("amount"), F.lit("카페").alias("category"),
        F.lit("confirm").alias("decision"), F.lit(None).cast("double").alias("confidence"), F.lit("").alias("reason"),
        F.timestamp_seconds(F.lit(1_748_000_000) + F.col("id") * 60).alias("created_at"), F.col("id").alias("seq"))
    asked = spark.createDataFrame([(7, 1, "Bean 가장 비싼 결제는?", T0)], "question_id long, account_id long, question string, asked_at timestamp")
    assert "1,000,000원" in answer_unrouted_questions(asked, ledger).first().answer


class Stopped(Exception):
    pass


class StoppingStore(LedgerStore):
    """Fails after a number of table writes, as a lost driver would."""

    left = 0

    def append(self, *args, **kwargs):
        if not self.left:
            raise Stopped
        self.left -= 1
        return super().append(*args, **kwargs)


def _rows(store, table):
    keys = {"ledger": ["id", "category"], "category_changes": ["account_id", "merchant", "category"]}
    table_rows = store.read(table)
    return sorted(map(str, table_rows.select(*keys.get(table, table_rows.columns)).collect()))
