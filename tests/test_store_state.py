"""Jobs over one store: corrections in reports, compaction, retries and model calls."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, spark_rows
from wonledger.operators import learn
from wonledger.operators import corrections as corr
from wonledger.plans import classify, retry
from wonledger.plans import corrections as correction_jobs
from wonledger.plans import reports as report_jobs
from wonledger.sources.merged import COLUMNS, compact_days, open_days
from wonledger.sources.store import LedgerStore, append_ledger, days_of, on_days, with_day
from wonledger.sources.tables import Tables


def test_reports_and_later_batches_see_one_store(spark, data_dir, tmp_path):
    base, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    store, raw = LedgerStore(spark, root), Tables(spark, base).ledger
    assert spark_rows(report_jobs.category_totals(spark, base, root), ["account_id", "category", "total"]) == spark_rows(
        report_jobs.category_totals(spark, base), ["account_id", "category", "total"])
    written = classify.process_captures(spark, base, root).count()
    assert written and classify.process_captures(spark, base, root).count() == 0
    correction_jobs.store_corrections(spark, base, root)

    def read():
        return spark_rows(Tables(spark, base, root).ledger, COLUMNS)

    before = read()
    assert len(before) == raw.count() + written
    fixed = {r["id"]: r["category"] for r in duck(base, corr.APPLY_CORRECTIONS_SQL)}
    assert {r[0]: r[4] for r in before if r[0] in fixed} == fixed
    report = spark_rows(report_jobs.daily_totals(spark, base, root), ["account_id", "date", "total"])
    n = open_days(store).count()
    assert compact_days(store, raw, before=dt.date(2025, 6, 1)) + compact_days(store, raw) == n > 2
    assert open_days(store).count() == compact_days(store, raw) == 0
    assert read() == before
    assert spark_rows(report_jobs.daily_totals(spark, base, root), ["account_id", "date", "total"]) == report

    # A made-up correction of a payment that was compacted, older and newer than the one it has.
    target = next(r for r in before if r[0] in fixed)
    other = "교통" if target[4] != "교통" else "여행"
    for seq, expected in ((1, target[4]), (1 << 60, other)):
        more = spark.createDataFrame([(target[0], target[1], other, dt.datetime(2025, 6, 30), seq)],
                                     "id string, account_id long, category string, corrected_at timestamp, seq long")
        correction_jobs.commit_corrections(store, Tables(spark, base, root).ledger, more)
        assert Tables(spark, base, root).ledger.filter(F.col("id") == target[0]).first().category == expected
    assert open_days(store).count() == 1
    after = read()
    assert compact_days(store, raw) == 1 and read() == after
    current = corr.resolve_map(Tables(spark, base, root).category_changes)
    assert current.filter((F.col("account_id") == target[1]) & (F.col("merchant") == target[2])).first().category == other


def test_ids_are_looked_up_on_the_days_written(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    schema = "id string, created_at timestamp, n int"

    def rows(*ids):
        return spark.createDataFrame([(f"p{i}", dt.datetime(2025, 1 + i % 3, 1 + i % 28, 23, 59, 59), i) for i in ids], schema)

    def add(*ids):
        new = append_ledger([earlier, store.read("ledger")], rows(*ids), ["n"])
        return {r.id: r.seq for r in store.append("ledger", with_day(new), partition_by="day", keep=True, checked=True).collect()}

    earlier = rows(*range(40)).withColumn("seq", F.col("n").cast("long"))
    first = add(5, 40, 41, 42, 41)
    assert sorted(first) == ["p40", "p41", "p42"] and 39 < first["p40"] < first["p41"] < first["p42"]
    second = add(*range(38, 45))
    assert sorted(second) == ["p43", "p44"] and min(second.values()) > max(first.values())
    assert add() == {}
    stored = store.read("ledger")
    days = days_of(rows(40, 41))
    assert days == [dt.date(2025, 2, 13), dt.date(2025, 3, 14)]
    assert {r.id for r in on_days(stored, days).collect()} == {"p40", "p41"}
    plan = on_days(stored, days)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ IN", plan)


def test_appends_tell_null_keys_apart(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path))
    schema = "capture_id long, block_index int, reason string"
    for rows, n in (([(1, None, "a"), (1, 0, "a")], 2), ([(1, None, "a"), (1, None, "b"), (2, None, "a"), (2, None, "a")], 4)):
        store.append("review_queue", spark.createDataFrame(rows, schema))
        assert store.read("review_queue").count() == n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_call_log_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(classify.model_call_log(spark, base), base, learn.MODEL_CALL_LOG_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retried_payments_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(retry.retry_failed_payments(spark, base), base, learn.RETRY_FAILED_PAYMENTS_SQL)
