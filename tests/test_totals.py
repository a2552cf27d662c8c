"""Stored daily totals: what a refresh changes, and refreshes that stop half-way."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from wonledger import vocab
from wonledger.functions import timecols
from wonledger.operators.spend import spend_rows
from wonledger.plans import totals
from wonledger.sources import totals as stored
from wonledger.sources.store import LedgerStore
from wonledger.sources.tables import Tables

COLUMNS = ["account_id", "date", "category", "total", "count"]


def totals_anew(spark, base, root):
    date = timecols.local_date(F.col("created_at"), vocab.REPORT_TZ).alias("date")
    return spark_rows(spend_rows(Tables(spark, base, root).ledger).groupBy("account_id", date, "category").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count")), COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_totals_match_sql(spark, data_dir, tmp_path, folder):
    base, root = os.path.join(data_dir, folder), str(tmp_path / "store")
    changed = totals.refresh_reports(spark, base, root)
    assert_same(changed, base, totals.REFRESH_REPORTS_SQL)
    assert changed.count() > 0
    assert spark_rows(totals.stored_totals(spark, root), COLUMNS) == totals_anew(spark, base, root)
    assert totals.refresh_reports(spark, base, root).count() == 0


def test_refresh_completes_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "store")
    with monkeypatch.context() as m:
        # Everything is stored but the note that the days are done.
        mark = stored.mark_days

        def stop_later(store, marks, days, run, held):
            if held[1]:
                raise RuntimeError("stopped")
            mark(store, marks, days, run, held)

        m.setattr(stored, "mark_days", stop_later)
        with pytest.raises(RuntimeError, match="stopped"):
            totals.refresh_reports(spark, base, root)
    expected = totals_anew(spark, base, root)
    known = {row[:3]: row for row in spark_rows(totals.stored_totals(spark, root), COLUMNS)}
    assert set(known.values()) != set(expected)
    for row in spark_rows(totals.refresh_reports(spark, base, root), COLUMNS):
        known[row[:3]] = row
    assert {row for row in known.values() if row[4]} == set(expected)
    assert stored.refresh_totals(LedgerStore(spark, root), Tables(spark, base).ledger).count() == 0
