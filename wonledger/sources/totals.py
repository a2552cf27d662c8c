"""Daily category totals stored beside the ledger and kept up to date.

``refresh_totals`` sums only the days that got payments or corrections since the
last refresh, and stores which totals changed. A refresh writes

* ``stored_totals``   – spend per UTC day of the ledger, account, Korean date and category,
* ``changed_totals``  – totals that differ, before and after,
* ``refreshed_days``  – the days it summed and how much they held, as ``compactions`` does.

The last is written last: a refresh that stopped before is not seen by readers, and
the next one does its days again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.operators.spend import spend_rows
from wonledger.sources.merged import held_so_far, latest_marks, mark_days, merged_days, open_days
from wonledger.sources.store import LedgerStore, with_day

KEY = ["account_id", "date", "category"]
MARKS = "refreshed_days"
ONE_DAY = dt.timedelta(days=1)
CHANGED = "account_id long, date date, category string, total_before long, count_before long, total long, count long"


def _sums(ledger_days: DataFrame) -> DataFrame:
    date = timecols.local_date(F.col("created_at"), vocab.REPORT_TZ)
    return spend_rows(ledger_days).groupBy("day", "account_id", date.alias("date"), "category").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))


def _run_path(store: LedgerStore, table: str, run: str) -> str:
    return f"{store.path(table)}/run={run}"


def _stored_sums(store: LedgerStore) -> DataFrame:
    """Sums of each UTC day from the refresh that did it last."""
    latest = latest_marks(store, MARKS).select("day", "run")
    return store.read("stored_totals").join(F.broadcast(latest), ["run", "day"]).drop("run")  # one row for each day of history


def daily_category_totals(store: LedgerStore) -> DataFrame:
    """Spend per account, Korean date and category as of the last refresh."""
    return _stored_sums(store).groupBy(*KEY).agg(F.sum("total").alias("total"), F.sum("count").alias("count"))


def start_totals(store: LedgerStore, ledger: DataFrame) -> None:
    """Store the totals of the input ledger, unless the store has totals."""
    if store.exists(MARKS):
        return
    run = f"r{uuid.uuid4().hex}"
    rows = with_day(ledger)
    _sums(rows).write.parquet(_run_path(store, "stored_totals", run))
    days = [r.day for r in rows.select("day").distinct().collect()]  # one value for each day of history
    mark_days(store, MARKS, days, run, (ledger.agg(F.max("seq")).first()[0] or 0, 0))


def refresh_totals(store: LedgerStore, ledger: DataFrame) -> DataFrame:
    """Sum the days that changed and return the totals that differ, with the values
    before and after (0 without spend). ``ledger`` is the input ledger."""
    start_totals(store, ledger)
    days = [r.day for r in open_days(store, MARKS).collect()]
    if not days:
        return store.spark.createDataFrame([], CHANGED)
    run = f"r{uuid.uuid4().hex}"
    held = held_so_far(store, ledger)  # before the payments are read: what arrives meanwhile is left for the next refresh
    first, end = (timecols.instant(dt.datetime.combine(d, dt.time())) for d in (min(days), max(days) + ONE_DAY))
    recent = ledger.filter((F.col("created_at") >= first) & (F.col("created_at") < end))
    _sums(merged_days(store, recent).filter(F.col("day").isin(days))).write.parquet(_run_path(store, "stored_totals", run))

    # A Korean date has payments of two UTC days; a neighbour that did not change counts on both sides.
    touched = F.col("day").isin(days)
    near = F.col("date").isin(sorted({*days, *(d + ONE_DAY for d in days)}))
    old = _stored_sums(store).filter(near).select(*KEY, F.col("total").alias("b"), F.col("count").alias("bn"),
                                     F.when(touched, 0).otherwise(F.col("total")).alias("a"),
                                     F.when(touched, 0).otherwise(F.col("count")).alias("an"))
    new = store.spark.read.parquet(_run_path(store, "stored_totals", run)).select(
        *KEY, F.lit(0).alias("b"), F.lit(0).alias("bn"), F.col("total").alias("a"), F.col("count").alias("an"))
    changed = old.unionByName(new).groupBy(*KEY).agg(
        F.sum("b").alias("total_before"), F.sum("bn").alias("count_before"), F.sum("a").alias("total"), F.sum("an").alias("count"),
    ).filter("total_before <> total OR count_before <> count")
    changed.write.parquet(_run_path(store, "changed_totals", run))
    mark_days(store, MARKS, days, run, held)
    return store.spark.read.schema(CHANGED).parquet(_run_path(store, "changed_totals", run))
