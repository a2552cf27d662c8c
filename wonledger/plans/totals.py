"""Bringing stored daily category totals up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonledger.operators import corrections as corr
from wonledger.operators import learn
from wonledger.plans import classify
from wonledger.plans.corrections import commit_corrections
from wonledger.sources import totals
from wonledger.sources.store import LedgerStore, new_run_root
from wonledger.sources.tables import Tables


def refresh_reports(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Take in all captures and corrections and refresh the totals in the store at
    ``root`` (a new one if not given); returns each total that changed.

    Every step skips what is stored already, so a run that stopped anywhere is
    completed by the next, and one without new input returns no rows. Captures come
    first: corrections reach them by time, not through the map as it is at the end.
    """
    root = root or new_run_root(spark, "refresh_reports")
    store, t = LedgerStore(spark, root), Tables(spark, base_dir)
    totals.start_totals(store, t.ledger)
    classify.process_captures(spark, base_dir, root, with_corrections=True)
    commit_corrections(store, Tables(spark, base_dir, root).ledger, t.corrections)
    return totals.refresh_totals(store, t.ledger)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend per account, Korean date and category, as last refreshed, without
    reading the ledger."""
    return totals.daily_category_totals(LedgerStore(spark, root))


REFRESH_REPORTS_SQL = f"""
WITH before AS (
  SELECT account_id, (created_at AT TIME ZONE 'Asia/Seoul')::date AS date, category, SUM(amount) AS t, COUNT(*) AS n
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2, 3
),
rows AS (
  SELECT account_id, created_at, category, amount, decision FROM ({corr.STORE_CORRECTIONS_SQL})
  UNION ALL SELECT account_id, created_at, category, amount, decision FROM ({learn.STREAM_LEDGER_SQL})
),
after AS (
  SELECT account_id, (created_at AT TIME ZONE 'Asia/Seoul')::date AS date, category, SUM(amount) AS t, COUNT(*) AS n
  FROM rows WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2, 3
)
SELECT account_id, date, category, CAST(coalesce(b.t, 0) AS BIGINT) AS total_before, coalesce(b.n, 0) AS count_before,
  CAST(coalesce(a.t, 0) AS BIGINT) AS total, coalesce(a.n, 0) AS count
FROM before b FULL JOIN after a USING (account_id, date, category)
WHERE a.t IS DISTINCT FROM b.t OR a.n IS DISTINCT FROM b.n
"""
