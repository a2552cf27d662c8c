"""Spend rows, their filters and the relative periods of spending questions.

A *spend row* is a ledger row that counts as spending: decision ``confirm``
with a category. Periods follow the rules of the question tools:

* ``this_week``  – ``created_at >= now - 7 days``, with no upper bound;
* ``last_week``  – ``now - 14 days <= created_at < now - 7 days``;
* ``this_month`` / ``last_month`` – the UTC calendar month of ``now`` and the
  one before it;
* ``all``        – every row.

Every bound is a plain range on ``created_at`` so that Parquet can skip row
groups, and ``now`` may be a literal or a column (one ``now`` per request).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols



def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def is_spend(decision: Column | None = None, category: Column | None = None) -> Column:
    decision = F.col("decision") if decision is None else decision
    category = F.col("category") if category is None else category
    return (decision == F.lit(vocab.CONFIRM)) & category.isNotNull()


def spend_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that count as spending."""
    return ledger.filter(is_spend())


def like_pattern(merchant: Column) -> Column:
    """A case-insensitive LIKE pattern matching ``merchant`` anywhere.

    In the argument ``%`` and ``_`` are wildcards and a backslash makes the
    next character literal. Spark's LIKE only accepts a backslash before
    ``%``, ``_`` or a backslash, so a backslash before any other character is
    dropped (it would mean that same character anyway).
    """
    cleaned = F.regexp_replace(merchant, r"(\\[%_\\])|\\([^%_\\])", "$1$2")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))


def merchant_matches(merchant_col: Column, pattern_arg: Column) -> Column:
    """True where the merchant matches the pattern argument; null or empty
    arguments match everything."""
    no_filter = pattern_arg.isNull() | (pattern_arg == F.lit(""))
    return no_filter | F.ilike(merchant_col, like_pattern(pattern_arg))


def filter_spend(
    ledger: DataFrame,
    category: str | None = None,
    merchant: str | None = None,
) -> DataFrame:
    """Spend rows, optionally of one exact category and with merchants
    matching ``merchant`` case-insensitively anywhere inside."""
    rows = spend_rows(ledger)
    if category is not None:
        rows = rows.filter(F.col("category") == F.lit(category))
    if merchant:
        rows = rows.filter(F.ilike(F.col("merchant"), like_pattern(F.lit(merchant))))
    return rows.select("id", "account_id", "merchant", "amount", "category", "created_at")


def period_bounds(period: str, now: Column) -> tuple[Column | None, Column | None]:
    """Half-open UTC instant bounds [low, high) of ``period`` relative to ``now``."""
    if period == "this_week":
        return now - _days(7), None
    if period == "last_week":
        return now - _days(14), now - _days(7)
    if period == "this_month":
        return timecols.month_bounds(now, vocab.QUERY_TZ, 0)
    if period == "last_month":
        return timecols.month_bounds(now, vocab.QUERY_TZ, 1)
    if period == "all":
        return None, None
    raise ValueError(f"unknown period: {period!r}")


def in_period(period: str, ts: Column, now: Column) -> Column:
    low, high = period_bounds(period, now)
    cond = F.lit(True)
    if low is not None:
        cond = cond & (ts >= low)
    if high is not None:
        cond = cond & (ts < high)
    return cond


def in_period_by_name(period: Column, ts: Column, now: Column) -> Column:
    """``in_period`` where the period name itself is a column; unknown names
    give false."""
    expr = F.lit(False)
    for name in reversed(vocab.PERIODS):
        expr = F.when(period == F.lit(name), in_period(name, ts, now)).otherwise(expr)
    return expr


def filter_period(ledger: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row per (ledger row, period) for each of the five periods the row
    falls in, whatever its decision."""
    now = timecols.instant(as_of)
    periods = F.filter(
        F.array(*[
            F.when(in_period(p, F.col("created_at"), now), F.lit(p)) for p in vocab.PERIODS
        ]),
        lambda p: p.isNotNull(),
    )
    return (
        ledger.select("id", "account_id", "created_at", F.explode(periods).alias("period"))
        .select("id", "account_id", "period", "created_at")
    )


FILTER_SPEND_SQL = """
SELECT id, account_id, merchant, amount, category, created_at
FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL AND merchant ILIKE '%bean%'
"""


def filter_period_sql(as_of: str) -> str:
    now = f"TIMESTAMPTZ '{as_of}'"
    parts = {
        "this_week": f"created_at >= {now} - INTERVAL 7 DAY",
        "last_week": f"created_at >= {now} - INTERVAL 14 DAY AND created_at < {now} - INTERVAL 7 DAY",
        "this_month": f"date_trunc('month', created_at AT TIME ZONE 'UTC') = date_trunc('month', {now} AT TIME ZONE 'UTC')",
        "last_month": (f"date_trunc('month', created_at AT TIME ZONE 'UTC') = "
                       f"date_trunc('month', {now} AT TIME ZONE 'UTC') - INTERVAL 1 MONTH"),
        "all": "TRUE",
    }
    return " UNION ALL ".join(
        f"SELECT id, account_id, '{p}' AS period, created_at FROM ledger WHERE {cond}" for p, cond in parts.items()
    )
