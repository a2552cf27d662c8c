"""Spending reports over the ledger.

Dashboard units (day, week, month) are Korean calendar units; question
periods are UTC (see ``wonledger.operators.spend``). All reports count spend
rows only and are computed per ``account_id``; reports that promise a row for
every account left-join from ``accounts`` so that accounts without spend get
zeros instead of disappearing.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.functions.money import won_digits
from wonledger.operators import ranking
from wonledger.operators.spend import in_period, period_bounds, spend_rows

KST = vocab.REPORT_TZ
QUESTION_PERIODS = ("this_week", "last_week", "this_month", "last_month")

CATEGORY_STRUCT = "struct<category:string,total:bigint,count:bigint>"


def _kst_date(col: str = "created_at") -> Column:
    return timecols.local_date(F.col(col), KST)


def sorted_category_array(category: Column, total: Column, count: Column) -> Column:
    """Aggregate expression: (category, total, count) structs, largest total
    first, ties by category ascending. At most 14 entries per group."""
    entries = F.sort_array(F.collect_list(F.struct(
        (-total).alias("k"), category.alias("category"), total.alias("total"), count.alias("count")
    )))
    return F.transform(entries, lambda e: F.struct(
        e["category"].alias("category"), e["total"].alias("total"), e["count"].alias("count")
    ))


def _empty_category_array() -> Column:
    return F.array().cast(f"array<{CATEGORY_STRUCT}>")


# ---------------------------------------------------------------------------
# Dashboard units (Korean calendar)
# ---------------------------------------------------------------------------

def daily_totals(ledger: DataFrame) -> DataFrame:
    """Spend per Korean day per account, with zero rows for days without
    spend between the account's first and last spend day."""
    per_day = (
        spend_rows(ledger)
        .groupBy("account_id", _kst_date().alias("date"))
        .agg(F.sum("amount").alias("total"))
    )
    spans = per_day.groupBy("account_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    days = spans.select(
        "account_id", F.explode(F.sequence("first", "last", F.make_dt_interval(F.lit(1)))).alias("date")
    )
    return (
        days.join(per_day, ["account_id", "date"], "left")
        .select("account_id", "date", F.coalesce("total", F.lit(0).cast("long")).alias("total"))
    )


DAILY_TOTALS_SQL = """
WITH s AS (
  SELECT account_id, (created_at AT TIME ZONE 'Asia/Seoul')::date AS d, amount
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
), t AS (SELECT account_id, d, SUM(amount) AS total FROM s GROUP BY 1, 2),
b AS (SELECT account_id, MIN(d) AS lo, MAX(d) AS hi FROM t GROUP BY 1),
g AS (SELECT account_id, UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS ts FROM b),
days AS (SELECT account_id, CAST(ts AS DATE) AS d FROM g)
SELECT days.account_id, days.d AS date, CAST(COALESCE(t.total, 0) AS BIGINT) AS total
FROM days LEFT JOIN t USING (account_id, d)
"""


def weekly_totals(ledger: DataFrame) -> DataFrame:
    """Spend per Monday-start Korean week per account; no gap filling."""
    return (
        spend_rows(ledger)
        .groupBy("account_id", timecols.week_start(_kst_date()).alias("week_start"))
        .agg(F.sum("amount").alias("total"))
    )


WEEKLY_TOTALS_SQL = """
SELECT account_id,
       CAST(date_trunc('week', (created_at AT TIME ZONE 'Asia/Seoul')::date) AS DATE) AS week_start,
       CAST(SUM(amount) AS BIGINT) AS total
FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
GROUP BY 1, 2
"""


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Spend per Korean calendar month and category per account."""
    return (
        spend_rows(ledger)
        .groupBy("account_id", timecols.month_start(_kst_date()).alias("month"), "category")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    )


MONTHLY_TOTALS_SQL = """
SELECT account_id,
       CAST(date_trunc('month', (created_at AT TIME ZONE 'Asia/Seoul')::date) AS DATE) AS month,
       category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count
FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
GROUP BY 1, 2, 3
"""


def category_totals(ledger: DataFrame) -> DataFrame:
    """All-time spend and count per category per account, ranked by total."""
    totals = spend_rows(ledger).groupBy("account_id", "category").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("account_id").orderBy(F.desc("total"), F.asc("category"))
    return totals.withColumn("rank", F.row_number().over(w))


CATEGORY_TOTALS_SQL = """
SELECT account_id, category, total, count,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS INTEGER) AS rank
FROM (
  SELECT account_id, category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2
)
"""


def _kst_month_filter(rows: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    start, end = timecols.month_bounds(timecols.instant(as_of), KST)
    return rows.filter((F.col("created_at") >= start) & (F.col("created_at") < end))


def month_total(ledger: DataFrame, accounts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Spend in the Korean calendar month containing ``as_of``, per account,
    0 when none (rows later in that month count too)."""
    totals = (
        _kst_month_filter(spend_rows(ledger), as_of)
        .groupBy("account_id").agg(F.sum("amount").alias("_t"))
    )
    return (
        accounts.select("account_id").distinct()
        .join(totals, "account_id", "left")
        .select("account_id", F.coalesce("_t", F.lit(0).cast("long")).alias("total"))
    )


def month_total_sql(as_of: str) -> str:
    return f"""
SELECT a.account_id, CAST(COALESCE(SUM(l.amount), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN ledger l ON l.account_id = a.account_id
  AND l.decision = 'confirm' AND l.category IS NOT NULL
  AND date_trunc('month', l.created_at AT TIME ZONE 'Asia/Seoul')
      = date_trunc('month', TIMESTAMPTZ '{as_of}' AT TIME ZONE 'Asia/Seoul')
GROUP BY 1
"""


def spending_overview(ledger: DataFrame, accounts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Dashboard record per account: totals, current Korean month total and
    the daily, weekly and per-category series as arrays.

    Everything derives from one (account, day, category) aggregate, so the
    ledger is scanned and shuffled once and the branches reuse that exchange.
    """
    start, end = timecols.month_bounds(timecols.instant(as_of), KST)
    base = (
        spend_rows(ledger)
        .groupBy("account_id", _kst_date().alias("date"), "category")
        .agg(
            F.sum("amount").alias("total"),
            F.count(F.lit(1)).alias("count"),
            F.sum(F.when((F.col("created_at") >= start) & (F.col("created_at") < end), F.col("amount")))
            .alias("in_month"),
        )
    )
    per_day = base.groupBy("account_id", "date").agg(F.sum("total").alias("total"))
    spans = per_day.groupBy("account_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    filled = (
        spans.select("account_id", F.explode(F.sequence("lo", "hi", F.make_dt_interval(F.lit(1)))).alias("date"))
        .join(per_day, ["account_id", "date"], "left")
        .select("account_id", "date", F.coalesce("total", F.lit(0).cast("long")).alias("total"))
    )
    daily = filled.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "total"))).alias("daily")
    )
    weekly = (
        per_day.groupBy("account_id", timecols.week_start(F.col("date")).alias("week_start"))
        .agg(F.sum("total").alias("total"))
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(F.struct("week_start", "total"))).alias("weekly"))
    )
    by_cat = (
        base.groupBy("account_id", "category")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"), F.sum("in_month").alias("m"))
        .groupBy("account_id")
        .agg(
            F.sum("total").alias("total"),
            F.sum("count").alias("count"),
            F.sum("m").alias("month_total"),
            sorted_category_array(F.col("category"), F.col("total"), F.col("count")).alias("by_category"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        accounts.select("account_id").distinct()
        .join(by_cat, "account_id", "left")
        .join(daily, "account_id", "left")
        .join(weekly, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("total", zero).alias("total"),
            F.coalesce("count", zero).alias("count"),
            F.coalesce("month_total", zero).alias("month_total"),
            F.coalesce("daily", F.array().cast("array<struct<date:date,total:bigint>>")).alias("daily"),
            F.coalesce("weekly", F.array().cast("array<struct<week_start:date,total:bigint>>")).alias("weekly"),
            F.coalesce("by_category", _empty_category_array()).alias("by_category"),
        )
    )


# ---------------------------------------------------------------------------
# Question periods (UTC)
# ---------------------------------------------------------------------------

def period_category_totals(ledger: DataFrame, as_of: str | dt.datetime,
                           periods: Sequence[str] = vocab.PERIODS) -> DataFrame:
    """Spend total and count per (account, period, category) for ``periods``,
    reading no rows older than the earliest of them, from one conditional aggregate over the spend rows (no row is
    duplicated per period before the shuffle)."""
    now = timecols.instant(as_of)
    starts = [period_bounds(p, now)[0] for p in periods]
    if all(s is not None for s in starts):
        ledger = ledger.filter(F.col("created_at") >= F.least(*starts))
    aggs = []
    for p in periods:
        cond = in_period(p, F.col("created_at"), now)
        aggs.append(F.sum(F.when(cond, F.col("amount"))).alias(f"t_{p}"))
        aggs.append(F.count_if(cond).alias(f"n_{p}"))
    wide = spend_rows(ledger).groupBy("account_id", "category").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"t_{p}").alias("total"), F.col(f"n_{p}").alias("count"))
        for p in periods
    ]))
    return (
        wide.select("account_id", "category", stacked.alias("s"))
        .select("account_id", F.col("s.period").alias("period"), "category",
                F.col("s.total").alias("total"), F.col("s.count").alias("count"))
        .filter(F.col("count") > 0)
    )


def _accounts_by_periods(accounts: DataFrame, periods) -> DataFrame:
    """One row per account and period name."""
    return accounts.select("account_id").distinct().select(
        "account_id", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period")
    )


def query_spending(ledger: DataFrame, accounts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Spend sum and count per category (largest first) plus grand totals,
    for every account and each of the five periods."""
    per = (
        period_category_totals(ledger, as_of)
        .groupBy("account_id", "period")
        .agg(
            F.sum("total").alias("total"),
            F.sum("count").alias("count"),
            sorted_category_array(F.col("category"), F.col("total"), F.col("count")).alias("by_category"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        _accounts_by_periods(accounts, vocab.PERIODS)
        .join(per, ["account_id", "period"], "left")
        .select(
            "account_id", "period",
            F.coalesce("total", zero).alias("total"),
            F.coalesce("count", zero).alias("count"),
            F.coalesce("by_category", _empty_category_array()).alias("by_category"),
        )
    )


def compare_periods(ledger: DataFrame, accounts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Totals of every ordered pair of the four question periods per account,
    their difference and its direction."""
    totals = (
        period_category_totals(ledger, as_of, QUESTION_PERIODS)
        .groupBy("account_id").pivot("period", list(QUESTION_PERIODS))
        .agg(F.sum("total"))
    )
    pairs = [(a, b) for i, a in enumerate(QUESTION_PERIODS) for b in QUESTION_PERIODS[i + 1:]]
    base = accounts.select("account_id").distinct().join(totals, "account_id", "left")
    zero = F.lit(0).cast("long")
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(a).alias("period1"), F.lit(b).alias("period2"),
            F.coalesce(F.col(f"`{a}`"), zero).alias("total1"),
            F.coalesce(F.col(f"`{b}`"), zero).alias("total2"),
        )
        for a, b in pairs
    ]))
    out = base.select("account_id", rows.alias("r")).select("account_id", "r.*")
    diff = F.col("total1") - F.col("total2")
    return out.withColumn("difference", diff).withColumn("direction", direction_word(diff))


def direction_word(diff: Column) -> Column:
    return (
        F.when(diff > 0, F.lit("늘었어요"))
        .when(diff < 0, F.lit("줄었어요"))
        .otherwise(F.lit("똑같아요"))
    )


def top_category(ledger: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The category with the largest spend per account and period (ties by
    category ascending); no row for a period without spend."""
    per = period_category_totals(ledger, as_of)
    return (
        per.groupBy("account_id", "period")
        .agg(F.min_by(F.struct("category", "total", "count"),
                      F.struct((-F.col("total")).alias("k"), F.col("category"))).alias("top"))
        .select("account_id", "period", "top.category", "top.total", "top.count")
    )


def _period_sql_cond(period: str, as_of: str, col: str = "created_at") -> str:
    now = f"TIMESTAMPTZ '{as_of}'"
    return {
        "this_week": f"{col} >= {now} - INTERVAL 7 DAY",
        "last_week": f"{col} >= {now} - INTERVAL 14 DAY AND {col} < {now} - INTERVAL 7 DAY",
        "this_month": f"date_trunc('month', {col} AT TIME ZONE 'UTC') = date_trunc('month', {now} AT TIME ZONE 'UTC')",
        "last_month": (f"date_trunc('month', {col} AT TIME ZONE 'UTC') = "
                       f"date_trunc('month', {now} AT TIME ZONE 'UTC') - INTERVAL 1 MONTH"),
        "all": "TRUE",
    }[period]


def period_rows_sql(as_of: str) -> str:
    """SQL: spend rows tagged with each period they fall in."""
    parts = [
        f"SELECT '{p}' AS period, * FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL "
        f"AND {_period_sql_cond(p, as_of)}"
        for p in vocab.PERIODS
    ]
    return " UNION ALL ".join(parts)


def top_category_sql(as_of: str) -> str:
    return f"""
SELECT account_id, period, category, total, count FROM (
  SELECT account_id, period, category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count,
         row_number() OVER (PARTITION BY account_id, period ORDER BY SUM(amount) DESC, category) AS r
  FROM ({period_rows_sql(as_of)}) GROUP BY 1, 2, 3
) WHERE r = 1
"""


def compare_periods_sql(as_of: str) -> str:
    pairs = [(a, b) for i, a in enumerate(QUESTION_PERIODS) for b in QUESTION_PERIODS[i + 1:]]
    pair_rows = " UNION ALL ".join(f"SELECT '{a}' AS p1, '{b}' AS p2" for a, b in pairs)
    return f"""
WITH t AS (SELECT account_id, period, SUM(amount) AS total FROM ({period_rows_sql(as_of)}) GROUP BY 1, 2),
x AS (
  SELECT a.account_id, p.p1 AS period1, p.p2 AS period2,
         CAST(COALESCE(t1.total, 0) AS BIGINT) AS total1, CAST(COALESCE(t2.total, 0) AS BIGINT) AS total2
  FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN ({pair_rows}) p
  LEFT JOIN t t1 ON t1.account_id = a.account_id AND t1.period = p.p1
  LEFT JOIN t t2 ON t2.account_id = a.account_id AND t2.period = p.p2
)
SELECT *, total1 - total2 AS difference,
       CASE WHEN total1 > total2 THEN '늘었어요' WHEN total1 < total2 THEN '줄었어요' ELSE '똑같아요' END AS direction
FROM x
"""


def query_spending_totals_sql(as_of: str) -> str:
    """SQL for the scalar columns of ``query_spending``."""
    periods = " UNION ALL ".join(f"SELECT '{p}' AS period" for p in vocab.PERIODS)
    return f"""
WITH t AS (SELECT account_id, period, SUM(amount) AS total, COUNT(*) AS count
           FROM ({period_rows_sql(as_of)}) GROUP BY 1, 2)
SELECT a.account_id, p.period, CAST(COALESCE(t.total, 0) AS BIGINT) AS total,
       CAST(COALESCE(t.count, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN ({periods}) p
LEFT JOIN t ON t.account_id = a.account_id AND t.period = p.period
"""


def weekday_pattern(ledger: DataFrame) -> DataFrame:
    """Count and spend per UTC weekday (0 = Monday) per account."""
    labels = F.array(*[F.lit(x) for x in vocab.WEEKDAY_LABELS])
    return (
        spend_rows(ledger)
        .groupBy("account_id", timecols.local_weekday(F.col("created_at"), "UTC").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total"))
        .select("account_id", "weekday", F.element_at(labels, F.col("weekday") + 1).alias("weekday_label"),
                "count", "total")
    )


WEEKDAY_PATTERN_SQL = """
SELECT account_id, CAST(isodow(created_at AT TIME ZONE 'UTC') - 1 AS INTEGER) AS weekday,
       ['월','화','수','목','금','토','일'][isodow(created_at AT TIME ZONE 'UTC')] AS weekday_label,
       COUNT(*) AS count, CAST(SUM(amount) AS BIGINT) AS total
FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Weekly briefing
# ---------------------------------------------------------------------------

def weekly_briefing(ledger: DataFrame, accounts: DataFrame, as_of: str | dt.datetime,
                    summarizer=None) -> DataFrame:
    """Rolling seven-day briefing per account: total, count, category split
    and a one-sentence summary (see ``summarize_briefings``)."""
    now = timecols.instant(as_of)
    recent = spend_rows(ledger).filter(in_period("this_week", F.col("created_at"), now))
    per = (
        recent.groupBy("account_id", "category")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
        .groupBy("account_id")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"),
             sorted_category_array(F.col("category"), F.col("total"), F.col("count")).alias("by_category"))
    )
    zero = F.lit(0).cast("long")
    briefings = (
        accounts.select("account_id").distinct().join(per, "account_id", "left")
        .select("account_id", F.coalesce("total", zero).alias("total"),
                F.coalesce("count", zero).alias("count"),
                F.coalesce("by_category", _empty_category_array()).alias("by_category"))
    )
    summaries = summarize_briefings(briefings, summarizer)
    return briefings.join(summaries, "account_id")


def template_summary(total: Column, by_category: Column) -> Column:
    """Default briefing sentence naming the total and the top category."""
    top = F.element_at(by_category, 1)
    return F.format_string(
        "최근 7일 동안 총 %s원을 썼고, 가장 많이 쓴 카테고리는 %s(%s원)예요.",
        won_digits(total), top["category"], won_digits(top["total"]),
    )


def without_thoughts(text: str) -> str:
    """A model's prose without its closed ``<think>`` spans and outer white space."""
    return re.sub("<think>.*?</think>", "", text, flags=re.S).strip()


def summarize_briefings(briefings: DataFrame, summarizer=None) -> DataFrame:
    """One sentence per briefing row.

    Without a ``summarizer`` a built-in template writes the sentence. A
    summarizer is a function ``pandas.DataFrame -> pandas.Series`` of strings
    that receives the columns ``account_id``, ``total``, ``count`` and
    ``payload`` (the briefing as JSON); it runs in Arrow batches on the
    executors. When a batch raises, its rows are asked again one at a time,
    so only the rows that fail (or come back null or empty) get the fixed
    failure text. Thinking spans are removed from the sentences. Accounts without spend never reach it.
    """
    empty = F.col("count") == 0
    if summarizer is None:
        return briefings.select(
            "account_id",
            F.when(empty, F.lit(vocab.BRIEFING_EMPTY))
            .otherwise(template_summary(F.col("total"), F.col("by_category"))).alias("summary"),
        )
    payload = F.to_json(F.struct("total", "count", "by_category"))
    todo = briefings.filter(~empty).select("account_id", "total", "count", payload.alias("payload"))
    failed = vocab.BRIEFING_FAILED

    def clean(texts, n):
        import pandas as pd
        texts = list(pd.Series(texts).reset_index(drop=True))
        if len(texts) != n:
            raise ValueError("summarizer returned a different number of rows")
        return [without_thoughts(t) or failed if isinstance(t, str) else failed for t in texts]

    def run(batches):
        import pandas as pd
        for pdf in batches:
            try:
                out = clean(summarizer(pdf), len(pdf))
            except Exception:
                # Isolate the failing rows: ask again one row at a time.
                out = []
                for i in range(len(pdf)):
                    try:
                        out.extend(clean(summarizer(pdf.iloc[i:i + 1].reset_index(drop=True)), 1))
                    except Exception:
                        out.append(failed)
            yield pd.DataFrame({"account_id": pdf["account_id"].to_numpy(), "summary": out})

    written = todo.mapInPandas(run, "account_id long, summary string")
    none = briefings.filter(empty).select("account_id", F.lit(vocab.BRIEFING_EMPTY).alias("summary"))
    return written.unionByName(none)


def weekly_briefing_sql(as_of: str) -> str:
    """SQL for the scalar columns of ``weekly_briefing``."""
    return f"""
SELECT a.account_id, CAST(COALESCE(SUM(l.amount), 0) AS BIGINT) AS total, COUNT(l.amount) AS count
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN ledger l ON l.account_id = a.account_id AND l.decision = 'confirm'
  AND l.category IS NOT NULL AND l.created_at >= TIMESTAMPTZ '{as_of}' - INTERVAL 7 DAY
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Rankings and listings
# ---------------------------------------------------------------------------

def top_merchants(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the largest all-time spend per account."""
    per = spend_rows(ledger).groupBy("account_id", "merchant").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count")
    )
    return ranking.top_k(per, ["account_id"], [F.desc("total"), F.asc("merchant")], k).select(
        "account_id", "rank", "merchant", "total", "count"
    )


TOP_MERCHANTS_SQL = """
SELECT account_id, CAST(r AS INTEGER) AS rank, merchant, total, count FROM (
  SELECT account_id, merchant, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count,
         row_number() OVER (PARTITION BY account_id ORDER BY SUM(amount) DESC, merchant) AS r
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2
) WHERE r <= 10
"""


def largest_payments(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most expensive spend rows per account."""
    order = [F.desc("amount"), F.desc("created_at"), F.desc("seq")]
    return ranking.top_k(spend_rows(ledger), ["account_id"], order, k).select(
        "account_id", "rank", "id", "merchant", "amount", "category", "created_at"
    )


LARGEST_PAYMENTS_SQL = """
SELECT account_id, CAST(r AS INTEGER) AS rank, id, merchant, amount, category, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, created_at DESC, seq DESC) AS r
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
) WHERE r <= 5
"""

def ledger_listing(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its rank per account, last inserted (largest
    seq) first."""
    ranked = ranking.range_rank(ledger, ["account_id"], [F.desc("seq")])
    return ranked.select("id", "account_id", "merchant", "amount", "category", "decision",
                         "confidence", "reason", "created_at", "seq", "rank")


LEDGER_LISTING_SQL = """
SELECT id, account_id, merchant, amount, category, decision, confidence, reason, created_at, seq,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS INTEGER) AS rank
FROM ledger
"""


def brand_dictionary(ledger: DataFrame) -> DataFrame:
    """Distinct brand words per account: the first run of non-white-space
    characters of every merchant, when at least two characters long."""
    brand = F.regexp_extract(F.col("merchant"), r"(?U)^[\s\x{1C}-\x{1F}]*([^\s\x{1C}-\x{1F}]+)", 1)
    return (
        ledger.select("account_id", brand.alias("brand"))
        .filter(F.char_length("brand") >= 2)
        .distinct()
    )


def merchant_decision_stats(ledger: DataFrame) -> DataFrame:
    """Per merchant across accounts: how its rows were decided."""
    confirm = F.col("decision") == F.lit(vocab.CONFIRM)
    cache = F.col("reason") == F.lit(vocab.REASON_CACHE_HIT)
    human = F.col("reason") == F.lit(vocab.REASON_HUMAN)
    escalated = F.col("decision") == F.lit(vocab.ESCALATE)
    return ledger.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(confirm & F.coalesce(cache, F.lit(False))).alias("cache_hits"),
        F.count_if(confirm & F.coalesce(human, F.lit(False))).alias("human"),
        F.count_if(confirm & ~F.coalesce(cache | human, F.lit(False))).alias("judged"),
        F.count_if(escalated).alias("escalated"),
        F.countDistinct("account_id").alias("accounts"),
    )


MERCHANT_DECISION_STATS_SQL = """
SELECT merchant, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE decision = 'confirm' AND reason = '0차 정확 매칭') AS cache_hits,
  COUNT(*) FILTER (WHERE decision = 'confirm' AND reason = '사람이 직접 지정') AS human,
  COUNT(*) FILTER (WHERE decision = 'confirm' AND (reason IS NULL OR reason NOT IN ('0차 정확 매칭', '사람이 직접 지정'))) AS judged,
  COUNT(*) FILTER (WHERE decision = 'escalate') AS escalated,
  COUNT(DISTINCT account_id) AS accounts
FROM ledger GROUP BY 1
"""


def category_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of payment size per category.

    ``percentile_approx`` keeps a fixed-size sketch per group, merged across
    tasks, so a hot category costs no more memory than a small one; the rank
    error is at most rows / ``accuracy``.
    """
    return spend_rows(ledger).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"),
    ).select("category", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def spending_overview_totals_sql(as_of: str) -> str:
    """SQL for the scalar columns of ``spending_overview``."""
    return f"""
SELECT a.account_id, CAST(COALESCE(SUM(l.amount), 0) AS BIGINT) AS total, COUNT(l.amount) AS count,
  CAST(COALESCE(SUM(l.amount) FILTER (WHERE date_trunc('month', l.created_at AT TIME ZONE 'Asia/Seoul')
       = date_trunc('month', TIMESTAMPTZ '{as_of}' AT TIME ZONE 'Asia/Seoul')), 0) AS BIGINT) AS month_total
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN ledger l ON l.account_id = a.account_id AND l.decision = 'confirm' AND l.category IS NOT NULL
GROUP BY 1
"""


# White space as the brand rule sees it: Unicode separators, ASCII white
# space and the information separators U+001C..U+001F.
BRAND_DICTIONARY_SQL = r"""
SELECT DISTINCT account_id, brand FROM (
  SELECT account_id,
         regexp_extract(merchant, '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]*([^\s\p{Z}\x{1c}-\x{1f}\x{85}]+)', 1) AS brand
  FROM ledger
) WHERE length(brand) >= 2
"""


def spending_overview_sql(as_of: str) -> str:
    """SQL for the whole ``spending_overview`` record, arrays included."""
    return f"""
WITH s AS (
  SELECT account_id, amount, category, created_at, (created_at AT TIME ZONE 'Asia/Seoul')::date AS d
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
),
daily AS ({DAILY_TOTALS_SQL}),
dl AS (SELECT account_id, list({{'date': date, 'total': total}} ORDER BY date) AS daily FROM daily GROUP BY 1),
wl AS (
  SELECT account_id, list({{'week_start': week_start, 'total': total}} ORDER BY week_start) AS weekly
  FROM ({WEEKLY_TOTALS_SQL}) GROUP BY 1
),
cat AS (SELECT account_id, category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count FROM s GROUP BY 1, 2),
cl AS (
  SELECT account_id, CAST(SUM(total) AS BIGINT) AS total, CAST(SUM(count) AS BIGINT) AS count,
         list({{'category': category, 'total': total, 'count': count}} ORDER BY total DESC, category) AS by_category
  FROM cat GROUP BY 1
),
mt AS ({month_total_sql(as_of)})
SELECT a.account_id, coalesce(cl.total, 0) AS total, coalesce(cl.count, 0) AS count, mt.total AS month_total,
       coalesce(dl.daily, []) AS daily, coalesce(wl.weekly, []) AS weekly, coalesce(cl.by_category, []) AS by_category
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN cl USING (account_id) LEFT JOIN dl USING (account_id) LEFT JOIN wl USING (account_id)
LEFT JOIN mt USING (account_id)
"""


def query_spending_sql(as_of: str) -> str:
    """SQL for ``query_spending`` with its by_category arrays."""
    periods = " UNION ALL ".join(f"SELECT '{p}' AS period" for p in vocab.PERIODS)
    return f"""
WITH c AS (SELECT account_id, period, category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count
           FROM ({period_rows_sql(as_of)}) GROUP BY 1, 2, 3),
t AS (SELECT account_id, period, CAST(SUM(total) AS BIGINT) AS total, CAST(SUM(count) AS BIGINT) AS count,
             list({{'category': category, 'total': total, 'count': count}} ORDER BY total DESC, category) AS by_category
      FROM c GROUP BY 1, 2)
SELECT a.account_id, p.period, coalesce(t.total, 0) AS total, coalesce(t.count, 0) AS count,
       coalesce(t.by_category, []) AS by_category
FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN ({periods}) p
LEFT JOIN t ON t.account_id = a.account_id AND t.period = p.period
"""


def weekly_briefing_full_sql(as_of: str) -> str:
    """SQL for ``weekly_briefing`` including the default summary sentence."""
    return f"""
WITH c AS (
  SELECT account_id, category, CAST(SUM(amount) AS BIGINT) AS total, COUNT(*) AS count
  FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL
    AND created_at >= TIMESTAMPTZ '{as_of}' - INTERVAL 7 DAY
  GROUP BY 1, 2
),
t AS (SELECT account_id, CAST(SUM(total) AS BIGINT) AS total, CAST(SUM(count) AS BIGINT) AS count,
             list({{'category': category, 'total': total, 'count': count}} ORDER BY total DESC, category) AS by_category
      FROM c GROUP BY 1),
b AS (
  SELECT a.account_id, coalesce(t.total, 0) AS total, coalesce(t.count, 0) AS count,
         coalesce(t.by_category, []) AS by_category
  FROM (SELECT DISTINCT account_id FROM accounts) a LEFT JOIN t USING (account_id)
)
SELECT account_id, total, count, by_category,
  CASE WHEN count = 0 THEN '{vocab.BRIEFING_EMPTY}'
       ELSE format('최근 7일 동안 총 {{:,}}원을 썼고, 가장 많이 쓴 카테고리는 {{}}({{:,}}원)예요.',
                   total, by_category[1].category, by_category[1].total) END AS summary
FROM b
"""
