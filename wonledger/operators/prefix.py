"""Running totals looked up at arbitrary instants, without pairing rows.

Many requests ask for "spend of this account in [lo, hi)". Joining every
request to every ledger row of its account emits all pairs within the
account. Instead, with C(t) = (sum, count) of rows strictly before t,
a range total is C(hi) - C(lo), and C(t) is looked up as-of:

* rows are pre-aggregated per (key, UTC day) — a partial aggregate — and a
  running sum over those days gives the total of all days before t's day;
* within t's own day, the instant is placed among that day's rows and a
  running sum over (key, day) gives the rest.

Both windows run over bounded partitions (a key's days, a key's one day), so
a hot account is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wonledger.functions import timecols


def _day(ts: str) -> F.Column:
    return timecols.local_date(F.col(ts), "UTC")


def totals_before(rows: DataFrame, points: DataFrame, keys: Sequence[str],
                  ts: str = "created_at", value: str = "amount", at: str = "at") -> DataFrame:
    """For each row of ``points`` (with ``keys`` and the instant column ``at``),
    add ``sum_before`` and ``count_before``: totals of ``rows`` with equal keys and
    ``ts`` strictly before ``at``. A null ``at`` means +infinity (everything)."""
    keys = list(keys)
    others = [c for c in points.columns if c not in keys]
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    pts = points.withColumn("_at", F.coalesce(F.col(at), far)).withColumn("_d", _day("_at"))
    daily = rows.groupBy(*keys, _day(ts).alias("_d")).agg(
        F.sum(value).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    marks = pts.select(*keys, "_d").distinct()
    days = daily.unionByName(
        marks.select(*keys, "_d", F.lit(None).cast("long").alias("_s"), F.lit(None).cast("long").alias("_n"))
    ).withColumn("_dn", F.unix_date("_d"))
    w_days = Window.partitionBy(*keys).orderBy("_dn").rangeBetween(Window.unboundedPreceding, -1)
    before_day = days.select(
        *keys, "_d", "_n",
        F.coalesce(F.sum("_s").over(w_days), F.lit(0)).alias("_sd"),
        F.coalesce(F.sum("_n").over(w_days), F.lit(0)).alias("_nd"),
    ).filter(F.col("_n").isNull()).drop("_n")  # the marks, one for each key and day

    value_type = rows.schema[value].dataType
    same_day_rows = rows.select(
        *keys, _day(ts).alias("_d"), F.col(ts).alias("_t"), F.lit(1).alias("_k"), F.col(value).alias("_v"),
    ).join(marks.hint("merge"), [*keys, "_d"], "left_semi")
    same_day_pts = pts.select(
        *keys, "_d", F.col("_at").alias("_t"), F.lit(0).alias("_k"), F.lit(None).cast(value_type).alias("_v"),
        *others,
    )
    w_in = Window.partitionBy(*keys, "_d").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    within = same_day_rows.unionByName(same_day_pts, allowMissingColumns=True).select(
        *points.columns, "_d", "_k",
        F.coalesce(F.sum("_v").over(w_in), F.lit(0)).alias("_si"),
        F.count("_v").over(w_in).alias("_ni"),
    ).filter(F.col("_k") == 0).drop("_k")
    return within.join(before_day.hint("merge"), [*keys, "_d"]).select(
        *points.columns,
        (F.col("_sd") + F.col("_si")).cast("long").alias("sum_before"),
        (F.col("_nd") + F.col("_ni")).cast("long").alias("count_before"),
    )
