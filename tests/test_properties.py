"""Property tests: rendering payments into notification text and reading
them back gives the payments; results do not depend on partitioning.

Merchant names, amounts and times are generated for the test.
"""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wonledger.operators import extract
from wonledger.plans import reports as report_jobs
from wonledger.sources.captures import read_captures

NAME_CHARS = st.sampled_from(list("가나다라마바사아자차카타파하커피빵마트ABCxyz0123 ()-*"))
names = st.text(NAME_CHARS, min_size=1, max_size=12).map(str.strip).filter(
    lambda s: s and "잔액" not in s and "원" not in s)
amounts = st.integers(min_value=1, max_value=9_999_999)
clocks = st.tuples(st.booleans(), st.integers(0, 23), st.integers(0, 59))


def _render(layout, name, amount, clock):
    money = f"{amount:,}원"
    if layout == "banner":
        return f"한별은행 체크카드\n{money} 결제 | {name}\n잔액 1,000원"
    if layout == "withdrawal":
        return f"{money} 출금\n내 한별은행 통장 → {name}"
    yesterday, hour, minute = clock
    ampm = "오후" if hour >= 12 else "오전"
    h12 = hour % 12 or 12
    mark = "어제 " if yesterday else ""
    return f"{money} 결제\n한별은행 체크카드 | {name} 잔액 5,000원\n{mark}{ampm} {h12}:{minute:02d}"


payments = st.lists(st.tuples(st.sampled_from(["banner", "centre", "withdrawal"]), names, amounts, clocks),
                    min_size=1, max_size=5)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payments)
def test_render_then_extract(spark, items):
    captured = dt.datetime(2026, 8, 20, 18, 0)
    text = "20일 목요일\n" + "\n".join(_render(*it) for it in items)
    df = spark.createDataFrame(
        [(1, 7, text, captured.isoformat() + "+09:00", captured - dt.timedelta(hours=9))],
        "capture_id long, account_id long, raw_text string, captured_at string, received_at timestamp",
    )
    got = sorted(extract.payments_from_captures(read_captures(df).valid).collect(), key=lambda r: r.block_index)
    assert [(r.merchant, r.amount, r.force_escalate) for r in got] == [
        (name, amount, layout == "withdrawal") for layout, name, amount, _ in items
    ]
    for (layout, _, _, (yesterday, hour, minute)), r in zip(items, got):
        if layout == "centre":
            local = dt.datetime(2026, 8, 20 - (1 if yesterday else 0), hour, minute)
            assert r.occurred_at == local - dt.timedelta(hours=9)
        else:
            assert r.occurred_at == captured - dt.timedelta(hours=9)


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({
                "daily": sorted(map(tuple, report_jobs.daily_totals(spark, base).collect())),
                "listing": sorted(map(tuple, report_jobs.ledger_listing(spark, base).select("id", "rank").collect())),
                "top": sorted(map(tuple, report_jobs.top_merchants(spark, base).collect())),
            })
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_bucketed_rank_equals_plain_rank_on_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from wonledger.operators import ranking

    # Made-up rows: account 1 holds most of them, spread over many days.
    rows = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7 + 2).alias("account_id"),
        (F.lit(1_700_000_000_000_000) + F.col("id") * 7919 % 20000 * 3_600_000_000).alias("seq"),
    ).withColumn("seq", F.col("seq") + F.col("account_id"))
    bucket = F.floor(F.col("seq") / F.lit(86_400_000_000))
    got = ranking.bucketed_rank(rows, ["account_id"], [F.desc("seq")], bucket)
    want = rows.withColumn("rank", F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("seq"))))
    assert sorted(map(tuple, got.select("account_id", "seq", "rank").collect())) == \
        sorted(map(tuple, want.select("account_id", "seq", "rank").collect()))
