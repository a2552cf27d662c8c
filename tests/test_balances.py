"""Payments checked against printed balances."""

import datetime as dt
import os

import pytest

from oracle import assert_same
from wonledger.operators import balances, extract
from wonledger.plans import captures


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reconciled_balances_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(captures.reconcile_balances(spark, base), base, balances.RECONCILE_BALANCES_SQL)


def test_money_that_no_capture_explains(spark):
    # Made-up notifications of one account over three days.
    def text(amount, name, balance, clock):
        return f"{amount}원 결제 | {name}\n잔액 {balance}원 오전 {clock}\n"

    texts = [
        (1, text("1,000", "빵집", "99,000", "9:00")),
        (2, text("1,000", "빵집", "99,000", "9:00") + text("2,000", "서점", "97,000", "9:30")),  # the first is still shown
        (2, text("9999999999999999999", "서점", "1", "9:40")),  # too large to be read
        (3, text("500", "약국", "90,000", "8:00")),  # 6,500 are missing
        (3, text("500", "약국", "95,000", "8:30")),  # 5,500 came in
    ]
    rows = [(i, 7, t, dt.datetime(2025, 3, day), 0, dt.datetime(2025, 3, day)) for i, (day, t) in enumerate(texts)]
    frame = spark.createDataFrame(rows, "capture_id long, account_id long, raw_text string, captured_at timestamp, "
                                        "utc_offset_s int, received_at timestamp")
    paid = balances.distinct_payments(extract.blocks_with_context(frame))
    found = {(r.merchant, r.balance): (r.times_taken, r.unseen) for r in balances.reconcile_balances(paid).collect()}
    assert found == {("빵집", 99000): (2, None), ("서점", 97000): (1, 0), ("약국", 90000): (1, 6500), ("약국", 95000): (1, -5500)}
