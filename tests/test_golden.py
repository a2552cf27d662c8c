"""Hand-worked cases of capture parsing, judging and learning.

All notification texts, replies and merchants below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wonledger.operators import extract, gate, learn
from wonledger.sources.captures import read_captures

KST = "+09:00"


def _captures(spark, rows):
    return spark.createDataFrame(
        [(i, 1, text, at, dt.datetime.fromisoformat(recv)) for i, (text, at, recv) in enumerate(rows)],
        "capture_id long, account_id long, raw_text string, captured_at string, received_at timestamp",
    )


def _payments(spark, rows):
    valid = read_captures(_captures(spark, rows)).valid
    return {(r.capture_id, r.block_index): r for r in extract.payments_from_captures(valid).collect()}


def test_layouts_and_times(spark):
    cap = "2026-08-20T18:00:00+09:00"
    recv = "2026-08-20 09:00:00"
    rows = [
        ("체크카드\n4,500원 결제 | 별빛커피\n(역삼점)\n잔액 90,000원", cap, recv),
        ("20일\n3,800원 결제\n체크카드 | 한솥 성대점 잔액 50,000원\n오후 12:06\n1,200원 결제\n"
         "체크카드 | GS25 본점 잔액 53,800원\n어제 오전 12:30", cap, recv),
        ("10,000원 출금\n내 통장 → 페이충전", cap, recv),
        ("10,000원 출금\n내 통장>> 페이충전\n오전 9:05", cap, recv),
        ("31일\n2,000원 결제 | 달빵 잔액 1원\n어제 오후 3:00", "2026-09-01T08:00:00+09:00", recv),
        ("31일\n2,000원 결제 | 달빵 잔액 1원\n오후 3:00", "2026-08-01T08:00:00+09:00", recv),
        ("1일\n2,000원 결제 | 달빵 잔액 1원\n어제 오후 11:50", "2026-08-01T08:00:00+09:00", recv),
        ("오후 1:00\n2,000원 결제 | 달빵 잔액 1원", cap, recv),
        (",원 결제 | 달빵 잔액 1원", cap, recv),
        ("１２,０００원 결제 | 전각상점\n잔액 1원", cap, recv),
    ]
    p = _payments(spark, rows)

    def local(y, mo, d, h, mi):
        return dt.datetime(y, mo, d, h, mi) - dt.timedelta(hours=9)

    capture_utc = dt.datetime(2026, 8, 20, 9, 0)
    assert (p[(0, 0)].merchant, p[(0, 0)].amount, p[(0, 0)].occurred_at) == ("별빛커피(역삼점)", 4500, capture_utc)
    assert (p[(1, 0)].merchant, p[(1, 0)].occurred_at) == ("한솥 성대점", local(2026, 8, 20, 12, 6))
    assert (p[(1, 1)].merchant, p[(1, 1)].occurred_at) == ("GS25 본점", local(2026, 8, 19, 0, 30))
    assert (p[(2, 0)].merchant, p[(2, 0)].force_escalate) == ("페이충전", True)
    assert p[(3, 0)].occurred_at == local(2026, 8, 20, 9, 5)
    assert p[(4, 0)].occurred_at == local(2026, 9, 1, 8, 0)
    assert p[(5, 0)].occurred_at == local(2026, 8, 31, 15, 0)
    assert p[(6, 0)].occurred_at == local(2026, 7, 31, 23, 50)
    assert p[(7, 0)].occurred_at == capture_utc
    assert (8, 0) not in p
    assert (p[(9, 0)].merchant, p[(9, 0)].amount) == ("전각상점", 12000)


def test_gate_boundaries(spark):
    text_a, text_b, text_c = "2,000원 결제 | 달빵 잔액 1원", "3,000원 결제 | 달빵 잔액 1원", "잔액 90,000원"
    rows = [
        (text_a, "2026-08-20T09:00:00Z", "2026-08-20 09:05:00"),       # exactly 300 s: fresh
        (text_b, "2026-08-20T09:00:00Z", "2026-08-20 09:05:01"),       # 301 s: stale
        (text_b, "2026-08-20T09:00:00Z", "2026-08-20 09:06:00"),       # resent stale text: duplicate
        ("4,000원 결제 | 달빵 잔액 1원", "2026-08-20T10:00:00Z", "2026-08-20 09:00:00"),  # future: fresh
        (text_c, "2026-08-20T09:00:00Z", "2026-08-20 09:00:00"),       # no anchor
        ("2,000원 결제 | 달빵 잔액 1원\n7,000원 결제\n흐린 글자", "2026-08-20T09:00:00Z", "2026-08-20 09:00:00"),
    ]
    caps = _captures(spark, rows)
    valid = read_captures(caps).valid
    empty_log = spark.createDataFrame([], "raw_text_hash string, account_id long, captured_at timestamp, created_at timestamp")
    st = {r.capture_id: r for r in gate.capture_status(valid, gate.first_sightings(valid, empty_log)).collect()}
    assert [st[i].status for i in range(6)] == ["accepted", "stale", "duplicate", "accepted", "parse_failed", "accepted"]
    assert (st[5].payment_count, st[5].anchors, st[5].partial) == (1, 2, True)


# Made-up model replies for the judge.
REPLIES = [
    ("카페A", 100, 1, '{"reason": "r", "decision": "search", "search_query": "카페A 업종", "confidence": 0.5}'),
    ("카페A", 100, 2, '{"reason": "커피", "decision": "confirm", "category": "카페", "confidence": 0.88}'),
    ("모름B", 100, 1, '{"reason": "r", "decision": "search", "search_query": "모름B"}'),
    ("모름B", 100, 2, '{"reason": "r", "decision": "search", "search_query": "모름B"}'),
    ("펜스C", 100, 1, '```json\n{"reason": "r", "decision": "confirm", "category": "카페", "confidence": 0.9}\n```'),
    ("새것D", 100, 1, '{"reason": "r", "decision": "confirm", "category": "커피숍"}'),
    ("낮음E", 100, 1, '{"reason": "r", "decision": "confirm", "category": "카페", "confidence": 0.01}'),
    ("격상F", 100, 1, '{"reason": "r", "decision": "escalate", "category": "카페"}'),
    ("혹시G", 100, 1, '{"reason": "r", "decision": "maybe"}'),
    ("혹시G", 100, 2, '{"reason": "r", "decision": "confirm", "category": "쇼핑"}'),
    ("깨짐H", 100, 1, '{"reason": "r", "decision": '),
    ("없음I", 100, 1, '{"reason": "r"}'),
    ("따옴J", 100, 1, "{'decision': 'confirm'}"),
]


def test_learning_sequence(spark):
    # One account, one merchant, an empty starting map: escalate, confirm, hit,
    # correction, hit, withdrawal.
    pay = spark.createDataFrame(
        [(1, "가게", 10, False, 1), (1, "가게", 20, False, 2), (1, "가게", 30, False, 3),
         (1, "가게", 50, False, 5), (1, "가게", 60, True, 6)],
        "account_id long, merchant string, amount long, force_escalate boolean, t long",
    )
    judged = spark.createDataFrame(
        [("가게", 10, "escalate", None, 0.5, "r", 1, 0), ("가게", 20, "confirm", "카페", 0.9, "r", 1, 0),
         ("가게", 30, "confirm", "음식점", 0.9, "r", 1, 0), ("가게", 50, "confirm", "음식점", 0.9, "r", 1, 0)],
        "merchant string, amount long, outcome string, category string, confidence double, reason string, calls int, searches int",
    )
    start = spark.createDataFrame([], "account_id long, merchant string, category string")
    fixes = spark.createDataFrame([(1, "가게", "베이커리", 4)], "account_id long, merchant string, category string, t long")
    got = {r.t: r for r in learn.learn_categories(pay, start, judged, ["t"], fixes).collect()}
    assert (got[1].route, got[1].decision) == ("judge", "escalate")
    assert (got[2].route, got[2].decision, got[2].category) == ("judge", "confirm", "카페")
    assert (got[3].route, got[3].category) == ("hit", "카페")
    assert (got[5].route, got[5].category) == ("hit", "베이커리")
    assert (got[6].route, got[6].decision, got[6].category) == ("withdrawal", "escalate", None)
