"""Question jobs over many questions: what is broadcast, and what listings add up."""

import datetime as dt
import random
from collections import Counter

import pytest

from wonledger import vocab
from wonledger.operators import questions as qs
from wonledger.operators.dialogues import question_responses
from wonledger.operators.requests import evaluate_requests, matching_highlights
from wonledger.operators.textjoin import contains_join

LEDGER = "id string, account_id long, merchant string, amount long, category string, decision string, created_at timestamp, seq long"
QUESTIONS = "question_id long, account_id long, question string, asked_at timestamp"
NOW = dt.datetime(2025, 6, 18, 10, 30, tzinfo=dt.timezone.utc)


@pytest.fixture
def tables(spark, tmp_path):
    """Questions and payments made up for these tests, read from files, whose sizes Spark goes by."""
    random.seed(3)
    rows = [(str(k), k % 2, random.choice(["빈스 강남", "오름 마트", ""]), random.randrange(1, 9), random.choice(["카페", "쇼핑"]), "confirm",
             NOW - dt.timedelta(minutes=random.choice([k, 7 * 1440 + k % 120, 60 * k])), k) for k in range(600)]
    asked = [(1, 0, "이번 주 얼마 썼어?", NOW), (2, 0, "이번 주 빈스에서 제일 비싼 결제는?", NOW), (3, 1, "지난주 무슨 요일에 많이 썼어?", NOW)]
    spark.createDataFrame(asked, QUESTIONS).write.parquet(str(tmp_path / "questions"))
    spark.createDataFrame(rows, LEDGER).write.parquet(str(tmp_path / "ledger"))
    return spark.read.parquet(str(tmp_path / "questions")), spark.read.parquet(str(tmp_path / "ledger")), rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_index_is_not_broadcast(spark, tables):
    questions, _, _ = tables
    words = spark.createDataFrame([(0, "빈스"), (1, "빈스")], "account_id long, brand string")
    hits = contains_join(questions.select("account_id", "question"), "question", words, "brand", keys=["account_id"])
    assert "Broadcast" not in plan_of(hits)
    assert [(r.account_id, r.brand) for r in hits.collect()] == [(0, "빈스")]


def test_brand_flags_are_not_broadcast(tables):
    questions, ledger, _ = tables
    flags = qs.flag_brand_mentions(questions, ledger)
    assert "Broadcast" not in plan_of(flags)
    assert {r.question_id: r.mentions_brand for r in flags.collect()} == {1: False, 2: True, 3: False}


def test_intents_are_not_broadcast(tables):
    questions, ledger, _ = tables
    intents = qs.question_intents(questions, ledger)
    assert "Broadcast" not in plan_of(intents)
    assert {r.question_id: r.intent for r in intents.collect()} == {1: "total", 2: "unrouted", 3: "unrouted"}


def test_answers_are_not_broadcast(tables):
    questions, ledger, rows = tables
    answers = qs.answer_questions(questions, ledger)
    assert "Broadcast" not in plan_of(answers)
    spent = [r[3] for r in rows if r[1] == 0 and r[6] >= NOW - dt.timedelta(7)]
    assert {r.question_id: r.answer for r in answers.collect()} == {
        1: f"이번 주 총 지출은 {sum(spent):,}원이에요 ({len(spent)}건).", 2: None, 3: None}


def test_responses_are_not_broadcast(spark, tables):
    questions, ledger, _ = tables
    turns = spark.createDataFrame([], "question_id long, step int, content string, tool_calls array<struct<name:string,arguments:string>>")
    responses = question_responses(questions, turns, ledger)
    assert "Broadcast" not in plan_of(responses)
    assert {r.question_id: r.error for r in responses.collect()} == {1: None, 2: "model_unavailable", 3: "model_unavailable"}


def test_listings_are_the_newest_payments_and_not_broadcast(spark, tables):
    _, ledger, rows = tables
    requests = spark.createDataFrame(
        [(1, 0, "list_transactions", "all", None, None, NOW), (2, 1, "list_transactions", "last_week", "카페", "빈스", NOW)],
        "request_id long, account_id long, tool string, period string, category string, merchant string, asked_at timestamp")
    _, listings = evaluate_requests(ledger, requests)
    assert "Broadcast" not in plan_of(listings)
    newest = sorted(rows, key=lambda r: (r[6], r[7]), reverse=True)
    week = dt.timedelta(7)
    expected = {
        1: [r[0] for r in newest if r[1] == 0][:vocab.MAX_LISTED],
        2: [r[0] for r in newest if r[1] == 1 and r[4] == "카페" and "빈스" in r[2] and NOW - 2 * week <= r[6] < NOW - week][:vocab.MAX_LISTED]}
    found = sorted(listings.collect(), key=lambda r: r.rank)
    assert {k: [r.id for r in found if r.request_id == k] for k in expected} == expected


def test_highlights_equal_all_matching_payments(spark, tables):
    _, ledger, rows = tables
    asks = [(k, a, "list_transactions", p, c, m, NOW) for k, (a, p, c, m) in enumerate(
        (a, p, c, m) for a in (0, 1) for p in vocab.PERIODS for c in (None, "카페") for m in (None, "빈스", "%"))]
    requests = spark.createDataFrame(
        asks, "request_id long, account_id long, tool string, period string, category string, merchant string, asked_at timestamp")
    found = {r.request_id: ((r.top.merchant, r.top.amount), r.weekday, r.listed) for r in matching_highlights(ledger, requests).collect()}
    week = dt.timedelta(7)
    inside = {
        "this_week": lambda t: t >= NOW - week, "last_week": lambda t: NOW - 2 * week <= t < NOW - week,
        "this_month": lambda t: (t.year, t.month) == (2025, 6), "last_month": lambda t: (t.year, t.month) == (2025, 5), "all": lambda t: True}
    expected = {}
    for k, account, _, period, category, merchant, _ in asks:
        hits = [r for r in rows if r[1] == account and inside[period](r[6]) and category in (None, r[4]) and (merchant != "빈스" or "빈스" in r[2])]
        if hits:
            top = max(hits, key=lambda r: (r[3], r[6], r[7]))
            days = Counter(vocab.WEEKDAY_LABELS[r[6].weekday()] for r in hits)
            expected[k] = ((top[2], top[3]), min(days, key=lambda d: (-days[d], d)), len(hits))
    assert found == expected
