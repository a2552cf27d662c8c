import csv
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wonledger.operators import merchant_model as mm
from wonledger.plans import classify
from wonledger.plans import reports as report_jobs
from wonledger.sources.store import LedgerStore, new_run_root
from wonledger.sources.tables import Tables


def test_classifier_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ledger = Tables(spark, base).ledger
    pred = report_jobs.classify_merchants_learned(spark, base)
    labels = mm.merchant_labels(ledger).filter(mm.is_held_out(F.col("merchant")))
    row = labels.join(pred, "merchant").agg(
        F.avg((F.col("label") == F.col("category")).cast("double")).alias("acc"),
        F.min("score").alias("lo"), F.max("score").alias("hi"),
    ).collect()[0]
    assert row.acc >= 0.8
    assert 0.0 <= row.lo <= row.hi <= 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_learning_matches_sequential_replay(spark, data_dir, folder):
    """The closed-form learning equals replaying events one by one."""
    import datetime as dt

    from wonledger.operators import corrections as corr

    base = os.path.join(data_dir, folder)
    t = Tables(spark, base)
    run = classify._batch(spark, base)
    accepted = run.routed.select("capture_id", "block_index", "account_id", "merchant", "amount",
                                 "force_escalate", "received_at").collect()
    judged = {(r.merchant, r.amount): r for r in run.judged.collect()}
    start = {(r.account_id, r.merchant): r.category for r in corr.resolve_map(t.category_changes).collect()}
    fixes = corr.apply_corrections(t.ledger, t.corrections).map_changes.collect()
    events = [((r.received_at, 0, r.capture_id, r.block_index), "pay", r) for r in accepted]
    events += [((r.updated_at, 1, 0, 0), "fix", r) for r in fixes]
    events.sort(key=lambda e: e[0])
    current = dict(start)
    expected = {}
    for _, kind, r in events:
        k = (r.account_id, r.merchant)
        if kind == "fix":
            current[k] = r.category
            continue
        if r.force_escalate:
            expected[(r.capture_id, r.block_index)] = ("withdrawal", "escalate", None)
        elif k in current:
            expected[(r.capture_id, r.block_index)] = ("hit", "confirm", current[k])
        else:
            j = judged[(r.merchant, r.amount)]
            decision = j.outcome if j.outcome in ("confirm", "escalate") else None
            expected[(r.capture_id, r.block_index)] = ("judge", decision, j.category)
            if j.outcome == "confirm":
                current[k] = j.category
    got = {(r.capture_id, r.block_index): (r.route, r.decision, r.category)
           for r in classify.learn_categories(spark, base).collect()}
    assert got == expected


def test_unrouted_questions_are_answered_with_tool_calls(spark, data_dir):
    from wonledger.operators import questions as qs
    from wonledger.plans import questions as question_jobs

    base = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, base)
    unrouted = {r.question_id for r in qs.question_intents(t.questions, t.ledger).collect() if r.intent == "unrouted"}
    rows = question_jobs.answer_unrouted_questions(spark, base).collect()
    assert {r.question_id for r in rows} == unrouted
    answered = [r for r in rows if r.answer]
    assert len(answered) >= len(rows) // 2
    for r in rows:
        assert r.steps == 1 and r.used_llm is False
        assert all(c.tool in ("query_spending", "list_transactions") for c in r.calls)
        for c in r.calls:
            if c.ok and c.tool == "query_spending":
                assert f"{c.total:,}원" in r.answer


def test_model_planner_gets_each_question_once(spark, data_dir):
    import json

    from wonledger.operators import questions as qs

    base = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, base)

    def model(pdf):
        # A made-up model reply: total spend of this month for every question.
        return [json.dumps([{"tool": "query_spending", "period": "this_month"}])] * len(pdf)

    rows = qs.answer_unrouted_questions(t.questions, t.ledger, qs.ModelPlanner(model)).collect()
    assert rows and all(r.used_llm for r in rows)
    assert all(len(r.calls) == 1 and r.calls[0].period == "this_month" for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    import math

    from oracle import duck

    base = os.path.join(data_dir, folder)
    exact = {}
    for r in duck(base, "SELECT category, list(amount ORDER BY amount) AS a FROM ledger "
                        "WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1"):
        exact[r["category"]] = r["a"]
    got = report_jobs.category_amount_quantiles(spark, base).collect()
    assert {r.category for r in got} == set(exact)
    for r in got:
        values = exact[r.category]
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_summarizer_failures_affect_only_their_rows(spark, data_dir):
    from wonledger import vocab
    from wonledger.operators import reports

    base = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, base)
    briefings = reports.weekly_briefing(t.ledger, t.accounts, report_jobs.AS_OF).drop("summary")
    spenders = sorted(r.account_id for r in briefings.filter("count > 0").select("account_id").collect())
    bad = set(spenders[::3])

    def summarizer(pdf):
        # A made-up summarizer that fails for some accounts.
        if any(a in bad for a in pdf["account_id"]):
            raise RuntimeError("service down")
        return [f"요약 {total:,}원" for total in pdf["total"]]

    got = {r.account_id: r.summary for r in reports.summarize_briefings(briefings, summarizer).collect()}
    for r in briefings.collect():
        if r["count"] == 0:
            assert got[r.account_id] == vocab.BRIEFING_EMPTY
        elif r.account_id in bad:
            assert got[r.account_id] == vocab.BRIEFING_FAILED
        else:
            assert got[r.account_id] == f"요약 {r.total:,}원"


def test_corrected_ledger_overlays_winning_corrections(spark, data_dir):
    from wonledger.operators import corrections as corr

    base = os.path.join(data_dir, "odd")
    t = Tables(spark, base)
    fixed = {r.id: r for r in corr.apply_corrections(t.ledger, t.corrections).corrected.collect()}
    full = corr.corrected_ledger(t.ledger, t.corrections).collect()
    assert len(full) == t.ledger.count()
    original = {r.id: r for r in t.ledger.collect()}
    for r in full:
        if r.id in fixed:
            assert (r.category, r.decision, r.confidence, r.reason) == (
                fixed[r.id].category, "confirm", None, "사람이 직접 지정")
        else:
            assert r == original[r.id]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_rows_and_alerts_follow_the_batch(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    t = Tables(spark, base)
    run = classify._batch(spark, base)
    status = run.status.collect()
    review = run.review.collect()
    by_reason = {}
    for r in review:
        by_reason.setdefault(r.reason, []).append(r)
    assert {r.capture_id for r in by_reason.get("stale_capture", [])} == {s.capture_id for s in status if s.status == "stale"}
    assert {r.capture_id for r in by_reason.get("ocr_parse_fail", [])} == {
        s.capture_id for s in status if s.status == "parse_failed"}
    assert {r.capture_id for r in by_reason.get("partial_parse_fail", [])} == {s.capture_id for s in status if s.partial}
    failed = {(r.capture_id, r.block_index) for r in run.routed.collect() if r.judge_outcome == "failure"}
    assert {(r.capture_id, r.block_index) for r in by_reason.get("llm_unavailable", [])} == failed
    raw = {s.capture_id: s.raw_text for s in status}
    for r in review:
        if r.reason != "llm_unavailable":
            assert r.block_index is None and r.raw_text == raw[r.capture_id]
    accounts = {a.account_id: a for a in t.accounts.collect()}
    ledger = run.ledger.collect()
    expected = {(r.capture_id, r.block_index): r for r in ledger if r.decision == "escalate"
                and accounts[r.account_id].notify_topic is not None
                and accounts[r.account_id].review_base_url is not None}
    alerts = {(a.capture_id, a.block_index): a for a in run.alerts.collect()}
    assert set(alerts) == set(expected)
    for k, a in alerts.items():
        row = expected[k]
        acc = accounts[row.account_id]
        assert a.topic == acc.notify_topic and a.title == "카테고리 확인 필요"
        assert a.message == f"{row.merchant} / {row.amount:,}원"
        assert a.url == f"{acc.review_base_url}/review/{row.id}"
