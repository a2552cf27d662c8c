"""Runnable classification and intake jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.operators import corrections as corr
from wonledger.operators import asking, extract, gate, judge, learn
from wonledger.plans import intake
from wonledger.plans.reports import AS_OF
from wonledger.sources.captures import read_captures
from wonledger.sources.store import LedgerStore, ensure_checkpoint_dir, new_run_root
from wonledger.sources.tables import Tables


def _batch(spark: SparkSession, base_dir: str, with_corrections: bool = False,
           materialize: bool = False, root: str | None = None) -> intake.CaptureRun:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir, root)
    events = None
    if with_corrections:
        fixes = corr.apply_corrections(t.ledger, t.corrections).map_changes
        events = fixes.select("account_id", "merchant", "category", F.col("updated_at").alias("_t"))
    return intake.run_capture_batch(
        t.captures, t.capture_log, t.category_changes, judge.RecordedJudge(t.replies), t.evidence,
        t.accounts, AS_OF, events, materialize,
    )


def lookup_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    valid = read_captures(t.captures).valid
    status = gate.capture_status(valid, gate.first_sightings(valid, t.capture_log), keep_payments=True)
    accepted = extract.explode_payments(status.filter(F.col("status") == F.lit(vocab.STATUS_ACCEPTED)))
    routed = learn.lookup_category(accepted, corr.resolve_map(t.category_changes))
    return routed.select("capture_id", "block_index", "account_id", "merchant", "route", "decision",
                         "category", "confidence", "reason")


def normalize_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return judge.normalize_decisions(Tables(spark, base_dir).replies)


def attach_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return judge.attach_evidence(judge.search_queries(judge.normalize_decisions(t.replies)), t.evidence)


def rule_judge(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return judge.rule_judge(t.ledger.select("merchant"), t.judge_rules)


def judge_merchants(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Judge all merchants that the map lacks; payments whose judging failed go
    to the review queue of the store at ``root`` (a new one if not given)."""
    run = _batch(spark, base_dir)
    store = LedgerStore(spark, root or new_run_root(spark, "judge_merchants"))
    store.append("review_queue", run.review.filter(F.col("reason") == vocab.REVIEW_LLM_UNAVAILABLE))
    return run.judged


def model_call_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model call that the captures need, with its message."""
    t = Tables(spark, base_dir)
    routed = _batch(spark, base_dir, with_corrections=True).routed
    return asking.model_calls(routed, judge.normalize_decisions(t.replies), t.evidence)


def learn_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    routed = _batch(spark, base_dir, with_corrections=True).routed
    return routed.select("capture_id", "block_index", "account_id", "merchant", "route", "decision",
                         "category", "confidence", "reason")


def _ledger_out(rows: DataFrame) -> DataFrame:
    return rows.select(*intake.LEDGER_OUT)


def process_captures(spark: SparkSession, base_dir: str, root: str | None = None,
                     with_corrections: bool = False) -> DataFrame:
    """Run the capture batch with the state in the store at ``root`` (a new one
    if not given) and commit it there; returns the ledger rows written. With
    ``with_corrections``, payments also use what people had corrected by then."""
    root = root or new_run_root(spark, "process_captures")
    run = _batch(spark, base_dir, with_corrections, materialize=True, root=root)
    store = LedgerStore(spark, root)
    written = intake.commit_capture_run(store, run, Tables(spark, base_dir).ledger)
    return _ledger_out(written)


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return _batch(spark, base_dir).review.select(*intake.REVIEW_OUT)


def escalation_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write one alert per new escalation to the outbox of the store at ``root``
    (a new one if not given); returns the outbox."""
    run = _batch(spark, base_dir)
    store = LedgerStore(spark, root or new_run_root(spark, "escalation_alerts"))
    store.append("alerts_outbox", run.alerts)
    return store.read("alerts_outbox").select(*intake.ALERT_OUT)


def append_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger after appending this batch: existing rows plus new rows."""
    run = _batch(spark, base_dir, materialize=True)
    store = LedgerStore(spark, new_run_root(spark, "append_ledger"))
    existing = Tables(spark, base_dir).ledger
    written = intake.commit_capture_run(store, run, existing)
    cols = ["id", "account_id", "merchant", "amount", "category", "decision", "confidence", "reason",
            "created_at", "seq"]
    return existing.select(*cols).unionByName(written.select(*cols))


def review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _batch(spark, base_dir)
    times = run.status.select("capture_id", "received_at")
    return (
        run.review.join(times, "capture_id")
        .groupBy("account_id", "reason")
        .agg(F.count(F.lit(1)).alias("items"), F.min("received_at").alias("oldest"),
             F.max("received_at").alias("newest"))
    )


def capture_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    read = read_captures(t.captures)
    status = gate.capture_status(read.valid, gate.first_sightings(read.valid, t.capture_log)).select(
        "capture_id", "account_id", "received_at", "status", "partial", "payment_count"
    )
    invalid = read.rejected.select(
        "capture_id", "account_id", "received_at", F.lit("invalid").alias("status"),
        F.lit(False).alias("partial"), F.lit(0).alias("payment_count"),
    )
    rows = status.unionByName(invalid).withColumn(
        "day", timecols.local_date(F.col("received_at"), vocab.REPORT_TZ)
    )

    def n(s: str):
        return F.count_if(F.col("status") == F.lit(s)).alias(s)

    return rows.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("captures"),
        n("accepted"), n("duplicate"), n("stale"), n("parse_failed"), n("invalid"),
        F.count_if(F.col("partial")).alias("partial"),
        F.sum("payment_count").cast("long").alias("payments"),
    )
