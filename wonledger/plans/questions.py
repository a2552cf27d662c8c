"""Runnable question and request jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonledger.operators import questions as qs
from wonledger.operators.dialogues import question_responses as respond
from wonledger.operators.requests import evaluate_requests
from wonledger.sources.store import ensure_checkpoint_dir
from wonledger.sources.tables import Tables


def flag_brand_mentions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return qs.flag_brand_mentions(t.questions, t.ledger)


def question_intents(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return qs.question_intents(t.questions, t.ledger).drop("asked_at")


def answer_questions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir, root)
    return qs.answer_questions(t.questions, t.ledger)


def answer_requests(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir, root)
    answers, _ = evaluate_requests(t.ledger, t.spend_requests)
    return answers


def list_transactions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir, root)
    _, listings = evaluate_requests(t.ledger, t.spend_requests)
    return listings


def answer_unrouted_questions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base_dir, root)
    return qs.answer_unrouted_questions(t.questions, t.ledger)


def question_responses(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Answer every question: by rule, or else from the model's recorded turns."""
    t = Tables(spark, base_dir, root)
    return respond(t.questions, t.question_turns, t.ledger)
