"""Runnable report jobs: each takes a session and the folder that holds the
input tables and returns the report as a DataFrame.

``AS_OF`` is the reporting instant used when a caller does not pass one; the
question periods and the Korean month are measured from it. With the ``root`` of
a store, reports include its payments and corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wonledger.operators import chains, reports, spend
from wonledger.operators import corrections as corr
from wonledger.sources.tables import Tables

AS_OF = "2025-06-30T12:00:00Z"


def daily_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.daily_totals(Tables(spark, base_dir, root).ledger)


def weekly_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.weekly_totals(Tables(spark, base_dir, root).ledger)


def monthly_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.monthly_totals(Tables(spark, base_dir, root).ledger)


def category_totals(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.category_totals(Tables(spark, base_dir, root).ledger)


def month_total(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return reports.month_total(t.ledger, t.accounts, as_of)


def spending_overview(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return reports.spending_overview(t.ledger, t.accounts, as_of)


def filter_spend(spark: SparkSession, base_dir: str, category: str | None = None,
                 merchant: str | None = "bean", root: str | None = None) -> DataFrame:
    return spend.filter_spend(Tables(spark, base_dir, root).ledger, category, merchant)


def filter_period(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    return spend.filter_period(Tables(spark, base_dir, root).ledger, as_of)


def query_spending(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return reports.query_spending(t.ledger, t.accounts, as_of)


def compare_periods(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return reports.compare_periods(t.ledger, t.accounts, as_of)


def top_category(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    return reports.top_category(Tables(spark, base_dir, root).ledger, as_of)


def weekday_pattern(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.weekday_pattern(Tables(spark, base_dir, root).ledger)


def weekly_briefing(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return reports.weekly_briefing(t.ledger, t.accounts, as_of)


def summarize_briefings(spark: SparkSession, base_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    briefings = reports.weekly_briefing(t.ledger, t.accounts, as_of)
    return briefings.select("account_id", "summary")


def top_merchants(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.top_merchants(Tables(spark, base_dir, root).ledger)


def largest_payments(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.largest_payments(Tables(spark, base_dir, root).ledger)


def ledger_listing(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.ledger_listing(Tables(spark, base_dir, root).ledger)


def brand_dictionary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.brand_dictionary(Tables(spark, base_dir, root).ledger)


def merchant_decision_stats(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.merchant_decision_stats(Tables(spark, base_dir, root).ledger)


def category_amount_quantiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return reports.category_amount_quantiles(Tables(spark, base_dir, root).ledger)


def pending_escalations(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return corr.pending_escalations(t.ledger, t.corrections)


def get_transactions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return corr.get_transactions(t.ledger, t.corrections)


def apply_corrections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return corr.apply_corrections(t.ledger, t.corrections).corrected


def upsert_category_map(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir, root)
    return corr.upsert_category_map(t.category_changes, t.corrections, t.ledger)


def category_map_as_of(spark: SparkSession, base_dir: str,
                       at: str = "2025-04-01T00:00:00Z", root: str | None = None) -> DataFrame:
    return corr.category_map_as_of(Tables(spark, base_dir, root).category_changes, at)


def classify_merchants_learned(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    from wonledger.operators.merchant_model import classify_merchants_learned as run
    return run(Tables(spark, base_dir, root).ledger)


def rejected_corrections(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Corrections that cannot be applied: unknown category or ledger id."""
    t = Tables(spark, base_dir, root)
    return corr.apply_corrections(t.ledger, t.corrections).rejected


def judge_accuracy(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Corrected share of the model's categories by confidence."""
    t = Tables(spark, base_dir, root)
    return corr.judge_accuracy(t.ledger, t.corrections)


def merchant_chains(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The chain of every merchant, with the category its payments agree on."""
    return chains.merchant_chains(Tables(spark, base_dir, root).ledger)
