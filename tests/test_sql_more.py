import os

import pytest

from oracle import assert_same
from wonledger.operators import corrections as corr
from wonledger.operators import questions as qs
from wonledger.operators import reports as rp
from wonledger.operators import spend
from wonledger.plans import questions as question_jobs
from wonledger.plans import captures as capture_jobs
from wonledger.plans import reports as report_jobs
from wonledger.sources import captures as cap_sql

FOLDERS = ["sf0.001", "sf0.01", "odd"]

CASES = {
    "read_captures": (capture_jobs.read_captures, cap_sql.READ_CAPTURES_SQL),
    "flag_stale": (capture_jobs.flag_stale, cap_sql.FLAG_STALE_SQL),
    "dedup_captures": (capture_jobs.dedup_captures, cap_sql.DEDUP_CAPTURES_SQL),
    "filter_spend": (report_jobs.filter_spend, spend.FILTER_SPEND_SQL),
    "rejected_captures": (capture_jobs.rejected_captures, cap_sql.REJECTED_CAPTURES_SQL),
    "rejected_corrections": (report_jobs.rejected_corrections, corr.REJECTED_CORRECTIONS_SQL),
    "filter_period": (report_jobs.filter_period, spend.filter_period_sql(report_jobs.AS_OF)),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), base, sql)

MORE = {
    "brand_dictionary": (report_jobs.brand_dictionary, rp.BRAND_DICTIONARY_SQL),
    "flag_brand_mentions": (question_jobs.flag_brand_mentions, qs.FLAG_BRAND_MENTIONS_SQL),
    "question_intents": (question_jobs.question_intents, qs.QUESTION_INTENTS_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(MORE))
def test_text_rules_match_sql(spark, data_dir, folder, name):
    job, sql = MORE[name]
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_extraction_matches_sql(spark, data_dir, folder):
    from wonledger.operators import extract

    base = os.path.join(data_dir, folder)
    assert_same(capture_jobs.split_payment_blocks(spark, base), base, extract.SPLIT_PAYMENT_BLOCKS_SQL)
    assert_same(capture_jobs.extract_card_payments(spark, base), base, extract.EXTRACT_CARD_PAYMENTS_SQL)
    assert_same(capture_jobs.extract_withdrawals(spark, base), base, extract.EXTRACT_WITHDRAWALS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_times_and_status_match_sql(spark, data_dir, folder):
    from wonledger.operators import extract

    base = os.path.join(data_dir, folder)
    assert_same(capture_jobs.resolve_payment_time(spark, base), base, extract.RESOLVE_PAYMENT_TIME_SQL)
    assert_same(capture_jobs.capture_status(spark, base), base, extract.CAPTURE_STATUS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_learning_and_batch_match_sql(spark, data_dir, folder):
    from wonledger.operators import learn
    from wonledger.plans import classify

    base = os.path.join(data_dir, folder)
    assert_same(classify.learn_categories(spark, base), base, learn.LEARN_CATEGORIES_SQL)
    assert_same(classify.process_captures(spark, base), base, learn.PROCESS_CAPTURES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_and_alerts_match_sql(spark, data_dir, folder):
    from wonledger.operators import learn
    from wonledger.plans import classify

    base = os.path.join(data_dir, folder)
    assert_same(classify.review_queue(spark, base), base, learn.REVIEW_QUEUE_SQL)
    assert_same(classify.review_backlog(spark, base), base, learn.REVIEW_BACKLOG_SQL)
    assert_same(classify.escalation_alerts(spark, base), base, learn.ESCALATION_ALERTS_SQL)

