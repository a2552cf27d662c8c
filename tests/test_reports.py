import os

import pytest

from oracle import assert_same
from wonledger.operators import reports
from wonledger.plans import reports as jobs

AS_OF = jobs.AS_OF
FOLDERS = ["sf0.001", "sf0.01", "odd"]


SCALAR_CASES = {
    "query_spending": (jobs.query_spending, reports.query_spending_totals_sql(AS_OF),
                       ["account_id", "period", "total", "count"]),
    "weekly_briefing": (jobs.weekly_briefing, reports.weekly_briefing_sql(AS_OF),
                        ["account_id", "total", "count"]),
    "spending_overview": (jobs.spending_overview, reports.spending_overview_totals_sql(AS_OF),
                          ["account_id", "total", "count", "month_total"]),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SCALAR_CASES))
def test_report_scalars_match_sql(spark, data_dir, folder, name):
    job, sql, cols = SCALAR_CASES[name]
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), base, sql, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_overview_arrays_agree(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    for r in jobs.spending_overview(spark, base).collect():
        assert r.total == sum(d.total for d in r.daily) == sum(c.total for c in r.by_category)
        assert r.total == sum(w.total for w in r.weekly)
        totals = [c.total for c in r.by_category]
        assert totals == sorted(totals, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_briefing_summaries(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    from wonledger import vocab
    for r in jobs.weekly_briefing(spark, base).collect():
        if r["count"] == 0:
            assert r.summary == vocab.BRIEFING_EMPTY
        else:
            assert f"{r.total:,}" in r.summary and r.by_category[0].category in r.summary


ARRAY_CASES = {
    "spending_overview": (jobs.spending_overview, reports.spending_overview_sql(AS_OF)),
    "query_spending": (jobs.query_spending, reports.query_spending_sql(AS_OF)),
    "weekly_briefing": (jobs.weekly_briefing, reports.weekly_briefing_full_sql(AS_OF)),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ARRAY_CASES))
def test_report_arrays_match_sql(spark, data_dir, folder, name):
    job, sql = ARRAY_CASES[name]
    base = os.path.join(data_dir, folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_summaries_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    sql = f"SELECT account_id, summary FROM ({reports.weekly_briefing_full_sql(AS_OF)})"
    assert_same(jobs.summarize_briefings(spark, base), base, sql)
