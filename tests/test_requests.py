import os

import pytest

from oracle import assert_same
from wonledger.operators import requests as rq
from wonledger.plans import questions as jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_answer_requests_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(jobs.answer_requests(spark, base), base, rq.ANSWER_REQUESTS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_transactions_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(jobs.list_transactions(spark, base), base, rq.LIST_TRANSACTIONS_SQL)
