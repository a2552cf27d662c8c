"""Stored corrections and the accuracy report against SQL, and repeated commits."""

import os

import pytest

from oracle import assert_same, spark_rows
from wonledger.operators import chains
from wonledger.operators import corrections as corr
from wonledger.plans import corrections as correction_jobs
from wonledger.plans import reports as report_jobs
from wonledger.sources.store import LedgerStore
from wonledger.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_judge_accuracy_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(report_jobs.judge_accuracy(spark, base), base, corr.JUDGE_ACCURACY_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_corrections_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(correction_jobs.store_corrections(spark, base), base, corr.STORE_CORRECTIONS_SQL)


def test_commit_completes_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    base = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, base)
    tables = ["correction_rejects", "category_changes", "corrections"]
    whole = LedgerStore(spark, str(tmp_path / "whole"))
    correction_jobs.commit_corrections(whole, t.ledger, t.corrections)
    append = LedgerStore.append
    for stop in tables:
        store = LedgerStore(spark, str(tmp_path / stop))

        def stopping(self, table, rows, **kw):
            append(self, table, rows, **kw)
            if table == stop:
                raise InterruptedError

        monkeypatch.setattr(LedgerStore, "append", stopping)
        with pytest.raises(InterruptedError):
            correction_jobs.commit_corrections(store, t.ledger, t.corrections)
        monkeypatch.setattr(LedgerStore, "append", append)
        correction_jobs.commit_corrections(store, t.ledger, t.corrections)
        for table in tables:
            expected = whole.read(table)
            assert spark_rows(store.read(table), expected.columns) == spark_rows(expected, expected.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spread_corrections_match_sql_and_are_stored(spark, data_dir, tmp_path, folder):
    base, root = os.path.join(data_dir, folder), str(tmp_path / "store")
    changed = correction_jobs.spread_corrections(spark, base, root)
    assert_same(changed, base, corr.SPREAD_CORRECTIONS_SQL)
    reported = {r.id: (r.category, r.decision) for r in Tables(spark, base, root).ledger.collect()}
    assert all(reported[r.id] == (r.category, "confirm") for r in changed.collect())
    assert correction_jobs.spread_corrections(spark, base, root).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_merchant_chains_match_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same(report_jobs.merchant_chains(spark, base), base, chains.MERCHANT_CHAINS_SQL)


def test_chains_of_made_up_merchants(spark):
    rows = ["Bean Harbor", "BEAN HARBOR(중앙점)", " bean harbor\u00a02호점", "Beanie", "bean", "", "(x)", "  "]
    ledger = spark.createDataFrame([(m, "confirm", "카페") for m in rows], "merchant string, decision string, category string")
    got = {r.merchant: (r.chain, r.merchants) for r in chains.merchant_chains(ledger).collect()}
    assert got == {**dict.fromkeys([*rows[:3], "bean"], ("bean", 4)), "Beanie": ("beanie", 1), "(x)": ("(x)", 1), "": ("", 2), "  ": ("", 2)}
