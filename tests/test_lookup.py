"""Finding a batch's keys in a long history."""

import re

import pytest

from wonledger.operators import lookup

HISTORY = [("a", 1), ("b", 1), ("b", 2), (None, 1), ("1", None), (None, None)]


@pytest.mark.parametrize("most", [1_000_000, 1])
def test_matches_by_hashed_keys(spark, monkeypatch, most):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", most)
    history = spark.createDataFrame(HISTORY, "name string, account_id long")
    batch = spark.createDataFrame([("b", 1), ("b", 1), (None, 1), (None, None), ("c", 2)], "name string, account_id int")
    found = lookup.only_matching(history, batch, ["name", "account_id"])
    assert [tuple(r) for r in found.collect()] == [("b", 1)]
    found_nulls = lookup.only_matching(history, batch, ["name", "account_id"], nulls=True)
    assert {tuple(r) for r in found_nulls.collect()} == {("b", 1), (None, 1), (None, None)}
    # Names and texts of the batch stay off the driver: it gets one number for each key, or nothing.
    sent = re.findall(r"HashedRelationBroadcastMode\(List\((.*?)\),", found._jdf.queryExecution().executedPlan().toString())
    assert bool(sent) == (most > 1) and all(s.startswith("input[0, bigint") and "string" not in s for s in sent)
