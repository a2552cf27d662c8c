"""The ledger as reports read it: payments of all sources with corrections.

Parquet files are never changed. A store holds payments that were appended after
the input ledger was written, and human corrections; reading merges them:

* a payment's category is that of its correction with the largest ``seq``; a
  correction without a ``reason`` of its own was made by a person;
* ``compact_days`` writes the merged payments of a day once, so that later reads
  take the day from there and merge only what came after.

``compactions`` lists each compaction of a day and how much it holds: payments
up to ``ledger_seq`` and corrections up to commit ``correction_commit``. Its rows
are written last, so a compaction that stopped half-way is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonledger import vocab
from wonledger.sources.store import LedgerStore, with_day

COLUMNS = ("id", "account_id", "merchant", "amount", "category", "decision", "confidence", "reason", "created_at", "seq")
CORRECTION_COLUMNS = ("id", "account_id", "category", "corrected_at", "seq", "reason")
_NEVER = -(1 << 63)


def overlay(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """``rows`` (with ``correction_seq``, that of the correction they already
    have) with the latest of ``corrections``. A corrected payment is confirmed;
    its merchant, amount and time stay."""
    latest = corrections.groupBy("account_id", "id").agg(F.max(F.struct("seq", "category", "reason")).alias("_fix"))
    joined = rows.join(latest, ["account_id", "id"], "left")
    newer = F.coalesce(F.col("_fix.seq") > F.coalesce("correction_seq", F.lit(_NEVER)), F.lit(False))
    fixed = {
        "category": F.col("_fix.category"), "decision": F.lit(vocab.CONFIRM), "confidence": F.lit(None).cast("double"),
        "reason": F.coalesce("_fix.reason", F.lit(vocab.REASON_HUMAN)), "correction_seq": F.col("_fix.seq"),
    }
    return joined.select(*[F.when(newer, fixed[c]).otherwise(F.col(c)).alias(c) if c in fixed else c for c in rows.columns])


def latest_marks(store: LedgerStore, marks: str = "compactions") -> DataFrame | None:
    """The last run that did each day, from the table ``marks``, and how much it
    held; a few bytes for each day of history."""
    table = store.read(marks)
    if table is None:
        return None
    return table.groupBy("day").agg(F.max_by(F.struct("run", "ledger_seq", "correction_commit"), "number").alias("c")).select("day", "c.*")


def merged_days(store: LedgerStore, ledger: DataFrame) -> DataFrame:
    """All payments with corrections, their ``day`` and ``correction_seq``.

    ``ledger`` is the input ledger. Days that were compacted come from there;
    only later payments and corrections of such a day are merged in.
    """
    rows = with_day(ledger.select(*COLUMNS))
    stored = store.read("ledger")
    if stored is not None:
        rows = rows.unionByName(stored.select(*COLUMNS, "day"))
    rows = rows.withColumn("correction_seq", F.lit(None).cast("long"))
    corrections = store.read("corrections")
    days = latest_marks(store)
    if days is not None:
        known = F.broadcast(days)
        later = rows.join(known, "day", "left").filter("ledger_seq IS NULL OR seq > ledger_seq").select(*rows.columns)
        compacted = store.read("compacted_ledger").join(known.select("day", "run"), ["run", "day"]).select(*rows.columns)
        rows = compacted.unionByName(later)
        if corrections is not None:
            corrections = corrections.join(known, "day", "left").filter("correction_commit IS NULL OR commit > correction_commit")
    return rows if corrections is None else overlay(rows, corrections)


def merged_ledger(store: LedgerStore, ledger: DataFrame) -> DataFrame:
    """The ledger with everything in ``store``, as reports read it."""
    return merged_days(store, ledger).select(*COLUMNS)


def append_corrections(store: LedgerStore, valid: DataFrame, ledger: DataFrame) -> None:
    """Store valid corrections under the day of the payment they correct and the
    number of this commit, so that compacted ones can be left out by folder."""
    earlier = store.read("corrections")
    commit = 1 if earlier is None else (earlier.agg(F.max("commit")).first()[0] or 0) + 1
    paid = with_day(ledger.select("account_id", "id", "created_at")).drop("created_at")
    rows = valid.select(*CORRECTION_COLUMNS).join(paid, ["account_id", "id"]).withColumn("commit", F.lit(commit))
    store.append("corrections", rows, partition_by=["commit", "day"])


def held_so_far(store: LedgerStore, ledger: DataFrame) -> tuple[int, int]:
    """The largest seq of all payments and the last commit of corrections."""
    seq = [t.agg(F.max("seq")).first()[0] for t in (ledger, store.read("ledger")) if t is not None]
    corrections = store.read("corrections")
    commit = None if corrections is None else corrections.agg(F.max("commit")).first()[0]
    return max([s for s in seq if s is not None], default=_NEVER), commit or 0


def mark_days(store: LedgerStore, marks: str, days: list[dt.date], run: str, held: tuple[int, int]) -> None:
    """Note in ``marks`` that ``run`` did these days, holding what ``held`` says."""
    earlier = store.read(marks)
    number = 1 if earlier is None else (earlier.agg(F.max("number")).first()[0] or 0) + 1
    store.spark.createDataFrame(
        [(day, run, *held, number) for day in days], "day date, run string, ledger_seq long, correction_commit long, number long",
    ).coalesce(1).write.mode("append").parquet(store.path(marks))


def open_days(store: LedgerStore, marks: str = "compactions") -> DataFrame:
    """Days with stored payments or corrections that came after the last run in
    ``marks`` that did the day."""
    found = None
    for table, column in (("ledger", "seq"), ("corrections", "commit")):
        rows = store.read(table)
        if rows is not None:
            last = rows.groupBy("day").agg(F.max(column).alias("last")).select("day", F.lit(table).alias("table"), "last")
            found = last if found is None else found.unionByName(last)
    if found is None:
        return store.spark.createDataFrame([], "day date")
    days = latest_marks(store, marks)
    if days is not None:
        held = F.when(F.col("table") == "ledger", F.col("ledger_seq")).otherwise(F.col("correction_commit"))
        found = found.join(days, "day", "left").filter(held.isNull() | (F.col("last") > held))
    return found.select("day").distinct()


def compact_days(store: LedgerStore, ledger: DataFrame, before: dt.date | None = None) -> int:
    """Write the merged payments of every open day (before ``before`` if given)
    anew; returns how many days. Reports read the same before and after."""
    days = open_days(store)
    if before is not None:
        days = days.filter(F.col("day") < F.lit(before))
    chosen = [r.day for r in days.collect()]  # one value for each day of history at most
    if not chosen:
        return 0
    run = f"r{uuid.uuid4().hex}"
    held = held_so_far(store, ledger)  # before the payments are read: what arrives meanwhile counts as later
    merged_days(store, ledger).filter(F.col("day").isin(chosen)).hint("rebalance", "day").write.partitionBy(
        "day").parquet(f"{store.path('compacted_ledger')}/run={run}")
    mark_days(store, "compactions", chosen, run, held)
    return len(chosen)
