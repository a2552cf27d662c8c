"""Durable, append-only state of the pipeline, stored as Parquet tables.

Tables under one root folder:

* ``capture_log``      – text hashes already seen (account_id, raw_text_hash, ...)
* ``ledger``           – classified payments, partitioned by UTC ``day`` of created_at
* ``category_changes`` – change log of the merchant map (resolved on read)
* ``review_queue``     – rejected input for people to look at
* ``alerts_outbox``    – escalation alerts waiting to be delivered
* ``capture_rejects``  – capture rows that could not be read
* ``corrections``      – valid human corrections, laid over the ledger on read (see ``merged``)
* ``compacted_ledger``, ``compactions`` – days of the ledger with their corrections written in
* ``stored_totals``, ``changed_totals``, ``refreshed_days`` – daily category totals (see ``totals``)
* ``correction_rejects`` – corrections that could not be applied, with the reason
* ``history_review``   – history rows whose judging failed
* ``failed_payments``  – captured payments whose judging failed, until ``review_done`` has them

Every append is idempotent: rows whose key is already stored are skipped
(an anti join against the table), so a retried batch or a rerun of the same
input writes nothing twice. Stored keys are filtered by those of the new rows
where they are read, and a payment's id is only looked up on the day that it was
paid, so an append does not shuffle the history. The root is a shared folder (by default under the
session's ``spark.checkpoint.dir``), never a machine-local one on a cluster.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions import timecols
from wonledger.functions.lineage import checkpoint_root, ensure_checkpoint_dir
from wonledger.operators.lookup import only_matching

KEYS = {
    "capture_log": ["account_id", "raw_text_hash"],
    "ledger": ["id"],
    "category_changes": ["account_id", "merchant", "seq"],
    "review_queue": ["capture_id", "block_index", "reason"],
    "alerts_outbox": ["capture_id", "block_index"],
    "capture_rejects": ["capture_id"],
    "corrections": ["id", "account_id", "category", "corrected_at", "seq"],
    "correction_rejects": ["id", "account_id", "category", "corrected_at", "seq"],
    "history_review": ["file_id", "line_no", "reason"],
    "failed_payments": ["capture_id", "block_index"],
    "review_done": ["capture_id", "block_index", "reason"],
}


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's state under the shared root."""
    return os.path.join(checkpoint_root(spark), "wonledger", f"{name}-{uuid.uuid4().hex}")


def path_holds_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``. Any fault other than a
    missing or empty folder is raised, so it is never taken for "no state"."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        return path_holds_table(self.spark, self.path(table))

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame | None:
        """The stored table, or an empty frame shaped like ``like``."""
        if self.exists(table):
            return self.spark.read.parquet(self.path(table))
        if like is not None:
            return self.spark.createDataFrame([], like.schema)
        return None

    def append(self, table: str, rows: DataFrame, partition_by: str | list[str] | None = None,
               keep: bool = False, checked: bool = False) -> DataFrame | None:
        """Append rows whose key is not stored yet (``checked``: the caller has
        left out those that are).

        With ``keep`` the new rows are checkpointed first and returned, so
        that what is written and what the caller goes on with are the same
        rows even if a stage is recomputed (needed when they carry
        non-deterministic values such as generated sequence numbers).
        """
        ensure_checkpoint_dir(self.spark)
        keys = KEYS[table]
        fresh = rows
        if not checked and self.exists(table):
            stored = only_matching(self.spark.read.parquet(self.path(table)).select(*keys), rows, keys, nulls=True).select(
                *[F.col(k).alias(f"_stored_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
            fresh = rows.join(stored, same, "left_anti")
        fresh = fresh.dropDuplicates(keys)
        if keep:
            fresh = fresh.checkpoint()
        folders = [partition_by] if isinstance(partition_by, str) else partition_by or []
        # Rows of a folder go to one task, or to several if they are many.
        placed = fresh.hint("rebalance", *folders) if folders else fresh
        placed.write.mode("append").partitionBy(*folders).parquet(self.path(table))
        return fresh if keep else None


def with_day(ledger_rows: DataFrame) -> DataFrame:
    """Partition column of the ledger: UTC date of created_at."""
    return ledger_rows.withColumn("day", timecols.local_date(F.col("created_at"), "UTC"))


def days_of(payments: DataFrame) -> list[dt.date]:
    """The UTC days of ``payments``: one value for each day of history at most."""
    found = with_day(payments.select("created_at")).select("day").filter("day IS NOT NULL").distinct().collect()
    return sorted(r.day for r in found)


def on_days(ledger: DataFrame, days: list[dt.date]) -> DataFrame:
    """The payments of ``ledger`` on these UTC days. Of a stored ledger only their
    folders are opened; of any other, only parts with payments of that time."""
    if "day" in ledger.columns:
        return ledger.filter(F.col("day").isin(days))
    if not days:
        return ledger.limit(0)
    start, end = timecols.instant(f"{days[0]}T00:00:00Z"), timecols.instant(f"{days[-1] + dt.timedelta(days=1)}T00:00:00Z")
    within = ledger.filter((F.col("created_at") >= start) & (F.col("created_at") < end))
    return with_day(within).filter(F.col("day").isin(days)).drop("day")


def append_ledger(ledgers: list[DataFrame | None], new_rows: DataFrame, order: list[str],
                  days: list[dt.date] | None = None) -> DataFrame:
    """New ledger rows that no ledger has yet (by id), each given a seq above
    every existing seq, increasing in ``order``.

    A payment has the same time in every attempt to store it, so its id is only
    looked up on the ``days`` of the new rows. The order is a distributed range
    sort; seq numbers come from ``monotonically_increasing_id`` over the sorted
    partitions, so no single task numbers all rows. The result must be written
    once and read back.
    """
    ledgers = [ledger for ledger in ledgers if ledger is not None]
    days = days_of(new_rows) if days is None else days
    ids = reduce(DataFrame.unionByName, [on_days(ledger, days).select("id") for ledger in ledgers])
    fresh = new_rows.join(only_matching(ids, new_rows, ["id"]), "id", "left_anti").dropDuplicates(["id"])
    existing = reduce(DataFrame.unionByName, [ledger.select("seq") for ledger in ledgers])
    base = existing.select(F.coalesce(F.max("seq"), F.lit(0)).alias("m")).scalar()
    return fresh.orderBy(*order).withColumn("seq", base + F.lit(1) + F.monotonically_increasing_id())


def number_after(existing_seq: DataFrame, rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with a ``seq`` above every seq in ``existing_seq``, increasing
    in ``order`` (a distributed range sort; see ``append_ledger``)."""
    base = existing_seq.select(F.coalesce(F.max("seq"), F.lit(0)).alias("m")).scalar()
    return rows.orderBy(*order).withColumn("seq", base + F.lit(1) + F.monotonically_increasing_id())
