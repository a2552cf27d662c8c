"""Korean daily spend totals kept current while ledger rows stream in.

A streaming aggregation per (account, Korean date) in ``update`` mode: each
micro-batch emits the keys whose totals changed, and ``foreachBatch`` writes
them to ``batch_id=<id>`` (overwrite, so a retry replaces its own output).
The current table is, per key, the row of the latest batch. No watermark is
used: a row that arrives long after its payment date still counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wonledger import vocab
from wonledger.functions import timecols
from wonledger.operators.spend import spend_rows


def daily_updates(ledger_stream: DataFrame) -> DataFrame:
    return (
        spend_rows(ledger_stream)
        .groupBy("account_id", timecols.local_date(F.col("created_at"), vocab.REPORT_TZ).alias("date"))
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("count"))
    )


def start_daily_totals(ledger_stream: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = (
        daily_updates(ledger_stream).writeStream.outputMode("update")
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Per (account, date) the totals of the latest batch that updated it."""
    rows = spark.read.parquet(sink)
    latest = Window.partitionBy("account_id", "date").orderBy(F.desc("batch_id"))
    return (
        rows.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
        .select("account_id", "date", "total", "count")
    )


DAILY_SPEND_SQL = """
SELECT account_id, (created_at AT TIME ZONE 'Asia/Seoul')::date AS date, CAST(SUM(amount) AS BIGINT) AS total,
       COUNT(*) AS count
FROM ledger WHERE decision = 'confirm' AND category IS NOT NULL GROUP BY 1, 2
"""
