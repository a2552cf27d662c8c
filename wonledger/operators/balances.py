"""Captured payments checked against the account balance printed beside them.

Each notification names the balance left after its payment. From one balance to
the next, the account should have lost exactly the payments in between. If it lost
more, money left without a capture; if less, money came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wonledger.functions import textcols as T
from wonledger.functions import timecols
from wonledger.operators import extract

BALANCE = r"(?U)잔액\s*([\d,]+)원"
# Amounts misread by OCR may have up to 19 digits, so sums need more than 64 bits.
_WIDE = "decimal(38,0)"


def printed_balance(block: Column) -> Column:
    """The first balance in a payment's block, or null."""
    return T.digits_value(F.regexp_extract(block, BALANCE, 1))


def distinct_payments(blocks: DataFrame) -> DataFrame:
    """Payments of ``extract.blocks_with_context`` rows, each once at its earliest
    time, with how often it was captured.

    A notification that stays on the screen is captured again with others. Merchant,
    amount and balance tell it from a new payment; without a balance, its time does.
    """
    read = extract.resolve_payment_time(extract.extract_payments(blocks)).select(
        "account_id", "merchant", "amount", printed_balance(F.col("block")).alias("balance"), "occurred_at")
    told_by_time = F.when(F.col("balance").isNull(), F.col("occurred_at"))
    return read.groupBy("account_id", "merchant", "amount", "balance", told_by_time.alias("_time")).agg(
        F.min("occurred_at").alias("paid_at"), F.count(F.lit(1)).alias("times_taken")).drop("_time")


def reconcile_balances(payments: DataFrame) -> DataFrame:
    """``unseen`` per ``distinct_payments`` row with a balance: the previous balance
    less all payments since, less this balance; null for an account's first one or
    if it does not fit in 64 bits.

    With ``level`` = balance + everything paid so far, that is the fall in level
    since the previous balance. Payments are summed within each account's days, and
    a small table of days carries sum and level over, so that no task gets a whole
    account.
    """
    account, day = Window.partitionBy("account_id"), ["account_id", "day"]
    order = [F.asc("paid_at"), F.desc_nulls_last("balance"), F.asc("merchant"), F.asc("amount")]
    in_day = Window.partitionBy(*day).orderBy(*order)
    paid = F.sum(F.col("amount").cast("decimal(20,0)")).over(in_day.rowsBetween(Window.unboundedPreceding, 0)).cast(_WIDE)
    rows = payments.withColumn("day", timecols.local_date(F.col("paid_at"), "UTC")).withColumn("_paid", paid)
    rows = rows.withColumn("_level", (F.col("balance") + F.col("_paid")).cast(_WIDE))

    place = F.struct("paid_at", -F.col("balance").cast(_WIDE), "merchant", "amount")
    days = rows.groupBy(*day).agg(
        F.max("_paid").alias("_sum"), F.max_by("_level", F.when(F.col("_level").isNotNull(), place)).alias("_last"))
    earlier = account.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(_WIDE)
    carried = days.select(*day, before.alias("_before"), "_last").select(
        *day, "_before", F.last((F.col("_last") + F.col("_before")).cast(_WIDE), ignorenulls=True).over(earlier).alias("_carried"))

    with_balance = rows.filter(F.col("balance").isNotNull()).withColumn("_previous", F.lag("_level").over(in_day))
    previous = F.coalesce("_previous", F.col("_carried") - F.col("_before"))
    return with_balance.join(carried, day).select(
        "account_id", "merchant", "amount", "balance", "paid_at", "times_taken",
        (previous - F.col("_level")).try_cast("bigint").alias("unseen"))


def _reconcile_sql() -> str:
    sp = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"
    return f"""
WITH p AS ({extract.accepted_payments_sql()}),
t AS ({extract.RESOLVE_PAYMENT_TIME_SQL}),
b AS (
  SELECT p.account_id, p.merchant, p.amount, t.occurred_at,
    TRY_CAST(NULLIF(replace(translate(regexp_extract(p.block, '잔액{sp}*([\\p{{Nd}},]+)원', 1),
                                      '{T._DIGITS_FROM}', '{T._DIGITS_TO}'), ',', ''), '') AS BIGINT) AS balance
  FROM p JOIN t USING (capture_id, block_index)
),
o AS (
  SELECT account_id, merchant, amount, balance, min(occurred_at) AS paid_at, count(*) AS times_taken
  FROM b GROUP BY account_id, merchant, amount, balance, CASE WHEN balance IS NULL THEN occurred_at END
),
s AS (
  SELECT *, balance + SUM(amount) OVER (PARTITION BY account_id ORDER BY paid_at, balance DESC NULLS LAST, merchant, amount
                                        ROWS UNBOUNDED PRECEDING) AS level
  FROM o
)
SELECT account_id, merchant, amount, balance, paid_at, times_taken,
  TRY_CAST(lag(level) OVER (PARTITION BY account_id ORDER BY paid_at, balance DESC, merchant, amount) - level AS BIGINT) AS unseen
FROM s WHERE balance IS NOT NULL
"""


RECONCILE_BALANCES_SQL = _reconcile_sql()
