"""Payments from notification text.

One capture may hold several notifications. Each amount anchor ("12,345원
결제" or "10,000원 출금") starts a block that runs to the next anchor; the
text before the first anchor is the header (the lock-screen date). Card
payments take the merchant from the banner layout, else from the
notification-centre layout; withdrawals take the destination account name
and are always escalated. The payment time is rebuilt from the header day
and the block's 12-hour clock in the capture's own wall-clock time.

All of it is narrow, codegen-friendly column work: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wonledger.functions import textcols as T

BLOCK_COLUMNS = ("capture_id", "block_index", "account_id", "kind", "amount", "block", "header")
PAYMENT_COLUMNS = ("capture_id", "block_index", "account_id", "merchant", "amount", "force_escalate")

_BLOCKS = rf"(?Us)({T.ANCHOR}.*?)(?=(?:{T.ANCHOR})|\z)"
_ANCHOR_AT_START = rf"(?U)^{T.ANCHOR_GROUPS}"


def anchor_count(text: Column) -> Column:
    """Number of amount anchors in the text, found left to right."""
    return F.regexp_count(text, F.lit(f"(?U){T.ANCHOR}"))


def text_header(text: Column) -> Column:
    """The text before the first anchor; empty without an anchor. Cut by the
    regex itself, since positions from ``regexp_instr`` count an emoji twice."""
    return F.regexp_extract(text, rf"(?Us)^(.*?){T.ANCHOR}", 1)


def blocks_with_context(captures: DataFrame) -> DataFrame:
    """One row per anchor with its block and header, keeping every column of
    the capture (time, offset, arrival) for the later steps."""
    exploded = captures.select(
        "*",
        text_header(F.col("raw_text")).alias("header"),
        F.posexplode(F.regexp_extract_all(F.col("raw_text"), F.lit(_BLOCKS), 1)).alias("block_index", "block"),
    )
    return exploded.select(
        "*",
        F.regexp_extract("block", _ANCHOR_AT_START, 2).alias("kind"),
        T.digits_value(F.regexp_extract("block", _ANCHOR_AT_START, 1)).alias("amount"),
    ).withColumn("block_index", F.col("block_index").cast("int"))


def split_payment_blocks(captures: DataFrame) -> DataFrame:
    """One row per amount anchor: block text, amount, kind and header."""
    return blocks_with_context(captures).select(*BLOCK_COLUMNS)


def _clean_name(raw: Column) -> Column:
    """Delete line feeds (other characters stay) and strip white space."""
    return T.strip_space(F.regexp_replace(raw, "\n", ""))


def card_merchant(block: Column) -> Column:
    """Merchant of a card-payment block: banner layout first, then the
    notification-centre layout; null when neither matches or it is empty."""
    found = F.coalesce(T.first_match(block, T.BANNER, 1), T.first_match(block, T.CENTRE, 1))
    return F.nullif(_clean_name(found), F.lit(""))


def withdrawal_destination(block: Column) -> Column:
    """Destination name of an account-withdrawal block, or null."""
    return F.nullif(T.strip_space(T.first_match(block, T.WITHDRAWAL, 1)), F.lit(""))


def block_kind(block: Column) -> Column:
    return F.regexp_extract(block, _ANCHOR_AT_START, 2)


def block_amount(block: Column) -> Column:
    return T.digits_value(F.regexp_extract(block, _ANCHOR_AT_START, 1))


def block_merchant(block: Column) -> Column:
    """Merchant (or withdrawal destination) of a block, null if unreadable."""
    return F.when(block_kind(block) == F.lit(T.KIND_WITHDRAWAL), withdrawal_destination(block)).otherwise(
        card_merchant(block)
    )


def readable_payments(text: Column, captured_at: Column, offset_s: Column) -> tuple[Column, Column]:
    """(anchor count, array of readable payments) of one capture, computed
    on the block array in place — no explode and no shuffle.

    Each payment is a struct of block_index, merchant, amount,
    force_escalate and occurred_at; every block is read exactly once.
    """
    header = text_header(text)
    blocks = F.regexp_extract_all(text, F.lit(_BLOCKS), 1)
    parsed = F.transform(blocks, lambda b, i: F.struct(
        i.cast("int").alias("block_index"),
        block_merchant(b).alias("merchant"),
        block_amount(b).alias("amount"),
        (block_kind(b) == F.lit(T.KIND_WITHDRAWAL)).alias("force_escalate"),
        b.alias("_block"),
    ))
    readable = F.filter(parsed, lambda p: p["amount"].isNotNull() & p["merchant"].isNotNull())
    timed = F.transform(readable, lambda p: F.struct(
        p["block_index"].alias("block_index"), p["merchant"].alias("merchant"), p["amount"].alias("amount"),
        p["force_escalate"].alias("force_escalate"),
        payment_time(p["_block"], header, captured_at, offset_s).alias("occurred_at"),
    ))
    return F.size(blocks), timed


def readable_count(text: Column) -> tuple[Column, Column]:
    """(anchor count, readable payment count) of a capture text, without
    rebuilding payment times."""
    blocks = F.regexp_extract_all(text, F.lit(_BLOCKS), 1)
    readable = F.filter(blocks, lambda b: block_amount(b).isNotNull() & block_merchant(b).isNotNull())
    return F.size(blocks), F.size(readable)


def explode_payments(rows: DataFrame, payments_col: str = "payments") -> DataFrame:
    """One row per payment of rows that carry a ``readable_payments`` array:
    capture_id, block_index, account_id, merchant, amount, force_escalate,
    occurred_at, captured_at, utc_offset_s, received_at."""
    return rows.select(
        "capture_id", "account_id", "captured_at", "utc_offset_s", "received_at",
        F.explode(payments_col).alias("_p"),
    ).select(
        "capture_id", F.col("_p.block_index").alias("block_index"), "account_id",
        F.col("_p.merchant").alias("merchant"), F.col("_p.amount").alias("amount"),
        F.col("_p.force_escalate").alias("force_escalate"), F.col("_p.occurred_at").alias("occurred_at"),
        "captured_at", "utc_offset_s", "received_at",
    )


def extract_payments(blocks: DataFrame) -> DataFrame:
    """Payments of both kinds from blocks in a single pass; blocks without an
    amount or a readable name are dropped."""
    is_withdrawal = F.col("kind") == F.lit(T.KIND_WITHDRAWAL)
    merchant = F.when(is_withdrawal, withdrawal_destination(F.col("block"))).otherwise(
        card_merchant(F.col("block"))
    )
    return (
        blocks.filter(F.col("amount").isNotNull())
        .withColumn("merchant", merchant)
        .withColumn("force_escalate", is_withdrawal)
        .filter(F.col("merchant").isNotNull())
    )


def extract_card_payments(blocks: DataFrame) -> DataFrame:
    """Card payments (kind 결제) with their merchant; force_escalate false."""
    card = blocks.filter(F.col("kind") == F.lit(T.KIND_PAYMENT))
    return extract_payments(card).select(*PAYMENT_COLUMNS)


def extract_withdrawals(blocks: DataFrame) -> DataFrame:
    """Account withdrawals (kind 출금) with their destination as merchant."""
    out = blocks.filter(F.col("kind") == F.lit(T.KIND_WITHDRAWAL))
    return extract_payments(out).select(*PAYMENT_COLUMNS)


def payment_time(block: Column, header: Column, captured_at: Column, offset_s: Column) -> Column:
    """Payment instant rebuilt from the block's clock and the header day.

    Works in the capture's wall clock (captured_at plus its offset). Without
    a clock, or with an impossible date or minute, the capture time is used
    unchanged. Year and month are the capture's (no month rollback); the
    'yesterday' mark subtracts one day.
    """
    offset_us = offset_s.cast("long") * F.lit(1_000_000)
    wall = F.timestamp_micros(F.unix_micros(captured_at) + offset_us)
    wall_date = F.date_from_unix_date(F.floor(F.unix_micros(wall) / F.lit(86_400_000_000)).cast("int"))
    # The block is scanned once for its clock; the short match is then taken
    # apart with cheap string functions.
    clock = F.regexp_extract(block, T.CLOCK, 0)
    has_clock = clock != F.lit("")
    hm = F.regexp_extract(clock, r"(?U)(\d{1,2}):(\d{2})$", 0)
    hour12 = T.ascii_digits(F.substring_index(hm, ":", 1)).try_cast("int")
    minute = T.ascii_digits(F.substring_index(hm, ":", -1)).try_cast("int")
    pm = clock.contains("오후")
    yesterday = clock.startswith("어제")
    hour = hour12 % 12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    header_day = T.ascii_digits(T.first_match(header, T.HEADER_DAY, 1)).try_cast("int")
    day = F.coalesce(header_day, F.dayofmonth(wall_date))
    rebuilt = F.try_make_timestamp(
        F.year(wall_date), F.month(wall_date), day, hour, minute,
        F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )
    shift_us = F.when(yesterday, F.lit(86_400_000_000)).otherwise(F.lit(0)) + offset_us
    resolved = F.timestamp_micros(F.unix_micros(rebuilt) - shift_us)
    return F.when(has_clock & rebuilt.isNotNull(), resolved).otherwise(captured_at)


def resolve_payment_time(payments: DataFrame) -> DataFrame:
    """Add ``occurred_at`` to payments that still carry block, header,
    captured_at and utc_offset_s."""
    return payments.withColumn(
        "occurred_at",
        payment_time(F.col("block"), F.col("header"), F.col("captured_at"), F.col("utc_offset_s")),
    )


def payments_from_captures(valid_captures: DataFrame) -> DataFrame:
    """Every extracted payment of valid captures with its time, in one narrow
    pass: capture_id, block_index, account_id, merchant, amount,
    force_escalate, occurred_at, captured_at, utc_offset_s, received_at."""
    blocks = blocks_with_context(valid_captures)
    return resolve_payment_time(extract_payments(blocks)).select(
        "capture_id", "block_index", "account_id", "merchant", "amount", "force_escalate",
        "occurred_at", "captured_at", "utc_offset_s", "received_at",
    )


# ---------------------------------------------------------------------------
# The same rules as SQL for DuckDB (RE2 has no lookahead, so blocks come from
# splitting the text at its anchors: block i = anchor i + the text after it).
# White space and digits are spelled as the Unicode classes Java's (?U) uses.
# ---------------------------------------------------------------------------

def _blocks_sql() -> str:
    from wonledger.sources.captures import VALID_CAPTURES_SQL

    sp = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"
    anchor = rf"[\p{{Nd}},]+{sp}*원{sp}*(?:결제|출금)"
    return f"""
WITH v AS ({VALID_CAPTURES_SQL}),
a AS (
  SELECT capture_id, account_id, captured_at, utc_offset_s, received_at, raw_text,
         regexp_extract_all(raw_text, '{anchor}') AS anchors,
         string_split_regex(raw_text, '{anchor}') AS pieces
  FROM v
),
b AS (
  SELECT capture_id, CAST(i - 1 AS INTEGER) AS block_index, account_id, captured_at, utc_offset_s,
         received_at, anchors[i] AS anchor, anchors[i] || pieces[i + 1] AS block, pieces[1] AS header
  FROM a, range(1, len(anchors) + 1) AS t(i)
)
SELECT capture_id, block_index, account_id, captured_at, utc_offset_s, received_at, block, header,
  regexp_extract(anchor, '(결제|출금)$', 1) AS kind,
  TRY_CAST(NULLIF(replace(translate(regexp_extract(anchor, '^([\\p{{Nd}},]+)', 1),
                                    '{T._DIGITS_FROM}', '{T._DIGITS_TO}'), ',', ''), '') AS BIGINT) AS amount
FROM b
"""


def _payments_sql() -> str:
    sp = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"
    strip = r"'^[\t\n\x{0b}\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+|[\t\n\x{0b}\f\r\x{85}\p{Z}\x{1c}-\x{1f}]+$'"
    banner = rf"(?s)결제{sp}*\|{sp}*(.+?)\n?{sp}*잔액"
    centre = rf"(?s)체크카드{sp}*\|{sp}*(.+?){sp}*잔액"
    withdrawal = rf"통장{sp}*(?:→|>+){sp}*([^\n]+?)(?:\n|$)"
    return f"""
WITH k AS ({_blocks_sql()}),
m AS (
  SELECT *, CASE WHEN kind = '출금'
    THEN NULLIF(regexp_replace(regexp_extract(block, '{withdrawal}', 1), {strip}, '', 'g'), '')
    ELSE NULLIF(regexp_replace(replace(coalesce(NULLIF(regexp_extract(block, '{banner}', 1), ''),
                                                NULLIF(regexp_extract(block, '{centre}', 1), '')),
                                       chr(10), ''), {strip}, '', 'g'), '') END AS merchant
  FROM k WHERE amount IS NOT NULL
)
SELECT capture_id, block_index, account_id, merchant, amount, kind = '출금' AS force_escalate,
       kind, captured_at, utc_offset_s, received_at, block, header
FROM m WHERE merchant IS NOT NULL
"""


SPLIT_PAYMENT_BLOCKS_SQL = f"""
SELECT capture_id, block_index, account_id, kind, amount, block, header FROM ({_blocks_sql()})
"""

EXTRACT_CARD_PAYMENTS_SQL = f"""
SELECT capture_id, block_index, account_id, merchant, amount, force_escalate
FROM ({_payments_sql()}) WHERE kind = '결제'
"""

EXTRACT_WITHDRAWALS_SQL = f"""
SELECT capture_id, block_index, account_id, merchant, amount, force_escalate
FROM ({_payments_sql()}) WHERE kind = '출금'
"""


def _times_sql() -> str:
    sp = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"
    clock = rf"(어제{sp}*)?(오전|오후){sp}*(\p{{Nd}}{{1,2}}):(\p{{Nd}}{{2}})"
    digits = f"'{T._DIGITS_FROM}', '{T._DIGITS_TO}'"
    return f"""
WITH p AS ({_payments_sql()}),
c AS (
  SELECT *, regexp_extract(block, '{clock}', 0) AS clock,
         (captured_at AT TIME ZONE 'UTC') + to_seconds(utc_offset_s) AS wall,
         TRY_CAST(translate(NULLIF(regexp_extract(header, '(\\p{{Nd}}{{1,2}})일', 1), ''), {digits}) AS INTEGER)
           AS header_day
  FROM p
),
t AS (
  SELECT *,
    TRY_CAST(translate(regexp_extract(clock, '(\\p{{Nd}}{{1,2}}):(\\p{{Nd}}{{2}})$', 1), {digits}) AS INTEGER) % 12
      + CASE WHEN contains(clock, '오후') THEN 12 ELSE 0 END AS hour,
    TRY_CAST(translate(regexp_extract(clock, '(\\p{{Nd}}{{1,2}}):(\\p{{Nd}}{{2}})$', 2), {digits}) AS INTEGER) AS minute
  FROM c
),
r AS (
  SELECT *, CASE WHEN clock <> '' THEN try(make_timestamp(year(wall), month(wall),
                                                          coalesce(header_day, day(wall)), hour, minute, 0)) END
              AS rebuilt
  FROM t
)
SELECT capture_id, block_index, account_id,
  CASE WHEN rebuilt IS NULL THEN captured_at
       ELSE timezone('UTC', rebuilt - CASE WHEN starts_with(clock, '어제') THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END
                                    - to_seconds(utc_offset_s)) END AS occurred_at,
  utc_offset_s
FROM r
"""


RESOLVE_PAYMENT_TIME_SQL = _times_sql()


def status_rows_sql() -> str:
    """SQL: gate status per valid capture, with its arrival time."""
    from wonledger.sources.captures import DEDUP_CAPTURES_SQL, VALID_CAPTURES_SQL

    sp = r"[\t\n\x{0b}\f\r\x{85}\p{Z}]"
    anchor = rf"[\p{{Nd}},]+{sp}*원{sp}*(?:결제|출금)"
    return f"""
WITH v AS ({VALID_CAPTURES_SQL}),
d AS ({DEDUP_CAPTURES_SQL}),
n AS (SELECT capture_id, COUNT(*) AS n FROM ({_payments_sql()}) GROUP BY 1),
s AS (
  SELECT v.capture_id, v.account_id, v.received_at, v.raw_text, d.is_duplicate,
         epoch_us(v.received_at) - epoch_us(v.captured_at) > 300000000 AS stale,
         CAST(len(regexp_extract_all(v.raw_text, '{anchor}')) AS INTEGER) AS anchors,
         CAST(coalesce(n.n, 0) AS INTEGER) AS extracted
  FROM v JOIN d USING (capture_id) LEFT JOIN n USING (capture_id)
),
st AS (
  SELECT *, CASE WHEN is_duplicate THEN 'duplicate' WHEN stale THEN 'stale'
                 WHEN extracted = 0 THEN 'parse_failed' ELSE 'accepted' END AS status
  FROM s
)
SELECT capture_id, account_id, status, anchors,
       CASE WHEN status = 'accepted' THEN extracted ELSE 0 END AS payment_count,
       status = 'accepted' AND extracted < anchors AS partial, received_at, raw_text
FROM st
"""


def _status_sql() -> str:
    return f"SELECT capture_id, account_id, status, anchors, payment_count, partial FROM ({status_rows_sql()})"


CAPTURE_STATUS_SQL = _status_sql()


def accepted_payments_sql() -> str:
    """SQL: payments of accepted captures."""
    return f"""
SELECT p.* FROM ({_payments_sql()}) p
JOIN ({status_rows_sql()}) s ON s.capture_id = p.capture_id AND s.status = 'accepted'
"""


def capture_quality_report_sql() -> str:
    from wonledger.sources.captures import REJECTED_CAPTURES_SQL

    return f"""
WITH r AS (
  SELECT capture_id, account_id, received_at, status, partial, payment_count FROM ({status_rows_sql()})
  UNION ALL
  SELECT capture_id, account_id, received_at, 'invalid', false, 0 FROM ({REJECTED_CAPTURES_SQL})
)
SELECT account_id, (received_at AT TIME ZONE 'Asia/Seoul')::date AS day, COUNT(*) AS captures,
  COUNT(*) FILTER (WHERE status = 'accepted') AS accepted,
  COUNT(*) FILTER (WHERE status = 'duplicate') AS duplicate,
  COUNT(*) FILTER (WHERE status = 'stale') AS stale,
  COUNT(*) FILTER (WHERE status = 'parse_failed') AS parse_failed,
  COUNT(*) FILTER (WHERE status = 'invalid') AS invalid,
  COUNT(*) FILTER (WHERE partial) AS partial,
  CAST(SUM(payment_count) AS BIGINT) AS payments
FROM r GROUP BY 1, 2
"""


CAPTURE_QUALITY_REPORT_SQL = capture_quality_report_sql()


STREAM_CAPTURES_SQL = f"SELECT capture_id, account_id, status, payment_count FROM ({status_rows_sql()})"
