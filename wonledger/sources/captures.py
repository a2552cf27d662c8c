"""Reading capture events: validate, parse the device time with its own UTC
offset, and quarantine what cannot be read.

A capture is the OCR text of one phone screenshot (``raw_text``) and the
device time it was taken (``captured_at``, ISO text with an optional offset;
no offset means UTC). Server arrival time ``received_at`` is kept as well.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted device-time text: date, 'T' or one space, time, optional fraction,
# then optionally 'Z', '+HH:MM', '-HH:MM' or '+HHMM'.
CAPTURED_AT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2})|\+([0-9]{2})([0-9]{2}))?\z"
)

VALID_COLUMNS = ("capture_id", "account_id", "raw_text", "captured_at", "utc_offset_s", "received_at")


class CaptureRead(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_device_time(text: Column) -> tuple[Column, Column]:
    """(UTC instant, offset seconds) of device-time text; nulls if unreadable.

    One regex validates the layout; the fixed-position fields are then cut
    with ``substring`` and the instant is plain arithmetic on the date's day
    number, which is cheaper than a regex group per field and independent of
    the session time zone (the date is checked by building its UTC midnight).
    """
    ok = text.rlike(CAPTURED_AT)
    tail = F.substring(text, F.lit(20), F.char_length(text))
    fraction = F.rpad(F.substring(F.regexp_extract(tail, r"^\.([0-9]+)", 1), 1, 6), 6, "0")
    zone = F.regexp_extract(tail, r"(Z|[+-][0-9]{2}:[0-9]{2}|\+[0-9]{4})\z", 1)
    hh, mi, ss = _digits(text, 12, 2), _digits(text, 15, 2), _digits(text, 18, 2)
    midnight = F.try_make_timestamp(
        _digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )
    clock_ok = (hh < 24) & (mi < 60) & (ss < 60)
    wall_us = (
        F.unix_micros(midnight)
        + ((hh * 60 + mi) * 60 + ss).cast("long") * F.lit(1_000_000)
        + fraction.try_cast("long")
    )
    sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    zone_h = F.substring(zone, 2, 2).try_cast("int")
    zone_m = F.substring(zone, -2, 2).try_cast("int")
    offset = F.when((zone == F.lit("")) | (zone == F.lit("Z")), F.lit(0)).otherwise(
        sign * (zone_h * 3600 + zone_m * 60)
    )
    good = ok & midnight.isNotNull() & clock_ok
    instant = F.timestamp_micros(wall_us - offset.cast("long") * F.lit(1_000_000))
    return F.when(good, instant), F.when(good, offset.cast("int"))


def read_captures(captures: DataFrame) -> CaptureRead:
    """Valid captures, one per capture_id, and quarantined rows.

    Deliveries are at least once, so exact repeats (same capture_id) count
    once. Null text, null time or unreadable time send a row to ``rejected``
    with its reason and original values.
    """
    once = captures.distinct()
    instant, offset = parse_device_time(F.col("captured_at"))
    parsed = once.select(
        "capture_id", "account_id", "raw_text",
        F.col("captured_at").alias("captured_at_text"),
        instant.alias("captured_at"), offset.alias("utc_offset_s"), "received_at",
    ).withColumn(
        "reject_reason",
        F.when(F.col("raw_text").isNull(), F.lit("null_text"))
        .when(F.col("captured_at_text").isNull(), F.lit("null_time"))
        .when(F.col("captured_at").isNull(), F.lit("bad_time")),
    )
    valid = parsed.filter(F.col("reject_reason").isNull()).select(*VALID_COLUMNS)
    rejected = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "capture_id", "account_id", "raw_text",
        F.col("captured_at_text").alias("captured_at"), "received_at", "reject_reason",
    )
    return CaptureRead(valid, rejected)


# SQL over the raw ``captures`` table: the valid captures, one per
# capture_id, with the device time as a UTC instant and its offset.
VALID_CAPTURES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM captures),
p AS (
  SELECT *,
    regexp_full_match(captured_at,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}|\+[0-9]{4})?') AS ok,
    try_strptime(replace(substr(captured_at, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S') AS wall,
    rpad(substr(regexp_extract(substr(captured_at, 20), '^\.([0-9]+)', 1), 1, 6), 6, '0') AS frac,
    regexp_extract(captured_at, '(Z|[+-][0-9]{2}:[0-9]{2}|\+[0-9]{4})$', 1) AS zone
  FROM d WHERE raw_text IS NOT NULL AND captured_at IS NOT NULL
),
o AS (
  SELECT *, CASE WHEN zone IN ('', 'Z') THEN 0
    ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
         * (CAST(substr(zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(zone, -2, 2) AS INTEGER) * 60) END AS off
  FROM p WHERE ok AND wall IS NOT NULL
)
SELECT capture_id, account_id, raw_text,
  timezone('UTC', wall + to_microseconds(CAST(frac AS BIGINT)) - to_seconds(off)) AS captured_at,
  CAST(off AS INTEGER) AS utc_offset_s, received_at
FROM o
"""

READ_CAPTURES_SQL = VALID_CAPTURES_SQL

FLAG_STALE_SQL = f"""
WITH v AS ({VALID_CAPTURES_SQL})
SELECT capture_id, account_id,
  CAST(epoch_us(received_at) - epoch_us(captured_at) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS delay_s,
  epoch_us(received_at) - epoch_us(captured_at) > 300000000 AS is_stale
FROM v
"""

DEDUP_CAPTURES_SQL = f"""
WITH v AS ({VALID_CAPTURES_SQL}),
h AS (SELECT *, sha256(raw_text) AS raw_text_hash FROM v),
f AS (
  SELECT capture_id, row_number() OVER (PARTITION BY account_id, raw_text_hash
                                         ORDER BY received_at, capture_id) AS r
  FROM h
)
SELECT h.capture_id, h.account_id, h.raw_text_hash,
  (f.r > 1 OR EXISTS (SELECT 1 FROM capture_log l
                      WHERE l.account_id = h.account_id AND l.raw_text_hash = h.raw_text_hash)) AS is_duplicate
FROM h JOIN f USING (capture_id)
"""


# SQL: quarantined capture rows with the reason they could not be read.
REJECTED_CAPTURES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM captures),
p AS (
  SELECT *,
    regexp_full_match(captured_at,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2}|\+[0-9]{4})?') AS ok,
    try_strptime(replace(substr(captured_at, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S') AS wall
  FROM d
)
SELECT capture_id, account_id, raw_text, captured_at, received_at,
  CASE WHEN raw_text IS NULL THEN 'null_text' WHEN captured_at IS NULL THEN 'null_time' ELSE 'bad_time' END
    AS reject_reason
FROM p WHERE raw_text IS NULL OR captured_at IS NULL OR NOT ok OR wall IS NULL
"""
