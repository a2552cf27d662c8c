"""Text patterns of bank notifications and string helpers.

Java regular expressions treat ``\\d`` and ``\\s`` as ASCII unless the
``(?U)`` flag is set, and ``.`` stops at ``\\r`` unless ``(?s)`` or ``(?d)``
is set; every pattern here sets the flags it needs so that digits and white
space include all of Unicode, as notifications captured by OCR often carry
full-width digits and non-breaking spaces.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount anchor of one payment: "12,345원 결제" or "10,000원 출금".
ANCHOR = r"[\d,]+\s*원\s*(?:결제|출금)"
ANCHOR_GROUPS = r"([\d,]+)\s*원\s*(결제|출금)"
# Merchant in the banner layout: "결제 | <name>" up to the balance line.
BANNER = r"(?Us)결제\s*\|\s*(.+?)\n?\s*잔액"
# Merchant in the notification-centre layout: "체크카드 | <name> 잔액".
CENTRE = r"(?Us)체크카드\s*\|\s*(.+?)\s*잔액"
# Destination of an account withdrawal: "통장 → <name>" or "통장 >> <name>".
WITHDRAWAL = r"(?Ud)통장\s*(?:→|>+)\s*([^\n]+?)(?:\n|$)"
# 12-hour clock of one payment, optionally marked "yesterday".
CLOCK = r"(?U)(어제\s*)?(오전|오후)\s*(\d{1,2}):(\d{2})"
# Day of month in the lock-screen header, e.g. "20일".
HEADER_DAY = r"(?U)(\d{1,2})일"

KIND_PAYMENT = "결제"
KIND_WITHDRAWAL = "출금"

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"


def strip_space(col: Column) -> Column:
    """Remove white space at both ends (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, rf"(?U)^{_SPACE}+|{_SPACE}+$", "")


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode
    database: decimal digits come in runs of ten from zero to nine."""
    src, dst = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None and cp >= 0x80:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def ascii_digits(col: Column) -> Column:
    """Replace every non-ASCII decimal digit with its ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def digits_value(col: Column) -> Column:
    """Integer value of a string of digits and commas; null when no digit
    remains or the value does not fit in 64 bits."""
    digits = F.regexp_replace(ascii_digits(col), ",", "")
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def first_match(text: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of the first match, or null when there is no match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
