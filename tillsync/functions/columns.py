"""Column expressions, all built from ``pyspark.sql.functions``.

Nothing here runs Python per row: each helper returns a Column that Spark
compiles into whole-stage generated code.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge white space removed from keys and form fields: space, tab, newline,
# carriage return, vertical tab and form feed.
EDGE_WHITESPACE = " \t\n\r\x0b\x0c"

# Exactly ten ASCII digits. ``\z`` anchors at the true end, where ``$`` would
# also accept a trailing newline.
TEN_DIGITS = r"^[0-9]{10}\z"

ISO_UTC_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

HALF = Decimal("0.5")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove edge white space (spaces, tabs, newlines); inner text is kept."""
    return F.btrim(col(c), F.lit(EDGE_WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip edge white space; an empty result becomes null."""
    s = strip_edges(c)
    return F.when(s != F.lit(""), s)


def zero_if_null(c: Column | str, default=0) -> Column:
    """``z(x)``: the value, or a default of the same type when null."""
    return F.coalesce(col(c), F.lit(default))


def series_of(receipt_no: Column | str) -> Column:
    """Text up to and including the last '/', or null without a slash."""
    r = col(receipt_no)
    return F.when(F.instr(r, "/") > 0, F.regexp_extract(r, r"(?s)^(.*/)", 1))


def seq_text_of(receipt_no: Column | str) -> Column:
    """Text after the last '/', or the whole number without a slash."""
    return F.substring_index(col(receipt_no), "/", -1)


def seq_of(seq_text: Column | str) -> Column:
    """The sequence as a bigint when it is plain ASCII digits that fit."""
    s = col(seq_text)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def with_number_parts(df, receipt_no: str = "receipt_no"):
    """Add ``series``, ``seq_text`` and ``seq`` split at the last slash."""
    return (df.withColumn("series", series_of(receipt_no))
              .withColumn("seq_text", seq_text_of(receipt_no))
              .withColumn("seq", seq_of("seq_text")))


def store_of(receipt_no: Column | str) -> Column:
    """Store code: text before the first '/'."""
    return F.substring_index(col(receipt_no), "/", 1)


def utc_wall_clock(ts: Column | str) -> Column:
    """Shift a timestamp so that formatting it shows its UTC wall clock."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wall_clock(ts))


def utc_month(ts: Column | str) -> Column:
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with milliseconds, e.g. 2026-01-05T10:15:00.000Z."""
    return F.date_format(utc_wall_clock(ts), ISO_UTC_MILLIS)


def is_ten_digit_mobile(c: Column | str) -> Column:
    """True when the text is exactly ten ASCII digits; false for null."""
    return F.coalesce(col(c).rlike(TEN_DIGITS), F.lit(False))


def money(c: Column | str, precision: int = 19, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def round_money(c: Column | str, scale: int = 2, precision: int = 19) -> Column:
    """Round half away from zero on exact decimals (SQL ``ROUND``)."""
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def halve(c: Column | str) -> Column:
    """Exact decimal half; a float literal would turn the result into a double."""
    return col(c) * F.lit(HALF)


def to_instant(value) -> datetime | None:
    """ISO text (a trailing 'Z' or no zone means UTC) or datetime as an aware UTC datetime."""
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def timestamp_literal(value) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    return F.lit(to_instant(value)).cast("timestamp")
