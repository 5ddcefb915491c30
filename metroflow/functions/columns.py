"""Column expressions shared by every model and report.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs row-at-a-time in Python.
Timestamps in the trip and turnstile feeds are zone-less wall-clock values
(``timestamp_ntz``); the helpers below avoid every conversion through the
session time zone, so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money and distance type used by the staged trip models.
DECIMAL = "decimal(38,9)"

# Text standing in for NULL inside hashed keys.
NULL_KEY_TEXT = "_null_"

# Payment type codes and their labels, as published with the trip records.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp_ntz, independent of the session zone.

    Casting a zone-less timestamp to string never consults the session zone;
    the first 19 characters drop any fraction of a second.
    """
    return F.substring(col(c).cast("string"), 1, 19)


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; NULL parts hash as ``_null_``."""
    texts = [F.coalesce(col(p).cast("string"), F.lit(NULL_KEY_TEXT)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def whole_number(c: str | Column) -> Column:
    """Read text or a float as a whole number, or NULL when it is not one.

    ``2``, `` 2`` and ``2.0`` give 2; ``2.5``, ``bad`` and the empty string give
    NULL. Going through a decimal keeps ``2.0`` valid, which a direct cast to
    ``bigint`` would reject.
    """
    d = F.trim(col(c).cast("string")).try_cast(DECIMAL)
    return F.when(d == F.floor(d), d.cast("long"))


def to_integer(c: str | Column) -> Column:
    """Round half up to a whole number and type it as ``bigint``; NULL stays NULL."""
    return F.round(col(c).try_cast(DECIMAL), 0).try_cast("long")


def to_decimal(c: str | Column) -> Column:
    """Exact amount with nine decimal places."""
    return col(c).cast(DECIMAL)


def payment_label(code: str | Column) -> Column:
    """Label of a payment type code; codes outside 1–6 and NULL give NULL."""
    code = col(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    return expr


def datetime_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp constant; going through text keeps the session zone out of it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_datetime(text: str | Column, fmt: str = DATETIME_FORMAT) -> Column:
    """Parse text as a zone-less timestamp; text that does not fit ``fmt`` gives NULL.

    ``try_to_timestamp`` decides validity (impossible dates such as February 30
    fail it); the wall-clock value itself comes from ``to_timestamp_ntz`` so
    no session time zone can shift it.
    """
    text = col(text)
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def datetime_from_parts(date_text: str | Column, time_text: str | Column) -> Column:
    """Timestamp from a ``yyyy-MM-dd`` date column and an ``HH:mm:ss`` time column."""
    return parse_datetime(F.concat(col(date_text), F.lit(" "), col(time_text)))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a zone-less timestamp (read as UTC wall clock)."""
    return F.unix_timestamp(col(ts))


def duration(start: str | Column, end: str | Column, unit: str = "seconds") -> Column:
    """Difference of whole epoch seconds, in seconds, minutes or hours; may be negative."""
    secs = epoch_seconds(end) - epoch_seconds(start)
    if unit == "seconds":
        return secs
    divisor = {"minutes": 60.0, "hours": 3600.0}[unit]
    return secs / F.lit(divisor)


def event_instant(ts: str | Column) -> Column:
    """A zone-less wall-clock timestamp as an instant (read as UTC), as watermarks require."""
    return F.timestamp_seconds(epoch_seconds(ts))


def wall_clock(instant: str | Column) -> Column:
    """The UTC wall-clock time of an instant, as timestamp_ntz (inverse of ``event_instant``)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(col(instant)).cast("decimal(18,6)"))


def day_of(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return col(ts).cast("date")


def month_start_date(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(day_of(ts), "MM")


def month_start(ts: str | Column) -> Column:
    """Midnight of the first day of the month, as timestamp_ntz."""
    return month_start_date(ts).cast("timestamp_ntz")


def year_of(ts: str | Column) -> Column:
    return F.year(day_of(ts))


def hour_of(ts: str | Column) -> Column:
    return F.hour(col(ts))


def replace_text(c: str | Column, old: str, new: str) -> Column:
    """Literal, case-sensitive substring replacement."""
    return F.replace(col(c), F.lit(old), F.lit(new))
