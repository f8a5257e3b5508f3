"""Elapsed-time arithmetic and its display text.

All timestamps are wall-clock values without a zone (``timestamp_ntz``).
Whole seconds are counted by cutting both ends to the second and
subtracting, which counts the second boundaries crossed and never applies a
daylight-saving shift, whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobwatch.functions.packed import idiv


def as_timestamp(moment: str | _dt.datetime | Column | None) -> Column:
    """A ``timestamp_ntz`` literal for a clock reading.

    ``None`` means the session's current local time. Strings are parsed as
    wall-clock text, so the session time zone never shifts them.
    """
    if moment is None:
        return F.localtimestamp()
    if isinstance(moment, Column):
        return moment
    if isinstance(moment, _dt.datetime):
        moment = moment.isoformat(sep=" ")
    return F.lit(str(moment)).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start: Column | str, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (negative if after)."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def _two_digits(c: Column) -> Column:
    """Last two characters of '0' followed by the number's text."""
    return F.right(F.concat(F.lit("0"), c.cast("string")), F.lit(2))


def elapsed_text(seconds: Column | str) -> Column:
    """The reports' colon-separated elapsed text, quirks included.

    Fields are days mod 24, hours mod 60, minutes mod 60 and seconds mod 60,
    each written as two characters, joined by ':' and stripped of leading
    '0' and ':' characters. It reads correctly only below one day; zero
    gives the empty string. NULL stays NULL.
    """
    s = (F.col(seconds) if isinstance(seconds, str) else seconds).cast("long")
    text = F.concat_ws(
        ":",
        _two_digits(idiv(s, 86400) % 24),
        _two_digits(idiv(s, 3600) % 60),
        _two_digits(idiv(s, 60) % 60),
        _two_digits(s % 60),
    )
    return F.when(s.isNotNull(), F.ltrim(text, F.lit("0:")))


def corrected_elapsed_text(seconds: Column | str) -> Column:
    """Elapsed text that stays right past one day: ``d:hh:mm:ss``.

    Days are unbounded, hours run 0-23, zero prints as '0', and a negative
    or NULL input gives NULL.
    """
    s = (F.col(seconds) if isinstance(seconds, str) else seconds).cast("long")
    text = F.format_string(
        "%02d:%02d:%02d:%02d", idiv(s, 86400), idiv(s, 3600) % 24, idiv(s, 60) % 60, s % 60
    )
    return F.when(s == 0, F.lit("0")).when(s > 0, F.ltrim(text, F.lit("0:")))


def recorded_text(run_duration: Column | str) -> Column:
    """The failed report's duration text: the packed value read as seconds.

    '0' for zero, otherwise :func:`elapsed_text` of the undecoded value.
    """
    d = F.col(run_duration) if isinstance(run_duration, str) else run_duration
    return F.when(d == 0, F.lit("0")).otherwise(elapsed_text(d))
