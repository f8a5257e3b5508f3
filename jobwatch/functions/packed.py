"""Column expressions for the scheduler's packed integer encodings.

The run log stores dates as ``yyyyMMdd`` integers, times as ``HHmmss``
integers (5 means 00:00:05) and durations as ``DDHHMMSS`` integers (130 means
1 minute 30 seconds). Everything here is a built-in Spark expression, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the run log's run_status codes, in code order 0..4.
RUN_STATUS_LABELS = {
    0: "Failed",
    1: "Succeeded",
    2: "Retry",
    3: "Canceled",
    4: "In progress",
}


def idiv(c: Column, n: int) -> Column:
    """Integer division truncating toward zero, as the scheduler's SQL does.

    ``c - c % n`` is an exact multiple of ``n``, so the division is exact.
    """
    c = c.cast("long")
    return ((c - c % F.lit(n)) / F.lit(n)).cast("long")


def run_start(run_date: Column | str, run_time: Column | str) -> Column:
    """Timestamp (without zone) of a packed date and time; NULL when invalid.

    An invalid packed value (``run_date`` 0, 29 February of a common year,
    hour 24, second 60) yields NULL rather than failing the whole job.
    """
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    t = F.col(run_time) if isinstance(run_time, str) else run_time
    year = idiv(d, 10000)
    valid = (year >= 1) & (year <= 9999) & (t >= 0) & (t % 100 <= 59) & (d >= 0)
    ts = F.try_make_timestamp_ntz(
        year.cast("int"),
        (idiv(d, 100) % 100).cast("int"),
        (d % 100).cast("int"),
        idiv(t, 10000).cast("int"),
        (idiv(t, 100) % 100).cast("int"),
        (t % 100).cast("int"),
    )
    return F.when(valid, ts)


def duration_seconds(run_duration: Column | str) -> Column:
    """Seconds in a packed ``DDHHMMSS`` duration, as a long."""
    d = F.col(run_duration) if isinstance(run_duration, str) else run_duration
    d = d.cast("long")
    return (
        idiv(d, 1000000) * 86400
        + (idiv(d, 10000) % 100) * 3600
        + (idiv(d, 100) % 100) * 60
        + d % 100
    ).cast("long")


def status_label(run_status: Column | str) -> Column:
    """Text label of a run_status code; unknown codes give NULL."""
    s = F.col(run_status) if isinstance(run_status, str) else run_status
    expr = None
    for code, label in RUN_STATUS_LABELS.items():
        expr = F.when(s == code, F.lit(label)) if expr is None else expr.when(s == code, F.lit(label))
    return expr


def exec_date_text(run_date: Column | str, run_time: Column | str) -> Column:
    """``MM/dd/yyyy HH:mm:ss`` text spliced from the packed digits.

    The date digits are sliced as text, so a short date (``0``) gives empty
    slices, exactly like the audit this reproduces. The time text is padded
    with zeros to six characters; a time longer than that has no text.
    """
    d = (F.col(run_date) if isinstance(run_date, str) else run_date).cast("string")
    t_raw = (F.col(run_time) if isinstance(run_time, str) else run_time).cast("string")
    t = F.when(F.length(t_raw) <= 6, F.lpad(t_raw, 6, "0"))
    return F.concat(
        F.substring(d, 5, 2), F.lit("/"), F.substring(d, 7, 2), F.lit("/"), F.substring(d, 1, 4),
        F.lit(" "),
        F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":"), F.substring(t, 5, 2),
    )
