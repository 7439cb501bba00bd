"""Column expressions shared by the jobs.

All are built from Spark's built-in functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a race start once date and time are joined by one space.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A session or lap time written m:ss.fff (minutes, seconds, milliseconds).
SESSION_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(name: Column | str) -> Column:
    """``forename surname`` from a name struct; null if either part is null.

    ``concat`` (not ``concat_ws``) keeps the null: a half-known name must
    not turn into a different name. Text is kept byte for byte.
    """
    name = _col(name)
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start from a date and an ``HH:mm:ss`` text, read in UTC.

    Null when the time is ``\\N``, null or not a valid time, or the date is
    null; the row is kept. The explicit ``+00:00`` offset makes the result
    independent of the session time zone, and ``try_to_timestamp`` returns
    null where ``to_timestamp`` would fail the job under ANSI mode.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time), F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT + " XXX"))


def position_score(position: Column | str, cutoff: int = 10) -> Column:
    """Era-independent score of a finish: ``cutoff`` for first, 1 for last scored."""
    return (F.lit(cutoff + 1) - _col(position)).cast("int")


def session_time_ms(text: Column | str) -> Column:
    """Milliseconds of an ``m:ss.fff`` time; null for ``\\N``, empty or other text."""
    text = _col(text)
    ok = text.rlike(SESSION_TIME_PATTERN)
    minutes = F.regexp_extract(text, SESSION_TIME_PATTERN, 1).cast("int")
    seconds = F.regexp_extract(text, SESSION_TIME_PATTERN, 2).cast("int")
    millis = F.regexp_extract(text, SESSION_TIME_PATTERN, 3).cast("int")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def audit_clock(at: _dt.datetime | None = None) -> Column:
    """One audit time for a whole run.

    Given a time, every job of the run stamps that literal; otherwise the
    query's start time (one value per query).
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def all_null(columns: list[Column]) -> Column:
    """True when every given column is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & c.isNull()
    return cond
