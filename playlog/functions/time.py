"""Calendar periods and time labels.

Period bounds are local midnights in the report's zone, converted to UTC instants
one by one (months vary in length across daylight saving). With one zone they are
computed here as literals, so Parquet statistics and partition filters can use
them; with a zone per listener they are columns (``period_bounds_column``).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.functions.zones import convertible

MODES = ("week", "month", "year")
BASELINE_PERIODS = 6


@dataclass(frozen=True)
class Period:
    """A half-open range [start, end) of UTC instants with a display title."""

    mode: str
    start: _dt.datetime
    end: _dt.datetime
    baseline_start: _dt.datetime
    title: str
    tz: str


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def _add_months(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return _dt.date(index // 12, index % 12 + 1, 1)


def local_midnight(day: _dt.date, tz: str) -> _dt.datetime:
    """The UTC instant of 00:00 local time on ``day`` in ``tz`` (naive UTC)."""
    local = _dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))
    return local.astimezone(_dt.timezone.utc).replace(tzinfo=None)


def _week_title(start: _dt.date, end: _dt.date) -> str:
    def fmt(d: _dt.date) -> str:
        return f"{d.strftime('%a %b')} {d.day} {d.year}"

    return f"{fmt(start)} to {fmt(end)}"


def period(mode: str = "month", offset: int = 0, tz: str = "UTC", *, as_of) -> Period:
    """Resolve the week, month or year ``offset`` periods back from ``as_of``.

    * week: the seven days before ``as_of`` (shifted back 7 x offset days);
      the baseline is the six weeks before it.
    * month: the calendar month containing ``as_of`` minus ``offset`` months;
      the baseline is the six months before it.
    * year: the calendar year of ``as_of`` minus ``offset``; six years of baseline.

    Negative offsets look forward. ``as_of`` is a date seen in ``tz``; an unknown
    zone name falls back to UTC with a warning.
    """
    from playlog.functions.zones import checked_zone

    tz = checked_zone(tz)
    today = _as_date(as_of)
    if mode == "week":
        end_day = today - _dt.timedelta(days=7 * offset)
        start_day = end_day - _dt.timedelta(days=7)
        base_day = start_day - _dt.timedelta(days=7 * BASELINE_PERIODS)
        title = _week_title(start_day, end_day)
    elif mode == "month":
        start_day = _add_months(today.replace(day=1), -offset)
        end_day = _add_months(start_day, 1)
        base_day = _add_months(start_day, -BASELINE_PERIODS)
        title = f"{start_day.strftime('%B')} {start_day.year}"
    elif mode == "year":
        start_day = _dt.date(today.year - offset, 1, 1)
        end_day = _dt.date(start_day.year + 1, 1, 1)
        base_day = _dt.date(start_day.year - BASELINE_PERIODS, 1, 1)
        title = str(start_day.year)
    else:
        raise ValueError(f"unknown period mode {mode!r}; expected one of {MODES}")
    return Period(
        mode=mode,
        start=local_midnight(start_day, tz),
        end=local_midnight(end_day, tz),
        baseline_start=local_midnight(base_day, tz),
        title=title,
        tz=tz,
    )


def as_utc(v) -> _dt.datetime:
    """A date, datetime or ISO text as a naive UTC datetime."""
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    return as_utc(_dt.datetime.fromisoformat(str(v)))


def utc_range(start, end) -> tuple[_dt.datetime, _dt.datetime]:
    """Normalise two dates or datetimes (UTC) to naive UTC datetimes."""
    return as_utc(start), as_utc(end)


def year_range(year: int) -> tuple[_dt.datetime, _dt.datetime]:
    """[1 January, next 1 January) of a UTC calendar year."""
    return _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1)


def day_range(day) -> tuple[_dt.datetime, _dt.datetime]:
    """[00:00, next 00:00) of one UTC day."""
    d = _as_date(day)
    start = _dt.datetime(d.year, d.month, d.day)
    return start, start + _dt.timedelta(days=1)


def yyyymm(instant: _dt.datetime) -> int:
    return instant.year * 100 + instant.month


def ts_literal(instant: _dt.datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC datetime (session zone is UTC)."""
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def epoch_seconds(instant: _dt.datetime) -> int:
    return int(instant.replace(tzinfo=_dt.timezone.utc).timestamp())


# Column expressions ----------------------------------------------------------------


def local_wall_time(ts: Column, tz) -> Column:
    """The wall-clock time of an instant in ``tz`` (a zone name or a column)."""
    return F.from_utc_timestamp(ts, convertible(tz))


def local_hour_of_utc_hour(ts: Column, tz) -> Column:
    """Hour of day in ``tz`` of the instant cut down to its UTC hour.

    The listening clock truncates to the UTC hour before converting, so a play at
    10:45 UTC counts in hour 15 in Asia/Kolkata (local 16:15).
    """
    return F.hour(local_wall_time(F.date_trunc("hour", ts), tz)).cast("long")


def week_label(ts: Column) -> Column:
    """'YYYY-WW' with weeks starting on Monday; days before the first Monday are 00.

    2018-12-31 is '2018-53', 2019-01-01 '2019-00', 2019-01-07 '2019-01'.
    Spark's weekofyear is ISO-8601 and differs, so the number is computed.
    """
    week = F.floor((F.dayofyear(ts) + 6 - F.weekday(ts)) / 7).cast("int")
    return F.format_string("%d-%02d", F.year(ts), week)


def relative_age(age_seconds: Column, local_ts: Column) -> Column:
    """A play's age as the recent page prints it; a day or more (or future) is a clock time."""
    minutes = F.floor(age_seconds / 60).cast("long")
    hours = F.floor(age_seconds / 3600).cast("long")
    return (
        F.when(age_seconds < 0, F.date_format(local_ts, "h:mma"))
        .when(age_seconds < 60, F.lit("just now"))
        .when(age_seconds < 120, F.lit("1 minute ago"))
        .when(age_seconds < 3600, F.concat(minutes.cast("string"), F.lit(" minutes ago")))
        .when(age_seconds < 7200, F.lit("1 hour ago"))
        .when(age_seconds < 86400, F.concat(hours.cast("string"), F.lit(" hours ago")))
        .otherwise(F.date_format(local_ts, "h:mma"))
    )


def day_label(local_ts: Column, local_now: Column) -> Column:
    """'Today', 'Yesterday' or a date like 'Thu May 2 2019', by local calendar date."""
    days = F.datediff(F.to_date(local_now), F.to_date(local_ts))
    return (
        F.when(days == 0, F.lit("Today"))
        .when(days == 1, F.lit("Yesterday"))
        .otherwise(F.date_format(local_ts, "EEE MMM d yyyy"))
    )


def local_midnight_column(day: _dt.date, tz: Column) -> Column:
    """UTC instant of local midnight of a fixed date in a per-row zone."""
    return F.to_utc_timestamp(F.lit(day.isoformat() + " 00:00:00").cast("timestamp"), convertible(tz))


def month_period_columns(as_of, offset: int, tz: Column) -> tuple[Column, Column, Column]:
    """(baseline_start, start, end) of a month period for a per-row zone."""
    today = _as_date(as_of)
    start_day = _add_months(today.replace(day=1), -offset)
    end_day = _add_months(start_day, 1)
    base_day = _add_months(start_day, -BASELINE_PERIODS)
    return (
        local_midnight_column(base_day, tz),
        local_midnight_column(start_day, tz),
        local_midnight_column(end_day, tz),
    )


def month_period_bounds_range(as_of, offset: int) -> tuple[_dt.datetime, _dt.datetime]:
    """A UTC range holding a month period and its baseline in every zone.

    Zone offsets lie within a day of UTC, so one day of margin on each side lets a
    literal filter (pushed to the scan) precede the exact per-zone bounds.
    """
    today = _as_date(as_of)
    start_day = _add_months(today.replace(day=1), -offset)
    end_day = _add_months(start_day, 1)
    base_day = _add_months(start_day, -BASELINE_PERIODS)
    lo = _dt.datetime(base_day.year, base_day.month, base_day.day) - _dt.timedelta(days=1)
    hi = _dt.datetime(end_day.year, end_day.month, end_day.day) + _dt.timedelta(days=1)
    return lo, hi
