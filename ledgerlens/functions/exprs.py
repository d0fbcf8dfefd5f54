"""Column-expression helpers shared by every domain: rounding, periods,
durations, safe ratios and label normalisation. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, places: int) -> Column:
    """Round half away from zero to ``places`` and return a double.

    Spark's ``round`` is HALF_UP on the value's decimal form, which is half
    away from zero for both signs.
    """
    return F.round(col(c).cast("double"), places)


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def dec_ratio(num, den) -> Column:
    """Ratio of two decimals computed as a double, NULL for a zero divisor."""
    d = col(den)
    return F.when(d != 0, col(num).cast("double") / d.cast("double"))


def share_if(cond: Column) -> Column:
    """Share of rows where ``cond`` is true; NULL or false count as not."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, True))


def week_start(ts) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "week")


def month_start(ts) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(col(ts)), "month")


def wall_clock_seconds(ts, fraction: bool = True) -> Column:
    """Seconds of a time without zone since the start of 1970, as the clock
    shows it; the session's time zone plays no part."""
    t = col(ts)
    second = F.extract(F.lit("SECOND"), t) if fraction else F.second(t)
    days = F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + second


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with microseconds as fraction."""
    return (wall_clock_seconds(end) - wall_clock_seconds(start)).cast("double")


def whole_seconds_between(start, end) -> Column:
    """Seconds between the two times after truncating both to the second."""
    return (wall_clock_seconds(end, False) - wall_clock_seconds(start, False)).cast("double")


def months_crossed(earlier, later) -> Column:
    """Month boundaries crossed: 12 x year difference + month difference."""
    return ((F.year(col(later)) - F.year(col(earlier))) * 12
            + (F.month(col(later)) - F.month(col(earlier)))).cast("int")


def norm_label(c) -> Column:
    """Lower-case and strip leading/trailing spaces; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def ts_lit(value) -> Column:
    """A timestamp_ntz literal for a date or datetime."""
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def days_before(as_of: date, days: int) -> datetime:
    """Midnight at ``as_of - days``: the start of a "last N days" window."""
    d = as_of - timedelta(days=days)
    return datetime(d.year, d.month, d.day)


def minus_months(d: date, months: int) -> date:
    """Calendar month arithmetic clamped to the month's last day."""
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    for day in (d.day, 30, 29, 28):
        try:
            return date(y, m, day)
        except ValueError:
            continue
    raise ValueError(d)


def minmax(c, lo, hi) -> Column:
    """``(x - lo) / (hi - lo)``; NULL when the range is empty."""
    return F.when(col(hi) != col(lo),
                  (col(c) - col(lo)) / (col(hi) - col(lo)))
