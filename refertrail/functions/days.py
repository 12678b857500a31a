"""Day-number and calendar expressions.

Sources store days as integers counted from 1800-12-28. Weeks follow the
week-of-year rule in which week 1 holds 1 January and a new week starts on a
fixed weekday (Sunday by default, Monday under a Finnish session setting);
these are not ISO weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refertrail.params import EPOCH, MONDAY, SUNDAY



def _epoch() -> Column:
    return F.lit(EPOCH)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(day: Column | str) -> Column:
    """Calendar date of a day number."""
    return F.date_add(_epoch(), _col(day))


def to_day_number(d: Column | str) -> Column:
    """Day number of a date."""
    return F.datediff(_col(d), _epoch())


def year_of(day: Column | str) -> Column:
    return F.year(to_date(day)).cast("int")


def month_of(day: Column | str) -> Column:
    return F.month(to_date(day)).cast("int")


def week_of(day: Column | str, week_start: str = SUNDAY) -> Column:
    """Week of year: week 1 holds 1 January, later weeks begin on ``week_start``."""
    d = to_date(day)
    jan1 = F.trunc(d, "year")
    if week_start == SUNDAY:
        offset = F.dayofweek(jan1) - 1  # 0 when 1 January is a Sunday
    elif week_start == MONDAY:
        offset = F.weekday(jan1)  # 0 when 1 January is a Monday
    else:
        raise ValueError(f"week_start must be {SUNDAY!r} or {MONDAY!r}, got {week_start!r}")
    return (F.floor((F.dayofyear(d) - 1 + offset) / 7) + 1).cast("int")


def visit_key(patient: Column | str, day: Column | str) -> Column:
    """String key 'patient | day' used to pair visits and referrals (NULL if either is NULL)."""
    return F.concat(_col(patient), F.lit(" | "), _col(day).cast("string"))


def day_of_key(key: Column | str) -> Column:
    """The day number in a 'patient | day' key."""
    return F.substring_index(_col(key), " | ", -1).cast("int")
