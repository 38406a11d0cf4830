"""Date parsing and calendar arithmetic.

The parsers check the shape of the text first and then use Spark's native string
to date cast, which is far cheaper per row than a pattern formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_SHAPE = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}$"


def parse_iso_date(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` or ``yyyy/MM/dd``; anything else, or an impossible date, gives null.

    A date that reads back as the same ten characters has the right shape, so most texts
    never meet the pattern.
    """
    plain = text.try_cast("date")
    return F.when((F.length(text) == 10) & (plain.cast("string") == text), plain).when(
        text.rlike(_ISO_SHAPE), F.translate(text, "/", "-").try_cast("date")
    )


def parse_yyyymmdd(number: Column) -> Column:
    """Read a ``yyyyMMdd`` number as a date; 0, null or an invalid date give null."""
    s = number.cast("string")
    iso = F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2))
    year, month, day = (F.floor(number / 10000), F.floor(number / 100) % 100, number % 100)
    in_range = (number >= F.lit(10000101)) & (number <= F.lit(99991231))
    # The first 28 days exist in every month, so only later ones need the check of the text.
    return F.when(in_range & month.between(1, 12) & day.between(1, 28), F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))).when(
        in_range, iso.try_cast("date")
    )


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``dayofweek`` would start on Sunday)."""
    return F.weekday(day) + F.lit(1)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(end, start)
