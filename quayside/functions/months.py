"""Reporting period helpers. A month is represented by the date of its first day."""

import re
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions import ColumnOrName, as_column, propagate_nulls

# Four-digit years allow 120,000 months, which bounds the size of any table or group with one row per month.
_PERIOD_PATTERN = r"[0-9]{4}\.(?:0[1-9]|1[0-2])"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_period(period: str) -> date:
    """Parse a job parameter such as ``2020.10`` into the first day of that month."""
    if not re.fullmatch(_PERIOD_PATTERN, period):
        raise ValueError(f"{period!r} is not a period of the form yyyy.MM")
    return date(int(period[:4]), int(period[5:]), 1)


def is_bad_period(period: ColumnOrName) -> Column:
    """Return true if the period does not match ``yyyy.MM``. Null counts as missing, not malformed."""
    return as_column(period).isNotNull() & ~as_column(period).rlike(
        rf"\A{_PERIOD_PATTERN}\z"
    )


def cast_month(period: ColumnOrName) -> Column:
    """Cast a period to a month. The input must already be validated with ``is_bad_period``."""
    return propagate_nulls(
        period, F.replace(period, F.lit("."), F.lit("-")).try_cast("date"), date.max
    )


def parse_month(period: ColumnOrName) -> Column:
    """Parse a period such as ``2020.10`` to 2020-10-01, returning null for any other format."""
    return F.when(~is_bad_period(period), cast_month(period))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid dates and other formats."""
    return F.when(
        as_column(text).rlike(_ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def month_label(month: ColumnOrName) -> Column:
    """Format a month as ``2020-10``."""
    return F.date_format(month, "yyyy-MM")


def month_label_ko(month: ColumnOrName) -> Column:
    """Format a month in Korean, as ``2020년10월``."""
    return F.date_format(month, "yyyy년MM월")


def month_index(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to an integer index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` value back to a month."""
    index = as_column(index)
    return F.make_date(
        F.floor(index / 12).cast("int"), F.pmod(index, F.lit(12)) + 1, F.lit(1)
    )


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month. Range frames count calendar months, not rows."""
    return Window.partitionBy(*keys).orderBy(month_index("month"))


def lag_months(value: ColumnOrName, months: int, *keys: str) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if the series has no row for that month."""
    return F.first(value).over(series_window(*keys).rangeBetween(-months, -months))
