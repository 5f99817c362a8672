"""Numeric parsing and arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import ColumnOrName, as_column
from quayside.schemas import MEASURE_TYPE

# Valid number formats after removing commas and trimming spaces. The empty string also matches.
_DECIMAL_PATTERN = r"\A(?:-?[0-9]{1,15}(?:\.[0-9]{1,3})?)?\z"
_INTEGER_PATTERN = r"\A(?:-?[0-9]{1,15})?\z"

_FIXED_POINT_SCALE = 1e12
_LIMB_BASE = 10**18
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def _clean_numeric_text(cell: ColumnOrName) -> Column:
    return F.trim(F.replace(cell, F.lit(","), F.lit("")))


def is_bad_number(cell: ColumnOrName, whole: bool = False) -> Column:
    """Return true for malformed numbers such as ``-``, ``NaN`` or ``12*``. Null or empty is missing, not malformed."""
    return as_column(cell).isNotNull() & ~_clean_numeric_text(cell).rlike(
        _INTEGER_PATTERN if whole else _DECIMAL_PATTERN
    )


def cast_number(cell: ColumnOrName, whole: bool = False) -> Column:
    """Cast a cell to a number. The input must already be validated with ``is_bad_number``."""
    return _clean_numeric_text(cell).try_cast("bigint" if whole else MEASURE_TYPE)


def parse_number(
    cell: ColumnOrName, whole: bool = False, strict: bool = False
) -> Column:
    """Parse a string such as ``-1,234.5`` as an exact decimal, or as a bigint if ``whole``.

    A malformed cell returns null, or fails the job if ``strict``.
    """
    on_malformed = (
        F.raise_error(F.concat(F.lit("unreadable figure: "), cell)) if strict else None
    )
    return F.when(is_bad_number(cell, whole), on_malformed).otherwise(
        cast_number(cell, whole)
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum the values, returning 0 for an empty or all-null group."""
    return zero_if_null(F.sum(value))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _carry(value: Column) -> Column:
    return F.call_function("div", value, F.lit(_LIMB_BASE)).cast(_WIDE_INTEGER_TYPE)


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two non-negative measure totals without precision loss, for exact comparison.

    The product can overflow Spark's 38-digit decimal precision, so it is returned as a struct of three
    base-10^18 limbs, most significant first.
    """
    a, b = (
        (as_column(operand) * 1000).cast(_WIDE_INTEGER_TYPE)
        for operand in (left, right)
    )
    low = (a % _LIMB_BASE) * (b % _LIMB_BASE)
    middle = _carry(a) * (b % _LIMB_BASE) + (a % _LIMB_BASE) * _carry(b) + _carry(low)
    high = _carry(a) * _carry(b) + _carry(middle)
    return F.struct(
        high.alias("high"),
        (middle % _LIMB_BASE).alias("middle"),
        (low % _LIMB_BASE).alias("low"),
    )


def deterministic_sum(value: ColumnOrName) -> Column:
    """Aggregate function: sum doubles of moderate magnitude in fixed point, so row order cannot affect the result."""
    fixed_point = F.rint(as_column(value) * _FIXED_POINT_SCALE).cast("bigint")
    return F.sum(fixed_point.cast("decimal(20,0)")).cast("double") / _FIXED_POINT_SCALE


def seeded_exponential(*seeds: ColumnOrName) -> Column:
    """Draw an exponentially distributed value from a hash of the seeds, so task retries are deterministic."""
    return -F.log((F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2**52)
