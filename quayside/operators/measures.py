"""Measures derived from export and import amounts in thousand USD."""

from collections.abc import Callable
from operator import add, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import SchemaError
from quayside.functions.numbers import ratio
from quayside.schemas import COUNT_COLUMNS, WEIGHT_COLUMNS

# Thousands of USD in each larger unit: a million, and a hundred million.
UNIT_DIVISORS = {"musd": 1_000, "100musd": 100_000}
FLOW_DIRECTIONS = ("export", "import")


def _scaled_unit_columns(measure: str, kusd: Column) -> dict[str, Column]:
    return {
        f"{measure}_{unit}": kusd.cast("double") / size
        for unit, size in UNIT_DIVISORS.items()
    }


def _add_combined_measure(
    df: DataFrame, measure: str, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    kusd = combine(F.col("export_kusd"), F.col("import_kusd"))
    return df.withColumns(
        {f"{measure}_kusd": kusd, **_scaled_unit_columns(measure, kusd)}
    )


def _add_unit_values(df: DataFrame, name: str, quantity: str) -> DataFrame:
    return df.withColumns(
        {
            f"{side}_{name}": ratio(f"{side}_kusd", f"{side}_{quantity}")
            for side in FLOW_DIRECTIONS
        }
    )


def scale_amounts(df: DataFrame) -> DataFrame:
    """Add exports and imports in millions and in hundred millions of USD, unrounded."""
    exports, imports = (
        _scaled_unit_columns(side, F.col(f"{side}_kusd")) for side in FLOW_DIRECTIONS
    )
    return df.withColumns({**exports, **imports})


def add_volume(df: DataFrame) -> DataFrame:
    """Add exports plus imports in all three units."""
    return _add_combined_measure(df, "volume", add)


def add_balance(df: DataFrame) -> DataFrame:
    """Add exports minus imports in all three units, replacing a reported ``balance_kusd``."""
    return _add_combined_measure(df, "balance", sub)


def add_per_ton(df: DataFrame) -> DataFrame:
    """Add thousand USD per ton for both directions; null where the weight is null or 0."""
    return _add_unit_values(df, "per_ton", "ton")


def add_per_case(df: DataFrame) -> DataFrame:
    """Add thousand USD per customs case for both directions; null where the count is null or 0."""
    return _add_unit_values(df, "per_case", "count")


def add_measures(df: DataFrame) -> DataFrame:
    """Add scaled amounts, volume, balance, and the value per ton or, without weights, per case."""
    amounts = add_balance(add_volume(scale_amounts(df)))
    if set(WEIGHT_COLUMNS) <= set(df.columns):
        return add_per_ton(amounts)
    if set(COUNT_COLUMNS) <= set(df.columns):
        return add_per_case(amounts)
    raise SchemaError(
        f"unit values need the columns {' and '.join(WEIGHT_COLUMNS)}, or {' and '.join(COUNT_COLUMNS)}"
    )
