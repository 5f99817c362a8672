"""Select, rename and cast columns."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.schemas import CATEGORY_COLUMNS, CATEGORY_NAME_COLUMNS, VIEWS


def quoted(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that Spark can hash: those whose type contains no map or variant."""
    return [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b(?!:)", dtype)
    ]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all mapped columns at once, so two names can be swapped. Other columns are unchanged."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def strip_name_suffix(df: DataFrame) -> DataFrame:
    """Rename category columns to their fact-table names: ``cat1_name`` becomes ``cat1``."""
    return rename_columns(df, dict(zip(CATEGORY_NAME_COLUMNS, CATEGORY_COLUMNS)))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    names_to_drop = set(names)
    return df.select(
        *(quoted(name) for name in df.columns if name not in names_to_drop)
    )


def matching_columns(df: DataFrame, keywords: Iterable[str]) -> list[str]:
    """Return the column names that contain any of the keywords."""
    keywords = list(keywords)
    return [name for name in df.columns if any(keyword in name for keyword in keywords)]


def drop_matching_columns(df: DataFrame, keyword: str) -> DataFrame:
    """Drop every column whose name contains ``keyword``."""
    return drop_columns(df, matching_columns(df, [keyword]))


def transform_matching_columns(
    df: DataFrame, keywords: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to every column whose name contains any keyword, in one projection."""
    return df.withColumns(
        {name: convert(quoted(name)) for name in matching_columns(df, keywords)}
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. This is the last step before a result is published."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: quoted(name).cast("double") for name in decimal_columns}
    )


def project_view(df: DataFrame, view: str) -> DataFrame:
    """Select the columns of a view in ``schemas.VIEWS``, in order and cast to their published types."""
    return cast_decimals_to_double(df.select(*VIEWS[view]))
