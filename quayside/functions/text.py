"""String helpers for labels and display text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.functions import ColumnOrName, as_column, propagate_nulls
from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# All characters with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
    )
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

# Korean for "other" as it appears mid-list, and for the "etc." that ends a list of examples.
_OTHER_MARKER = " 기타,"
_ETC_MARKER = " 등"


def is_leaf_label(label: ColumnOrName) -> Column:
    """Return true if the label is enclosed in parentheses, which is how reports mark leaf categories."""
    label = as_column(label)
    return label.isNotNull() & label.startswith("(") & label.endswith(")")


def unwrap_label(label: ColumnOrName) -> Column:
    """Strip a leaf label's outer parentheses and whitespace: ``( Rice (raw) )`` becomes ``Rice (raw)``."""
    return propagate_nulls(
        label,
        F.btrim(F.substring(label, 2, F.length(label) - 2), F.lit(WHITESPACE)),
        "",
    )


def format_name_with_code(name: ColumnOrName, code: ColumnOrName) -> Column:
    """Format as ``name(code)``, returning null if either part is null."""
    return F.concat(name, F.lit("("), code, F.lit(")"))


def tidy_examples(names: ColumnOrName) -> Column:
    """Format concatenated product names as examples: remove mid-list "other" entries and append "etc."."""
    return F.concat(
        F.replace(names, F.lit(_OTHER_MARKER), F.lit("")), F.lit(_ETC_MARKER)
    )


def fill_null(value: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Replace null with ``fallback``. Empty strings are preserved."""
    return F.coalesce(value, fallback)


@F.pandas_udf(StringType())
def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
    )


def spelling_key(text: ColumnOrName) -> Column:
    """Build a matching key by normalising to NFC, lowercasing and removing whitespace.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names, not fact tables.
    """
    return F.translate(F.lower(_normalize_nfc(text)), WHITESPACE, "")
