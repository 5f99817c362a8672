"""Extract table cells from saved HTML pages, tolerating malformed markup."""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quayside.functions import ColumnOrName, as_column
from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Matches the rest of a tag after its name. A quoted attribute value may contain ">".
_TAG_REMAINDER_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_TAG_PATTERN = rf"</?[A-Za-z]{_TAG_REMAINDER_PATTERN}"
_HIDDEN_CONTENT_PATTERN = r"<(?is:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_HEADER_FOOTER_PATTERN = r"(?is)<(thead|tfoot)\b.*?(?:</\1\s*>|(?=<tbody\b)|\z)"
_CELL_PATTERN = (
    rf"(?is)<td\b{_TAG_REMAINDER_PATTERN}(.*?)(?=</?(?:td|th|tr|tbody)\b|\z)"
)


def _extract_after_opening_tag(page: Column, table_id: str) -> Column:
    """Return the HTML after the opening tag of the table with this id, or null if there is no such table."""
    id_lookahead = (
        rf"""(?=[^>]*?\s(?i:id)\s*=\s*(["']?){re.escape(table_id)}\1(?![\w-]))"""
    )
    return F.get(
        F.split(page, rf"<(?i:table)\b{id_lookahead}{_TAG_REMAINDER_PATTERN}", 2), 1
    )


def _extract_table_markup(remaining_html: Column) -> Column:
    """Return the markup up to the current table's closing tag, excluding nested tables."""

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        depth_delta = (
            F.when(fragment.rlike(r"(?i)\A<table\b"), 1)
            .when(fragment.rlike(r"(?i)\A</table\b"), -1)
            .otherwise(0)
        )
        depth = F.when(acc.depth < 0, acc.depth).otherwise(acc.depth + depth_delta)
        markup = F.when(depth == 0, F.concat(acc.markup, fragment)).otherwise(
            acc.markup
        )
        return F.struct(depth.alias("depth"), markup.alias("markup"))

    initial = F.struct(F.lit(0).alias("depth"), F.lit("").alias("markup"))
    return F.aggregate(
        F.split(remaining_html, r"(?i)(?=</?table\b)"),
        initial,
        merge_fragment,
        lambda acc: acc.markup,
    )


@F.pandas_udf(ArrayType(StringType()))
def _decode_entities(pages: pd.Series) -> pd.Series:
    return pages.map(
        lambda cells: [html.unescape(cell) for cell in cells], na_action="ignore"
    )


def extract_raw_cells(page: ColumnOrName, table_id: str) -> Column:
    """Extract a table's body cells in document order, with tags stripped."""
    table = _extract_table_markup(
        _extract_after_opening_tag(
            F.regexp_replace(page, _HIDDEN_CONTENT_PATTERN, ""), table_id
        )
    )
    body = F.regexp_replace(
        F.coalesce(table, F.lit("")), _HEADER_FOOTER_PATTERN, "</tr>"
    )
    return F.transform(
        F.regexp_extract_all(body, F.lit(_CELL_PATTERN)),
        lambda cell: F.regexp_replace(cell, _TAG_PATTERN, ""),
    )


def clean_cells(cells: ColumnOrName) -> Column:
    """Decode entities and collapse whitespace in ``extract_raw_cells`` output. Only arrays with ``&`` go to the UDF."""
    escaped = F.when(F.exists(cells, lambda cell: cell.contains("&")), as_column(cells))
    decoded = F.coalesce(_decode_entities(escaped), cells)
    return F.transform(
        decoded, lambda cell: F.trim(F.regexp_replace(cell, r"(?U)\s+", " "))
    )


def extract_table_cells(page: ColumnOrName, table_id: str) -> Column:
    """Extract the text of a table's body cells in document order; an empty array if there is no such table.

    Tags are stripped, entities decoded and whitespace collapsed. Empty cells keep their position. For large
    inputs, add ``extract_raw_cells`` and ``clean_cells`` as two columns instead, so each page is parsed only once.
    """
    return clean_cells(extract_raw_cells(page, table_id))
