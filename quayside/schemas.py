"""Input table schemas and column lists for the published tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.errors import SchemaError
from quayside.vocabulary import CONCORDANCE_HEADERS

# Weights and amounts have at most 15 integer digits and 3 decimal places. They stay decimal
# until a result is published, so sums and comparisons do not depend on row order.
MEASURE_TYPE = DecimalType(18, 3)

CATEGORY_COLUMNS = ["cat1", "cat2", "cat3", "cat4", "cat5"]
CATEGORY_NAME_COLUMNS = [f"{level}_name" for level in CATEGORY_COLUMNS]
CONCORDANCE_CELLS = ["hs10", *CONCORDANCE_HEADERS]
HS6_NAME_COLUMNS = ["hs6", "hs6_name", "hs6_name_en", "effective_from"]

WEIGHT_COLUMNS = ["export_ton", "import_ton"]
AMOUNT_COLUMNS = ["export_kusd", "import_kusd"]
COUNT_COLUMNS = ["export_count", "import_count"]
FLOW_MEASURES = [*WEIGHT_COLUMNS, *AMOUNT_COLUMNS]

_WEIGHT_CELLS = ["export_weight", "import_weight"]
_AMOUNT_CELLS = ["export_amount", "import_amount", "balance"]

# Source columns for each report kind, keyed by download folder name.
REPORT_CELLS = {
    "category": ["period", "direction", "label", "weight", "amount"],
    "country_category": ["period", "country", "direction", "label", "weight", "amount"],
    "product": [
        "period",
        "product_code",
        "product_name",
        *_WEIGHT_CELLS,
        *_AMOUNT_CELLS,
    ],
    "country": ["period", "country", *COUNT_COLUMNS, *_AMOUNT_CELLS],
    "hs10": ["period", "product_code", "product_name", *_WEIGHT_CELLS, *_AMOUNT_CELLS],
}
REPORT_TABLES = [f"raw_{kind}" for kind in REPORT_CELLS]


def _fields(names: Iterable[str], data_type: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(names, StringType())


def _long_fields(*names: str) -> list[StructField]:
    return _fields(names, LongType())


_SAVED_AT_FIELD = StructField("saved_at", TimestampNTZType())
_LINEAGE_FIELDS = [*_long_fields("src_order", "file_id"), _SAVED_AT_FIELD]

INPUT_SCHEMAS = {
    "raw_category": StructType(
        [*_LINEAGE_FIELDS, *_string_fields(*REPORT_CELLS["category"])]
    ),
    "raw_country_category": StructType(
        [*_LINEAGE_FIELDS, *_string_fields(*REPORT_CELLS["country_category"])]
    ),
    "raw_product": StructType(
        [*_LINEAGE_FIELDS, *_string_fields(*REPORT_CELLS["product"])]
    ),
    "raw_country": StructType(
        [*_LINEAGE_FIELDS, *_string_fields(*REPORT_CELLS["country"])]
    ),
    "raw_hs10": StructType(
        [
            *_LINEAGE_FIELDS,
            *_long_fields("batch_id"),
            *_string_fields(*REPORT_CELLS["hs10"]),
        ]
    ),
    "report_files": StructType(
        [
            *_long_fields("file_id"),
            *_string_fields("folder", "file_name"),
            _SAVED_AT_FIELD,
            StructField("content", BinaryType()),
        ]
    ),
    "hs6_pages": StructType(
        [
            *_long_fields("page_id"),
            *_string_fields("hs4"),
            _SAVED_AT_FIELD,
            *_string_fields("html"),
        ]
    ),
    "concordance": StructType(
        [*_long_fields("src_order"), *_string_fields(*CONCORDANCE_CELLS)]
    ),
    "hs6_names": StructType(_string_fields(*HS6_NAME_COLUMNS)),
    "industry_source": StructType(
        [
            *_long_fields("src_order"),
            *_string_fields("grc_code", "industry_name", "istans_codes", "ksic_codes"),
        ]
    ),
    "industry_hs": StructType(_string_fields("hsc", "isc5")),
    "hs_watchlist": StructType(
        [
            *_long_fields("request_id"),
            *_string_fields("hs_code", "start_period", "end_period"),
        ]
    ),
}

MONTH_STORE_SCHEMA = StructType(
    [
        StructField("month", DateType()),
        *_string_fields("hs10", "hs6", "product_name"),
        *_fields([*FLOW_MEASURES, "balance_kusd"], MEASURE_TYPE),
        *_long_fields("batch_id"),
    ]
)


def _amount_columns(unit: str) -> list[str]:
    return [
        f"{measure}_{unit}" for measure in ("export", "import", "volume", "balance")
    ]


_KUSD_COLUMNS = _amount_columns("kusd")
_SCALED_COLUMNS = [*_amount_columns("musd"), *_amount_columns("100musd")]
_PER_TON_COLUMNS = ["export_per_ton", "import_per_ton"]
_PER_CASE_COLUMNS = ["export_per_case", "import_per_case"]
_MEASURES_WITH_WEIGHT = [
    *WEIGHT_COLUMNS,
    *_KUSD_COLUMNS,
    *_SCALED_COLUMNS,
    *_PER_TON_COLUMNS,
]
_LEAF_COLUMNS = [*CATEGORY_COLUMNS, "description"]

# Output columns of each published table, in order.
VIEWS = {
    "category": [*_LEAF_COLUMNS, "month", *_MEASURES_WITH_WEIGHT],
    "category_serving": [
        "month",
        *_LEAF_COLUMNS,
        *WEIGHT_COLUMNS,
        "import_kusd",
        "export_kusd",
        "balance_kusd",
        "volume_kusd",
    ],
    "product": ["month", "cat1", *_MEASURES_WITH_WEIGHT],
    "product_serving": [
        "month",
        "cat1",
        *WEIGHT_COLUMNS,
        *_KUSD_COLUMNS,
        *_PER_TON_COLUMNS,
    ],
    "country": [
        "month",
        "country",
        *COUNT_COLUMNS,
        *_KUSD_COLUMNS,
        *_PER_CASE_COLUMNS,
        *_SCALED_COLUMNS,
    ],
    "country_category": [*_LEAF_COLUMNS, "month", "country", *_MEASURES_WITH_WEIGHT],
    "combined": [
        "dataset",
        *_LEAF_COLUMNS,
        "month",
        *_MEASURES_WITH_WEIGHT,
        "country",
        *COUNT_COLUMNS,
        *_PER_CASE_COLUMNS,
    ],
    "hs10_history": [
        "month",
        "hs10",
        "hs6",
        "product_name",
        *FLOW_MEASURES,
        "balance_kusd",
    ],
    "hs10": [
        *CATEGORY_COLUMNS,
        *("hs2_name", "hs4_name", "hs6_name", "hs10_name", "hs10", "hs6", "month"),
        *FLOW_MEASURES,
        *(
            "balance_kusd",
            "export_musd",
            "import_musd",
            "export_100musd",
            "import_100musd",
        ),
        *_PER_TON_COLUMNS,
    ],
    "bridge": [
        *CATEGORY_COLUMNS,
        "hs2_name",
        "hs2",
        "hs4_name",
        "hs4",
        "hs6_name",
        "hs6",
        "hs10_name",
        "hs10",
    ],
    "sheets": [
        *_LEAF_COLUMNS,
        *("examples", "hs6_list", "examples_full"),
        *("hs2_name", "hs2", "hs4_name", "hs4", "hs6_name", "hs6", "hs10_name", "hs10"),
        *(
            "hs6_name_en",
            "effective_from",
            "grc_code",
            "industry_name",
            "istans_code",
            "ksic_code",
        ),
    ],
}


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing columns."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the required columns {', '.join(missing)}"
        )
    return df
