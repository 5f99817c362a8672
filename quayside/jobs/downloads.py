"""Jobs that ingest downloaded files.

``downloads_dir`` contains one folder per report kind, plus ``concordance`` for classification workbooks.
If it is not set, the files are first restored to scratch space from the archive table ``report_files``.

``decoders`` maps file extensions to decoders for formats beyond ``.csv`` and ``.xlsx``. Jobs that load fact
tables fail if a folder has no readable file and its table is non-empty; with ``require_files`` they fail even
if the table is empty. A ``strict`` run also fails on any unreadable file or malformed row. Rejection reasons
are written to quarantine whether or not the run fails.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MalformedRowsError, UnreadableFileError
from quayside.jobs.classifications import (
    bridge_rows,
    get_current_names,
    store_bridge,
    store_category_long,
    store_category_short,
)
from quayside.jobs.facts import COMBINED_KINDS, store_all_flows, store_facts
from quayside.jobs.history import load_history, store_enriched_history
from quayside.operators.columns import strip_name_suffix
from quayside.operators.joins import null_safe_lookup_join
from quayside.operators.reshape import union_tagged
from quayside.plans import classifications, facts
from quayside.plans.reports import malformed_rows, rejection_reason, select_report
from quayside.schemas import CATEGORY_COLUMNS, REPORT_CELLS
from quayside.session import concurrently
from quayside.sources import downloads
from quayside.sources.archive import restore_files
from quayside.sources.scratch import materialize, create_scratch_folder
from quayside.sources.sheets import DECODERS, Decoder
from quayside.sources.tables import read_input, read_inputs
from quayside.sources.warehouse import Warehouse

WORKBOOK_FOLDER = "concordance"


@dataclass(frozen=True)
class Downloads:
    """Loads a run's downloaded files into the warehouse's landing tables."""

    warehouse: Warehouse
    input_dir: str
    downloads_dir: str | None = None
    decoders: Mapping[str, Decoder] | None = None

    def _archive(self) -> DataFrame:
        return read_input(self.warehouse.spark, self.input_dir, "report_files")

    def _root(self, folders: list[str]) -> str:
        if self.downloads_dir:
            return self.downloads_dir
        scratch_dir = create_scratch_folder(self.warehouse.spark)
        restore_files(self._archive(), scratch_dir, folders)
        return str(scratch_dir)

    def _land(self, name: str, decoded_df: DataFrame, rows: DataFrame) -> DataFrame:
        landed_df, _ = concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.replace(f"landing/{name}", rows),
            lambda: self.warehouse.replace(
                f"quarantine/files/{name}", downloads.rejected_files(decoded_df)
            ),
        )
        return landed_df

    def _decoded_reports(self, kinds: Iterable[str]) -> DataFrame:
        layouts = downloads.report_layouts(kinds)
        decoders = {**DECODERS, **(self.decoders or {})}
        return materialize(
            downloads.decode_folders(
                self.warehouse.spark, self._root(list(layouts)), layouts, decoders
            )
        )

    def land_reports(self, name: str, kinds: Iterable[str]) -> DataFrame:
        """Decode the report folders once, write their rows to a landing table and quarantine unreadable files."""
        decoded_df = self._decoded_reports(kinds)
        return self._land(name, decoded_df, downloads.report_rows(decoded_df))

    def _inspect(self, name: str, decoded_df: DataFrame, kinds: Sequence[str]) -> dict:
        """Quarantine unreadable files and malformed rows with their rejection reasons, and record the counts."""
        reports = {
            kind: select_report(downloads.report_rows(decoded_df), kind)
            for kind in kinds
        }
        malformed = {
            kind: malformed_rows(df).withColumn("reason", rejection_reason(df))
            for kind, df in reports.items()
        }
        folder_counts, malformed_count, _ = concurrently(
            self.warehouse.spark,
            downloads.build_file_log(decoded_df)
            .groupBy("folder")
            .agg(F.count("*"), F.count("reason"))
            .collect,
            lambda: self.warehouse.replace(
                f"quarantine/rows/{name}", union_tagged(malformed, "folder")
            ).count(),
            lambda: self.warehouse.replace(
                f"quarantine/files/{name}", downloads.rejected_files(decoded_df)
            ),
        )
        summary = {
            "files": sum(total for _, total, _ in folder_counts),
            "unreadable_files": sum(unreadable for _, _, unreadable in folder_counts),
            "malformed_rows": malformed_count,
            "readable_folders": [
                folder
                for folder, total, unreadable in folder_counts
                if total > unreadable
            ],
        }
        self.warehouse.remember(f"{name}.inspection", summary)
        return summary

    def land_checked(
        self, name: str, kinds: Sequence[str], strict: bool, require_files: bool
    ) -> DataFrame:
        """Like ``land_reports``, but raise before writing the landing table if validation fails."""
        decoded_df = self._decoded_reports(kinds)
        warehouse = self.warehouse
        summary = self._inspect(name, decoded_df, kinds)
        error_suffix = f"; see {warehouse.path('quarantine')}"
        for kind in (kind for kind in kinds if kind not in summary["readable_folders"]):
            if require_files or warehouse.has_rows(f"flows_by_{kind}"):
                raise UnreadableFileError(
                    f"the folder {kind} has no readable file{error_suffix}"
                )
        if strict and summary["unreadable_files"]:
            raise UnreadableFileError(
                f"unreadable files: {summary['unreadable_files']}{error_suffix}"
            )
        if strict and summary["malformed_rows"]:
            raise MalformedRowsError(
                f"malformed rows: {summary['malformed_rows']}{error_suffix}"
            )
        return warehouse.replace(f"landing/{name}", downloads.report_rows(decoded_df))

    def _decoded_workbooks(self) -> DataFrame:
        folder = f"{self._root([WORKBOOK_FOLDER])}/{WORKBOOK_FOLDER}"
        return materialize(downloads.decode_sheet_range(self.warehouse.spark, folder))

    def land_workbooks(self) -> DataFrame:
        """Write the classification workbook rows to a landing table and quarantine unreadable workbooks."""
        decoded_df = self._decoded_workbooks()
        return self._land(
            WORKBOOK_FOLDER, decoded_df, downloads.extract_workbook_rows(decoded_df)
        )

    def land_edition(self) -> DataFrame:
        """Like ``land_workbooks``, but return a single concordance ordered by file name."""
        decoded_df = self._decoded_workbooks()
        rows = self._land(
            WORKBOOK_FOLDER, decoded_df, downloads.extract_workbook_rows(decoded_df)
        )
        # Restoring a file may rename it, so archived files are ordered using the archive table.
        files = (
            downloads.build_file_log(decoded_df)
            if self.downloads_dir
            else self._archive()
        )
        return materialize(
            classifications.build_concordance_edition(
                rows, files.filter(F.col("folder") == WORKBOOK_FOLDER)
            )
        )


def read_report_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
    decoders: Mapping[str, Decoder] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest all downloaded CSV and workbook reports into one landing table of strings, aligned by header."""
    loader = Downloads(Warehouse(spark, output_dir), input_dir, downloads_dir, decoders)
    if strict:
        return loader.land_checked(
            "reports", list(REPORT_CELLS), strict, require_files=False
        )
    return loader.land_reports("reports", REPORT_CELLS)


def read_concordance_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Ingest the classification workbooks as strings, preserving leading zeros and row numbers."""
    return Downloads(
        Warehouse(spark, output_dir), input_dir, downloads_dir
    ).land_workbooks()


def all_flows_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
    decoders: Mapping[str, Decoder] | None = None,
    strict: bool = False,
    require_files: bool = False,
) -> DataFrame:
    """Ingest the category, product and country downloads and build the combined fact table."""
    concordance = read_input(spark, input_dir, "concordance")
    warehouse = Warehouse(spark, output_dir)
    loader = Downloads(warehouse, input_dir, downloads_dir, decoders)
    landed_df = loader.land_checked("all_flows", COMBINED_KINDS, strict, require_files)
    return store_all_flows(
        warehouse,
        {kind: select_report(landed_df, kind) for kind in COMBINED_KINDS},
        concordance,
    )


def country_category_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
    decoders: Mapping[str, Decoder] | None = None,
    strict: bool = False,
    require_files: bool = False,
) -> DataFrame:
    """Ingest the country-by-category downloads and build their fact table."""
    concordance = read_input(spark, input_dir, "concordance")
    warehouse = Warehouse(spark, output_dir)
    loader = Downloads(warehouse, input_dir, downloads_dir, decoders)
    kind = "country_category"
    raw_df = select_report(
        loader.land_checked(kind, [kind], strict, require_files), kind
    )
    category_paths = store_category_short(warehouse, concordance)
    return store_facts(
        warehouse, kind, raw_df, facts.by_country_category(raw_df, category_paths)
    )


def hs10_load_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
    decoders: Mapping[str, Decoder] | None = None,
    strict: bool = False,
    require_files: bool = False,
) -> DataFrame:
    """Load the per-code downloads into the month store as its latest batch and rebuild the enriched history.

    Months whose stored data already matches the files are not rewritten.
    """
    raw_df, concordance, names = read_inputs(
        spark, input_dir, "raw_hs10", "concordance", "hs6_names"
    )
    warehouse = Warehouse(spark, output_dir)
    loader = Downloads(warehouse, input_dir, downloads_dir, decoders)
    landed_df, bridge = concurrently(
        spark,
        lambda: loader.land_checked("hs10", ["hs10"], strict, require_files),
        lambda: bridge_rows(concordance, get_current_names(warehouse, names)),
    )
    last_batch_id = F.lit(load_history(warehouse, raw_df).last_batch()).cast("bigint")
    load_history(
        warehouse,
        select_report(landed_df, "hs10").withColumn("batch_id", last_batch_id),
        from_files=True,
    )
    return store_enriched_history(warehouse, bridge)


def classifications_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Build the two category tables and the bridge table from a new edition of the workbooks.

    Returns the stored bridge with the description and HS6 list of each row's category.
    """
    names = read_input(spark, input_dir, "hs6_names")
    warehouse = Warehouse(spark, output_dir)
    edition = Downloads(warehouse, input_dir, downloads_dir).land_edition()
    if warehouse.has_rows("hs_bridge") and edition.isEmpty():
        raise UnreadableFileError(
            f"no workbook has any rows; see {warehouse.path('quarantine')}"
        )
    bridge, category_short, category_long = concurrently(
        spark,
        lambda: store_bridge(warehouse, edition, get_current_names(warehouse, names)),
        lambda: store_category_short(warehouse, edition),
        lambda: store_category_long(warehouse, edition),
    )
    with_description_df = null_safe_lookup_join(
        bridge, strip_name_suffix(category_short), CATEGORY_COLUMNS, "left"
    )
    enriched_df = null_safe_lookup_join(
        with_description_df,
        strip_name_suffix(category_long).select(*CATEGORY_COLUMNS, "hs6_list"),
        CATEGORY_COLUMNS,
        "left",
    )
    return enriched_df.select(*bridge.columns, "description", "hs6_list")
