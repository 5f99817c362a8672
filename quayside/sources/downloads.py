"""Distributed scans of download folders. Executors list the files, share them out and decode them.

Spark's own file source would pass over files that are empty or whose name starts with ``_`` or a dot.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnreadableFileError
from quayside.schemas import CONCORDANCE_CELLS, REPORT_CELLS
from quayside.session import register_pickle_by_value
from quayside.sources.archive import is_restored
from quayside.sources.filesystem import Location, to_arrow_uri
from quayside.sources.scratch import materialize
from quayside.sources.sheets import (
    DECODERS,
    Decoder,
    SheetLayout,
    align_rows,
    column_number,
    decode_xlsx,
    refuse_xls,
)
from quayside.vocabulary import CONCORDANCE_HEADERS, REPORT_HEADERS

register_pickle_by_value(__name__)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Each decoded file produces one metadata row (null row_no, with a reason if the file was
# rejected), followed by its data rows.
_DECODED_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("reason", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
    ]
)
DECODED_SCHEMA = "file_id bigint, folder string, file_name string, reason string, row_no bigint, cells array<string>"
_ROWS_PER_BATCH = 5_000
_BYTES_PER_TASK = 16 << 20

# Matches the file ID prefix that restore_files adds to file names.
_ID_PREFIX_PATTERN = r"\A(-?[0-9]{1,19})__"


def report_layouts(
    kinds: Iterable[str] = REPORT_CELLS, skip_rows: int = 4
) -> dict[str, SheetLayout]:
    """Return the sheet layout for each report kind: a preamble followed by headers in any order."""
    return {
        kind: SheetLayout(
            skip_rows + 1,
            {column: REPORT_HEADERS[column] for column in REPORT_CELLS[kind]},
            {},
        )
        for kind in kinds
    }


def with_file_identity(files_df: DataFrame, root: Location) -> DataFrame:
    """Add ``file_id`` and ``file_name`` to files under ``root``, derived from their ``folder`` and stored ``name``.

    Files restored from the archive have their ID as a name prefix. For all other files, the ID is a hash of the path.
    """
    if not is_restored(root):
        return files_df.withColumns(
            {"file_id": F.xxhash64("folder", "name"), "file_name": F.col("name")}
        )
    file_id = F.coalesce(
        F.regexp_extract("name", _ID_PREFIX_PATTERN, 1).try_cast("bigint"),
        F.xxhash64("folder", "name"),
    )
    return files_df.withColumns(
        {
            "file_id": file_id,
            "file_name": F.regexp_replace("name", _ID_PREFIX_PATTERN, ""),
        }
    )


def list_downloads(
    root: Location, folders: Iterable[str], extensions: Iterable[str]
) -> DataFrame:
    """List the files in ``folders`` that match ``extensions``, with their ``file_id``, ``file_name`` and ``size``."""
    folders, suffixes, uri = (
        list(folders),
        tuple(f".{ext}" for ext in extensions),
        to_arrow_uri(root.qualified()),
    )
    if not any((root / folder).exists() for folder in folders):
        # Fail on a mistyped path. Treating it as "no downloads" would empty the downstream tables.
        raise FileNotFoundError(
            f"{root} has none of the download folders {', '.join(folders)}"
        )

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for folder in (
            folders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            entries = fs.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            files = (
                entry
                for entry in entries
                if entry.is_file and entry.base_name.endswith(suffixes)
            )
            records = (
                {"folder": folder, "name": file.base_name, "size": file.size}
                for file in files
            )
            while rows := list(islice(records, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows)

    folder_index_df = root.spark.range(len(folders), numPartitions=len(folders))
    return with_file_identity(
        folder_index_df.mapInArrow(
            scan_folders, "folder string, name string, size bigint"
        ),
        root,
    )


def _repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing, scaling the partition count with the total file size."""
    listing_df = materialize(listing_df)
    total_bytes = listing_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return listing_df.repartition(num_partitions, "file_id")


def watch_downloads(
    root: Location,
    folders: Iterable[str],
    extensions: Iterable[str],
    files_per_batch: int,
) -> DataFrame:
    """Stream the files in ``folders`` that Spark's file source sees, with their ``file_id``, ``file_name`` and content."""
    files_df = (
        root.spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter=f"*.{{{','.join(extensions)}}}",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(f"{root}/{{{','.join(folders)}}}")
    )
    path_parts = F.split(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    folder = F.element_at(path_parts, -2).alias("folder")
    name = F.element_at(path_parts, -1).alias("name")
    return with_file_identity(files_df.select(folder, name, "content"), root)


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in values)
        for batch in batches
        for values in zip(*batch.columns)
    )


def _decode_to_batches(
    files: Iterator[tuple],
    layouts: Mapping[str, SheetLayout],
    decoders: Mapping[str, Decoder],
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[tuple]:
        for file_id, folder, file_name, content in files:
            decoder = decoders[
                max((ext for ext in decoders if file_name.endswith(f".{ext}")), key=len)
            ]
            try:
                rows, reason = (
                    align_rows(decoder(content) if content else [], layouts[folder]),
                    None,
                )
            except ValueError as error:
                rows, reason = [], str(error) if content else "the file is empty"
            yield file_id, folder, file_name, reason, None, None
            yield from (
                (file_id, folder, None, None, row_no, cells) for row_no, cells in rows
            )

    records = iter_records()
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_DECODED_ARROW_SCHEMA)


def decode_files(
    files_df: DataFrame,
    layouts: Mapping[str, SheetLayout],
    decoders: Mapping[str, Decoder],
) -> DataFrame:
    """Decode each file using the decoder for its longest matching extension and the layout for its folder.

    Expects the columns added by ``with_file_identity``. Each file produces either all of its rows or none.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_to_batches(_iter_batch_rows(batches), layouts, decoders)

    return files_df.select("file_id", "folder", "file_name", "content").mapInArrow(
        decode, DECODED_SCHEMA
    )


def decode_listed_files(
    listing_df: DataFrame,
    root: Location,
    layouts: Mapping[str, SheetLayout],
    decoders: Mapping[str, Decoder],
) -> DataFrame:
    """Read the files listed under ``root`` and decode them like ``decode_files``.

    Each task uses a single Python worker, which holds one file in memory at a time.
    """
    uri = to_arrow_uri(root.qualified())

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base_path = FileSystem.from_uri(uri)
        for file_id, folder, file_name, stored_name in _iter_batch_rows(batches):
            with fs.open_input_file(f"{base_path}/{folder}/{stored_name}") as stream:
                yield file_id, folder, file_name, stream.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_to_batches(read_files(batches), layouts, decoders)

    return (
        _repartition_by_size(listing_df)
        .select("file_id", "folder", "file_name", "name")
        .mapInArrow(decode, DECODED_SCHEMA)
    )


def decode_folders(
    spark: SparkSession,
    root: str,
    layouts: Mapping[str, SheetLayout],
    decoders: Mapping[str, Decoder] = DECODERS,
) -> DataFrame:
    """Decode every file with a known extension in the folders under ``root`` that have a layout."""
    decoders = {"xls": refuse_xls, **decoders}
    location = Location(spark, root)
    return decode_listed_files(
        list_downloads(location, layouts, decoders), location, layouts, decoders
    )


def build_file_log(decoded_df: DataFrame) -> DataFrame:
    """Return one row per decoded file. ``reason`` is null unless the file was rejected."""
    return decoded_df.filter(F.col("row_no").isNull()).select(
        "file_id", "folder", "file_name", "reason"
    )


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files rejected as unreadable or missing a header, with the rejection reason."""
    return build_file_log(decoded_df).filter(F.col("reason").isNotNull())


def report_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of decoded reports with all values as strings. Columns from other report kinds are null."""

    def extract_column(name: str) -> Column:
        index_by_kind = {
            kind: columns.index(name)
            for kind, columns in REPORT_CELLS.items()
            if name in columns
        }
        return F.coalesce(
            *(
                F.when(F.col("folder") == kind, F.get("cells", index))
                for kind, index in index_by_kind.items()
            )
        )

    report_cols = (extract_column(name).alias(name) for name in REPORT_HEADERS)
    return decoded_df.filter(F.col("row_no").isNotNull()).select(
        "file_id", "row_no", "folder", *report_cols
    )


def read_reports(
    spark: SparkSession,
    root: str,
    kinds: Iterable[str] = REPORT_CELLS,
    skip_rows: int = 4,
    decoders: Mapping[str, Decoder] = DECODERS,
    strict: bool = False,
) -> DataFrame:
    """Read the report folders under ``root``, skipping preambles and aligning columns by header.

    ``decoders`` maps extensions to decoders; add one to read another format, such as ``xls``.
    Unreadable files are skipped or, if ``strict``, raise ``UnreadableFileError`` with the file name and reason.
    """
    decoded_df = decode_folders(spark, root, report_layouts(kinds, skip_rows), decoders)
    if strict:
        decoded_df = materialize(decoded_df)
        if rejected := rejected_files(decoded_df).first():
            raise UnreadableFileError(
                f"{rejected.folder}/{rejected.file_name}: {rejected.reason}"
            )
    return report_rows(decoded_df)


def decode_sheet_range(
    spark: SparkSession, folder: str, skip_rows: int = 1, cols: str = "B:O"
) -> DataFrame:
    """Decode a column range from the classification workbooks in a folder. The range starts at the HS10 code column."""
    if not re.fullmatch("[A-Za-z]+:[A-Za-z]+", cols):
        raise ValueError(f"{cols!r} is not a column range such as B:O")
    first_col, last_col = map(column_number, cols.split(":"))
    root, _, folder_name = Location(spark, folder).qualified().rpartition("/")
    layout = SheetLayout(
        skip_rows + 1,
        CONCORDANCE_HEADERS,
        {"hs10": first_col},
        range(first_col, last_col + 1),
    )
    return decode_folders(spark, root, {folder_name: layout}, {"xlsx": decode_xlsx})


def extract_workbook_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows of decoded classification workbooks, mapped to the concordance columns."""
    concordance_cols = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(CONCORDANCE_CELLS)
    )
    return decoded_df.filter(F.col("row_no").isNotNull()).select(
        "file_id", "row_no", *concordance_cols
    )


def read_sheet_range(
    spark: SparkSession, folder: str, skip_rows: int = 1, cols: str = "B:O"
) -> DataFrame:
    """Read the classification workbooks in a folder as strings, preserving leading zeros and row numbers."""
    return extract_workbook_rows(decode_sheet_range(spark, folder, skip_rows, cols))
