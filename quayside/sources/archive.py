"""Restore archived downloads, stored as one file per table row, to folders on shared storage."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from quayside.session import rebind_to_session, clone_session, register_pickle_by_value
from quayside.sources.filesystem import Location, to_arrow_uri

register_pickle_by_value(__name__)

# Characters that are invalid in file names or have special meaning in Hadoop paths.
_UNSAFE_CHARS = re.compile(r"[\x00-\x1f/\\:%*?\[\]{}]")
_NON_ASCII_CHARS = re.compile(r"[^\x00-\x7f]")
_MAX_NAME_BYTES = 200
_RESTORED_MARKER = "_restored"
# The Python worker holds a whole Arrow batch in memory while writing, which by default is thousands of files.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _sanitize_file_name(name: str, ascii_only: bool) -> str:
    """Replace unsafe characters to prevent path traversal, and truncate from the left to keep the extension."""
    name = _UNSAFE_CHARS.sub(
        "_", _NON_ASCII_CHARS.sub("_", name) if ascii_only else name
    )
    return name.encode()[-_MAX_NAME_BYTES:].decode(errors="ignore")


def is_restored(root: Location) -> bool:
    """Return whether ``restore_files`` wrote the folders under ``root``, meaning file names have an ID prefix."""
    return (root / _RESTORED_MARKER).exists()


def restore_files(archive_df: DataFrame, root: Location, folders: list[str]) -> None:
    """Write the archived files for the given folders to ``<root>/<folder>/<file_id>__<file_name>``.

    Executors write each file to a temporary path and rename it once complete, so task retries never leave
    a partial file under its final name and streams watching the folder never read one.
    """
    for folder in folders:
        (root / folder).make_folder()
    (root / _RESTORED_MARKER).write_text("")
    uri = to_arrow_uri(root.qualified())
    ascii_only = not root.spells_unicode()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for values in zip(*batch.columns):
                file_id, folder, file_name, content = (
                    value.as_py() for value in values
                )
                temp_path = f"{base_path}/{folder}/.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content)
                fs.move(
                    temp_path,
                    f"{base_path}/{folder}/{file_id}__{_sanitize_file_name(file_name, ascii_only)}",
                )
            yield batch.select(["file_id"])

    files_df = archive_df.filter(archive_df.folder.isin(folders)).select(
        "file_id", "folder", "file_name", "content"
    )
    files_df = rebind_to_session(
        clone_session(archive_df.sparkSession, _SMALL_ARROW_BATCH_CONF), files_df
    )
    files_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
