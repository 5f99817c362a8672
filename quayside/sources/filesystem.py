"""Basic file operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
from urllib.parse import quote

from pyspark.sql import SparkSession

from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a qualified Hadoop path to a URI for the Arrow file systems that executors use to access files."""
    return re.sub(r"\As3[an]:", "s3:", quote(qualified_path, safe=":/@"))


class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(
            self.spark,
            f"{self.uri}/{name if name.isascii() or self.spells_unicode() else quote(name)}",
        )

    def spells_unicode(self) -> bool:
        """Return whether the JVM encodes file names as UTF-8. In the C locale, non-ASCII names must be escaped."""
        return self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def count(self, glob: str) -> int:
        """Count the entries in this folder whose name matches the glob pattern."""
        return len(
            self._fs.listStatus(
                self._path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(glob)
            )
        )

    def qualified(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), for use on other nodes."""
        return self._fs.makeQualified(self._path).toString()

    def make_folder(self) -> "Location":
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)
        return self

    def make_temporary_folder(self) -> "Location":
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        return self

    def remove_temporary_folder(self) -> None:
        """Delete this folder immediately if ``make_temporary_folder`` created it; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. The target must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
