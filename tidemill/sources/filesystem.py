"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def create(self) -> None:
        """Create this folder if it does not exist."""
        self._system.mkdirs(self._entry("."))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists(subfolder):
            return []
        entries = self._system.listStatus(self._entry(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the recursive size of an entry in bytes."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = _make_temp_name()
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def publish_rows(self, name: str, df: DataFrame) -> None:
        """Write a new Parquet subfolder and publish it with a single rename.

        The rename is atomic on HDFS and local disks, but not on every object store.
        """
        self.rename(self.draft_rows(df), name)

    def draft_rows(self, df: DataFrame) -> str:
        """Stage a Parquet subfolder that readers skip until it is renamed, and return its name."""
        temp_name = _make_temp_name()
        df.write.parquet(self.path(temp_name))
        return temp_name

    def rename(self, temp_name: str, name: str) -> None:
        """Rename a staged entry to its final name, which must not already exist."""
        target = self._entry(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._entry(temp_name), target
        ):
            raise FileExistsError(
                f"Another writer has already published {self.path(name)}"
            )

    def _entry(self, name: str):
        return self._new_path(self.uri, name)


def load_files(reader: DataFrameReader, urls: Iterable[str]) -> DataFrame:
    """Load exactly the files at ``urls``, which are encoded as in ``_metadata.file_path``.

    Readers expect decoded paths and treat them as glob patterns. The paths are sent to the JVM in
    one call, because PySpark would send them one by one, which takes seconds for thousands.
    """
    joined = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", "\0".join(map(unquote, urls)))
    paths = reader._spark._jvm.java.util.regex.Pattern.compile("\0").split(joined)
    return DataFrame(reader._jreader.load(paths), reader._spark)


def get_arrow_filesystem(uri: str) -> FileSystem:
    """Return a file system rooted at a :attr:`Folder.uri` or absolute path, for non-JVM code."""
    scheme, rest = ("file", uri) if uri.startswith("/") else uri.split(":", 1)
    fs, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
    return SubTreeFileSystem(path, fs)


@contextmanager
def temporary_subfolder(parent: Folder) -> Iterator[str]:
    """Create a randomly named subfolder, yield its path and delete it on exit."""
    name = f"work-{uuid.uuid4().hex}"
    parent._system.mkdirs(parent._entry(name))
    try:
        yield parent.path(name)
    finally:
        parent._system.delete(parent._entry(name), True)


def _make_temp_name() -> str:
    """Generate a unique hidden name that Spark's readers skip."""
    return f"_draft-{uuid.uuid4().hex}"
