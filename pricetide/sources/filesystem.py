"""Directory listing and small-file I/O on any file system Spark is configured to access."""

import re
import uuid
from functools import cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import SparkSession

# By default, file streams ignore files modified more than a week before the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
# Defect reported for a file skipped because of its name; see ``FileEntry.is_hidden``.
HIDDEN_NAME = "hidden_name"


class FileEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this name, even when its path is passed explicitly."""
        is_marker = self.name.startswith("_") and "=" not in self.name
        return (
            is_marker or self.name.startswith(".") or self.name.endswith("._COPYING_")
        )


@cache
def _get_hadoop_handles(sc: SparkContext):
    return getattr(sc._jvm, "org.apache.hadoop.fs.Path"), sc._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the path from the root of its file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise an error if the path does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.getFileStatus(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    return [
        FileEntry(s.getPath().getName(), s.isDirectory(), s.getLen()) for s in statuses
    ]


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """Return the sorted names of subfolders that contain a file named ``marker``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/*/{marker}")
    return sorted(
        s.getPath().getParent().getName() for s in fs.globStatus(pattern) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary folder that is deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/pricetide-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
