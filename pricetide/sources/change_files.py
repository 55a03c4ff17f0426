"""Read a folder of CSV change files into the change feed consumed by the price load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricetide.schemas import PRICE_CHANGES, PRICE_COLUMNS
from pricetide.sources import csv_files, filesystem
from pricetide.sources.csv_files import BAD_HEADER, CsvFiles, RowTransform
from pricetide.sources.filesystem import HIDDEN_NAME, FileEntry
from pricetide.sources.scratch import create_small_dataframe

_PARTS_PREFIX = "file_name="
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class ChangeFeed:
    """Records read from a set of change files.

    lines:   ``file_name``, a ``line_id`` that increases within each file, the seven fields as
             strings, and a ``defect`` for a malformed record or an invalid header.
    names:   file names in load order, or None to load the files in ``lines`` in name order.
    defects: file-level errors by file name, for those known without scanning ``lines``.
    stored:  the materialized output of the ``store_as`` transform, if one was provided.
    """

    lines: DataFrame
    names: Sequence[str] | None = None
    defects: Mapping[str, str] = field(default_factory=dict)
    stored: DataFrame | None = None

    @classmethod
    def from_records(cls, records: DataFrame) -> "ChangeFeed":
        """Create a feed from records that are already split into fields."""
        return cls(records.withColumn("defect", lit(None).cast("string")))

    @property
    def records(self) -> DataFrame:
        return self.lines.where(~col("defect").eqNullSafe(BAD_HEADER)).drop("defect")


@dataclass(frozen=True)
class ChangeFolder:
    """A folder in which every regular file is a change file, regardless of name or extension.

    Spark cannot read files whose names Hadoop treats as hidden or in progress, so those fail.
    Subfolders are ignored. With ``parts``, a file may also arrive as ``file_name=<name>/``, a
    partition folder as written by Spark's ``partitionBy``, where each part file has a header.
    """

    spark: SparkSession
    path: str
    parts: bool = False

    def select(self, names: Sequence[str] = ()) -> dict[str, FileEntry]:
        """Return the named files that exist, in the given order. Defaults to all files by name."""
        files = {}
        for entry in filesystem.entries(self.spark, self.path):
            if self.parts and entry.is_folder and entry.name.startswith(_PARTS_PREFIX):
                files[unquote(entry.name.removeprefix(_PARTS_PREFIX))] = entry
            elif not entry.is_folder and not (
                self.parts and entry.name == _SUCCESS_MARKER
            ):
                files[entry.name] = entry
        return {name: files[name] for name in names or sorted(files) if name in files}

    def feed(
        self, names: Sequence[str] = (), store_as: RowTransform | None = None
    ) -> ChangeFeed:
        """Read the files returned by ``select`` into a feed. For ``store_as``, see ``CsvFiles``."""
        files = self.select(names)
        paths = [
            f"{self.path}/{entry.name}"
            for entry in files.values()
            if not entry.is_hidden
        ]
        if not paths:
            empty_feed = ChangeFeed.from_records(
                create_small_dataframe(self.spark, PRICE_CHANGES)
            )
            return _build_feed(CsvFiles(empty_feed.lines, {}), files, list(files))
        parsed = self._parsed(csv_files.read_lines(self.spark, paths), store_as)
        return _build_feed(parsed, files, list(files))

    def stream(self) -> DataFrame:
        """Stream the folder's lines. Files and partition folders must be moved in fully written."""
        return csv_files.stream_lines(self.spark, self.path)

    def feed_of(self, batch: DataFrame) -> ChangeFeed:
        """Build a feed from a micro-batch, adding the hidden and empty files ``stream`` omits."""
        parsed = self._parsed(batch)
        skipped_files = {
            name: entry
            for name, entry in self.select().items()
            if entry.is_hidden or not (entry.is_folder or entry.size)
        }
        return _build_feed(
            parsed, skipped_files, sorted({*parsed.found, *skipped_files})
        )

    def _parsed(
        self, lines: DataFrame, store_as: RowTransform | None = None
    ) -> CsvFiles:
        def transform(df: DataFrame) -> DataFrame:
            return store_as(_with_line_id(df)).withColumnRenamed("line_id", "record_no")

        resolve_name = partial(_file_name_from_uri, depth=self._depth, parts=self.parts)
        return CsvFiles.parse(
            lines, PRICE_COLUMNS, resolve_name, transform if store_as else None
        )

    @cached_property
    def _depth(self) -> int:
        return filesystem.depth(self.spark, self.path)


def _file_name_from_uri(uri: str, depth: int, parts: bool) -> str | None:
    entry_name, *subpath = unquote(urlsplit(uri).path).split("/")[depth + 1 :]
    if not subpath:
        return entry_name
    is_part = parts and entry_name.startswith(_PARTS_PREFIX)
    return unquote(entry_name.removeprefix(_PARTS_PREFIX)) if is_part else None


def _with_line_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("record_no", "line_id")


def _build_feed(
    parsed: CsvFiles, expected: Mapping[str, FileEntry], names: Sequence[str]
) -> ChangeFeed:
    """Build a feed, flagging expected files without records as hidden or missing a header."""
    default_defects = {
        name: HIDDEN_NAME if expected[name].is_hidden else BAD_HEADER
        for name in expected
    }
    defects = {
        name: defect
        for name, defect in (default_defects | parsed.found).items()
        if defect
    }
    stored = None if parsed.stored is None else _with_line_id(parsed.stored)
    return ChangeFeed(_with_line_id(parsed.rows), names, defects, stored)
