"""Rules that determine each change file's outcome in the incremental price load.

A row is *accepted* if its ``updated_at`` is strictly after the watermark. A file *fails* if a
watermark column cannot be parsed, or if an accepted row is invalid or duplicates another's id. A
file with no accepted rows is *skipped*. Any other file is *applied* and advances the watermark.

Each file therefore depends on all earlier files, but only through the watermark, and every
watermark check reduces to a comparison with a single per-file timestamp. One aggregation can thus
summarize all files, and the number of Spark jobs does not grow with the number of files.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
    unix_micros,
    when,
    xxhash64,
)

from pricetide.functions.fields import is_blank, is_sound, typed_price_fields
from pricetide.operators.keyed import first_per_key
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources.change_files import ChangeFeed
from pricetide.sources.changes import FEED_ORDER, newest_first
from pricetide.sources.csv_files import BAD_HEADER, MALFORMED, RowTransform
from pricetide.sources.scratch import measured, create_small_dataframe

APPLIED = "applied"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"
_WATERMARK_COLUMNS = "updated_at", "system_timestamp"

# Reads a feed and, in the same pass, materializes its lines with the given transform applied.
FeedReader = Callable[[RowTransform], ChangeFeed]


class BadDataPolicy(StrEnum):
    """``STOP`` ends the run at the first failed file; ``SET_ASIDE_FILE`` continues without it.

    ``QUARANTINE_ROWS`` excludes only the invalid rows and deduplicates ids by latest version, so
    only a bad header or a malformed record can fail a file.
    """

    STOP = "stop"
    SET_ASIDE_FILE = "set-aside-file"
    QUARANTINE_ROWS = "quarantine-rows"


class WatermarkPolicy(StrEnum):
    """Selects the rows whose ``system_timestamp`` advances the watermark.

    With ``ALL_ROWS``, a dropped row that was recorded late can push the watermark past updates in
    the next file.
    """

    ALL_ROWS = "all-rows"
    ACCEPTED_ROWS = "accepted-rows"


@dataclass(frozen=True)
class LoadRules:
    """Price load options. With ``audit``, the load records its inserts, updates and dropped rows.

    With ``undoable``, it saves the rows it overwrites so that it can be rolled back.
    """

    on_bad_data: BadDataPolicy = BadDataPolicy.STOP
    advance_on: WatermarkPolicy = WatermarkPolicy.ALL_ROWS
    audit: bool = False
    undoable: bool = False

    def counts(self) -> Column:
        """Return a predicate matching the rows eligible for the load."""
        return (
            col("sound")
            if self.on_bad_data == BadDataPolicy.QUARANTINE_ROWS
            else lit(True)
        )


DEFAULT_RULES = LoadRules()


@dataclass(frozen=True)
class FileSummary:
    """Statistics for evaluating a file against any watermark. Timestamps are epoch microseconds."""

    file_name: str
    row_count: int = 0
    defect: str | None = None
    unreadable_time: bool = False
    newest_version: int | None = None
    update_of_newest_version: int | None = None
    last_update: int | None = None
    last_damaged_update: int | None = None
    last_repeated_update: int | None = None

    def failure(self, mark: int) -> str | None:
        if self.defect:
            return self.defect
        if self.unreadable_time:
            return "unreadable_time"
        if _is_after(self.last_damaged_update, mark):
            return "bad_value"
        if _is_after(self.last_repeated_update, mark):
            return "duplicate_id"
        return None


@dataclass(frozen=True)
class FileOutcome:
    file_no: int
    file_name: str
    status: str
    reason: str | None
    row_count: int
    max_system_timestamp: int | None
    mark: int
    mark_after: int


_OUTCOMES_SCHEMA = (
    "file_no int, file_name string, status string, reason string, row_count bigint, "
    "max_system_timestamp timestamp, mark timestamp, mark_after timestamp"
)


@dataclass(frozen=True)
class EvaluatedFeed:
    """A feed, its rows from ``materialize_feed``, and each file's outcome in load order."""

    feed: ChangeFeed
    rows: DataFrame
    rules: LoadRules
    outcomes: Sequence[FileOutcome]

    def having(self, *statuses: str) -> list[FileOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status in statuses]

    def files(self, *statuses: str) -> DataFrame:
        """Return the file outcomes as a DataFrame, optionally filtered by ``statuses``."""
        outcomes = self.having(*statuses) if statuses else self.outcomes
        return create_small_dataframe(
            self.rows.sparkSession, _OUTCOMES_SCHEMA, map(asdict, outcomes)
        )

    def filtered(self, df: DataFrame) -> DataFrame:
        """Filter to applied and skipped files, adding ``file_no``, ``mark`` and ``accepted``."""
        watermarks = self.files(APPLIED, SKIPPED).select("file_name", "file_no", "mark")
        is_accepted = coalesce(col("updated_at") > col("mark"), lit(False))
        return df.join(watermarks, "file_name").withColumn("accepted", is_accepted)

    def accepted(self) -> DataFrame:
        # Accepted rows are valid and in applied files. Prefiltering lets the scan skip old data.
        file_names = [outcome.file_name for outcome in self.having(APPLIED)]
        in_range = col("file_name").between(
            min(file_names, default=None), max(file_names, default=None)
        )
        candidates = self.rows.where(in_range & isnotnull("id"))
        return self.filtered(candidates).where(col("accepted") & self.rules.counts())

    def after_mark(self) -> DataFrame:
        """Return eligible rows after their file's watermark, including rows in failed files."""
        df = self.rows.join(self.files().select("file_name", "mark"), "file_name")
        return df.where(self.rules.counts() & (col("updated_at") > col("mark")))

    def offered(self) -> DataFrame:
        """Return the upsert candidates for the price table: one accepted row per file and id."""
        if self.rules.on_bad_data == BadDataPolicy.QUARANTINE_ROWS:
            return first_per_key(
                self.accepted(), ["id", "file_no"], newest_first("line_id")
            )
        return self.accepted()


def evaluate_feed(
    feed: ChangeFeed | FeedReader, mark: int, rules: LoadRules = DEFAULT_RULES
) -> EvaluatedFeed:
    """Compute each file's outcome from the starting watermark, without applying any changes."""
    if not isinstance(feed, ChangeFeed):
        feed = feed(partial(_parse_and_flag_rows, mark=mark, rules=rules))
    # Materialized rows are specific to this watermark and these rules, so clear them from the feed.
    parsed = materialize_feed(feed, mark, rules)
    feed = replace(feed, stored=None)
    # Safe to collect: one small row per file, no larger than the file listing Spark already holds.
    summary_rows = summarize_files(parsed, rules).collect()
    summaries_by_name = {
        row.file_name: FileSummary(**row.asDict()) for row in summary_rows
    }
    file_names = sorted(summaries_by_name) if feed.names is None else feed.names
    summaries = [summaries_by_name.get(name, FileSummary(name)) for name in file_names]
    get_max_version = (
        _max_file_version
        if rules.advance_on == WatermarkPolicy.ALL_ROWS
        else _AcceptedVersions(parsed)
    )
    return EvaluatedFeed(
        feed,
        parsed,
        rules,
        _compute_file_outcomes(summaries, feed.defects, mark, get_max_version, rules),
    )


def materialize_feed(
    feed: ChangeFeed, mark: int, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the feed once into columnar storage, with ``sound`` and ``unreadable_time`` flags.

    A load starting from ``mark`` cannot accept rows at or before it. Those rows keep only their
    file name, watermark columns and flags; other fields are parsed only if needed for validation.
    """
    if feed.stored is not None:
        return feed.stored
    lines = feed.lines.select(*FEED_ORDER, *PRICE_COLUMNS, "defect")
    return measured(_parse_and_flag_rows(lines, mark, rules))


def _parse_and_flag_rows(lines: DataFrame, mark: int, rules: LoadRules) -> DataFrame:
    typed_fields = typed_price_fields()
    is_new = unix_micros("updated_at") > mark
    payload_cols = [name for name in typed_fields if name not in _WATERMARK_COLUMNS]
    should_parse = is_new | lit(rules.on_bad_data == BadDataPolicy.QUARANTINE_ROWS)
    non_blank_count = sum(
        (~is_blank(col(name))).cast("int") for name in _WATERMARK_COLUMNS
    )
    parsed_count = sum(isnotnull(name).cast("int") for name in _WATERMARK_COLUMNS)
    parsed = with_columns_no_pushdown(
        lines,
        {name: typed_fields[name] for name in _WATERMARK_COLUMNS}
        | {"n_given": non_blank_count},
        {name: when(should_parse, typed_fields[name]) for name in payload_cols},
    )
    masked_cols = {name: when(is_new, col(name)) for name in (*payload_cols, "line_id")}
    flags = {"sound": is_sound(), "unreadable_time": parsed_count < col("n_given")}
    return parsed.withColumns(masked_cols | flags).drop("n_given")


def summarize_files(df: DataFrame, rules: LoadRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate ``materialize_feed`` output into the ``FileSummary`` fields for each file.

    The result is valid for watermarks at or after the one used to materialize the feed.
    """
    is_eligible = rules.counts()

    def max_micros(column: str, condition: Column) -> Column:
        return unix_micros(F.max(when(condition, col(column))))

    latest_version_updated_at = max_by(
        "updated_at", when(is_eligible, col("system_timestamp"))
    )
    summaries = df.groupBy("file_name").agg(
        count("*").alias("row_count"),
        when(bool_or(col("defect") == BAD_HEADER), BAD_HEADER)
        .when(count("defect") > 0, MALFORMED)
        .alias("defect"),
        bool_or(is_eligible & col("unreadable_time")).alias("unreadable_time"),
        max_micros("system_timestamp", is_eligible).alias("newest_version"),
        unix_micros(latest_version_updated_at).alias("update_of_newest_version"),
        max_micros("updated_at", is_eligible).alias("last_update"),
        max_micros("updated_at", is_eligible & ~col("sound")).alias(
            "last_damaged_update"
        ),
    )
    if rules.on_bad_data == BadDataPolicy.QUARANTINE_ROWS:
        return summaries

    # An id is accepted twice if and only if its second-latest update is after the watermark. Spark
    # applies the rank filter before the shuffle, so each task emits at most two rows per hot key.
    latest_first = Window.partitionBy("id", "file_name").orderBy(desc("updated_at"))
    duplicates = (
        df.where(isnotnull("id"))
        .withColumn("rank", row_number().over(latest_first))
        .where("rank = 2")
        .groupBy("file_name")
        .agg(unix_micros(F.max("updated_at")).alias("last_repeated_update"))
    )
    return summaries.join(duplicates, "file_name", "left")


def _compute_file_outcomes(
    summaries: Sequence[FileSummary],
    defects: Mapping[str, str],
    mark: int,
    get_max_version: Callable[[FileSummary, int], int | None],
    rules: LoadRules,
) -> list[FileOutcome]:
    outcomes, stopped = [], False
    for file_no, file in enumerate(summaries, start=1):
        name, mark_before = file.file_name, mark
        reason = None if stopped else defects.get(name) or file.failure(mark)
        if stopped:
            status = NOT_RUN
        elif reason:
            status = FAILED
            stopped = rules.on_bad_data == BadDataPolicy.STOP
        elif _is_after(file.last_update, mark):
            max_version = get_max_version(file, mark)
            status = APPLIED
            mark = max_version if _is_after(max_version, mark) else mark
        else:
            status = SKIPPED
        outcomes.append(
            FileOutcome(
                file_no,
                name,
                status,
                reason,
                file.row_count,
                file.newest_version,
                mark_before,
                mark,
            )
        )
    return outcomes


def _max_file_version(file: FileSummary, mark: int) -> int | None:
    return file.newest_version


class _AcceptedVersions:
    """Finds a file's maximum accepted ``system_timestamp`` when it could advance the watermark.

    The file summary is usually enough. If the file's latest version was dropped, only that file is
    queried, using a copy of the two watermark columns partitioned by file. Each row is therefore
    read a constant number of times, regardless of the number of files.
    """

    def __init__(self, df: DataFrame):
        self._rows = df

    def __call__(self, file: FileSummary, mark: int) -> int | None:
        if _is_after(file.update_of_newest_version, mark) or not _is_after(
            file.newest_version, mark
        ):
            return file.newest_version
        file_rows = self._by_file.where(col("file") == xxhash64(lit(file.file_name)))
        accepted = file_rows.where(col("updated_at") > mark)
        return accepted.orderBy(desc("system_timestamp")).first().system_timestamp

    @cached_property
    def _by_file(self) -> DataFrame:
        timestamp_cols = (unix_micros(name).alias(name) for name in _WATERMARK_COLUMNS)
        new_rows = self._rows.where("sound AND id IS NOT NULL")
        return measured(
            new_rows.select(*timestamp_cols, xxhash64("file_name").alias("file")),
            "file",
        )


def _is_after(timestamp: int | None, mark: int) -> bool:
    return timestamp is not None and timestamp > mark
