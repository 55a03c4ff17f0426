"""Parallel reader for CSV files of any size, including those with multiline quoted fields.

Spark's built-in reader processes a multiline file in a single task and rewrites quoted line breaks.
This reader loads each file as plain lines, using Spark's normal input splits. The first pass
computes each split's final quote state for both initial states (inside and outside quotes), which
determines the actual initial state of every split. The second pass assembles lines into records
within each split. Only records that span splits are shuffled, and nothing is materialized.

If the caller materializes the records anyway, the first pass parses them speculatively, assuming
every split starts outside quotes. A second pass then reparses only the splits where that fails.

A quote opens a quoted field only at the start of the field. Records end with LF or CRLF; quoted
text is preserved exactly. Empty lines and a leading byte order mark are skipped.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import AccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    endswith,
    expr,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from pricetide.functions import csv_text
from pricetide.functions.fields import blank_to_null
from pricetide.operators.projection import with_columns_no_pushdown
from pricetide.sources import filesystem
from pricetide.sources.scratch import measured, create_small_dataframe
from pricetide.workers import ship_library

BAD_HEADER, MALFORMED = "bad_header", "malformed"

_SPLITS_SCHEMA = "uri string, start long, split long, ends_inside array<boolean>, records array<long>"
_FRAGMENTS_SCHEMA = (
    "file_name string, record_no long, part int, start long, whole boolean, text binary"
)
_RECORD_COLUMNS = "file_name", "record_no", "text"

# Must transform each row independently and pass through unknown columns.
RowTransform = Callable[[DataFrame], DataFrame]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from the given paths, recursing into folders."""
    # Unless this is set, splits depend on the core count, and both passes need identical splits.
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    patterns = [filesystem.escape_glob(path) for path in paths]
    return _located(spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from a folder. Each micro-batch reads all newly arrived files in full."""
    reader = spark.readStream.schema("value string").options(**filesystem.ANY_FILE_AGE)
    return _located(
        reader.text(
            filesystem.escape_glob(folder), lineSep="\n", recursiveFileLookup=True
        )
    )


@dataclass(frozen=True)
class CsvFiles:
    """Records parsed from a set of CSV files.

    rows:   ``file_name``, ``record_no`` (from 1 after the header), each column as a string (null if
            empty), and a ``defect`` if the record has the wrong number of fields. An invalid
            header is included as record 0, with its defect.
    found:  maps each file with at least one line to its defect, or None. A file has a defect if
            all its lines are empty or it has an unterminated quote.
    stored: the output of the ``store_as`` transform as a scratch table, if ``parse`` was given one.
    """

    rows: DataFrame
    found: Mapping[str, str | None]
    stored: DataFrame | None = None

    @classmethod
    def parse(
        cls,
        lines: DataFrame,
        columns: Sequence[str],
        resolve_name: Callable[[str], str | None],
        store_as: RowTransform | None = None,
    ) -> "CsvFiles":
        """Parse lines into records. ``resolve_name`` maps a URI to a file name, or None to skip it.

        Files with the same name are parts of one logical file, ordered by URI, each with a header.
        With ``store_as``, ``resolve_name`` also runs on the executors. The transform may drop
        ``record_no`` or set it to null, but must not read it, as records are renumbered afterwards.
        """
        ship_library(lines.sparkSession)
        lines = lines.withColumns(_line_flags())

        def materialize(records: DataFrame) -> DataFrame:
            return measured(store_as(_with_fields(records, columns)))

        # Safe to collect: one small row per split, comparable to Spark's own list of splits.
        if store_as:
            speculative_rows, splits, assumed_offsets = _parse_speculatively(
                lines, resolve_name, materialize
            )
        else:
            splits = (
                lines.drop("text")
                .mapInArrow(_summarize_splits, _SPLITS_SCHEMA)
                .collect()
            )
        positions, file_defects = _resolve_split_positions(sorted(splits), resolve_name)
        stored = (
            _correct_speculative_records(
                speculative_rows, assumed_offsets, lines, positions, materialize
            )
            if store_as
            else None
        )
        return cls(
            _with_fields(_assemble_records(lines, positions), columns),
            file_defects,
            stored,
        )


class _Split(NamedTuple):
    """A split's final quote state and records started, indexed by whether it starts in quotes."""

    uri: str
    start: int
    split: int
    ends_inside: tuple[bool, bool] = (False, True)
    records: tuple[int, int] = (0, 0)

    @classmethod
    def before(cls, run: pa.RecordBatch) -> "_Split":
        return cls(*(run[name][0].as_py() for name in ("uri", "start", "split")))

    def after(self, run: pa.RecordBatch) -> "_Split":
        ends_inside, record_counts = [], []
        for in_quotes, count in zip(self.ends_inside, self.records):
            ends_in_quotes, starts_record, _ = _trace_quote_state(run, in_quotes)
            ends_inside.append(bool(ends_in_quotes[-1]))
            record_counts.append(count + int(starts_record.sum()))
        return self._replace(
            ends_inside=tuple(ends_inside), records=tuple(record_counts)
        )


class _SplitPosition(NamedTuple):
    """A split's resolved quote states, with the preceding and total record counts of its part."""

    file_name: str
    part: int
    start: int
    begins_inside: bool
    ends_inside: bool
    records_before: int
    closed_records: int
    rows_in_earlier_parts: int


def _resolve_split_positions(
    splits: Sequence[tuple], resolve_name: Callable[[str], str | None]
) -> tuple[dict[int, _SplitPosition | None], dict[str, str | None]]:
    positions, file_defects, row_counts = {}, {}, {}
    for part, (uri, part_splits) in enumerate(groupby(splits, lambda split: split[0])):
        name, states, in_quotes, count = resolve_name(uri), {}, False, 0
        for _, start, split_id, ends_inside, record_counts in part_splits:
            states[split_id] = start, in_quotes, ends_inside[in_quotes], count
            in_quotes, count = ends_inside[in_quotes], count + record_counts[in_quotes]
        row_offset = row_counts.get(name, 0)
        for split_id, state in states.items():
            positions[split_id] = (
                _SplitPosition(name, part, *state, count - in_quotes, row_offset)
                if name
                else None
            )
        if name:
            file_defects[name] = MALFORMED if in_quotes else file_defects.get(name)
        if count:
            row_counts[name] = row_offset + count - 1
    return positions, file_defects | {
        name: BAD_HEADER for name in file_defects if name not in row_counts
    }


def _assemble_records(
    lines: DataFrame, positions: Mapping[int, _SplitPosition | None]
) -> DataFrame:
    complete = _select_complete_records(_assemble_fragments(lines, positions))
    partial_splits = _find_splits_with_partial_records(positions)
    return (
        complete.union(
            _merge_partial_records(
                _assemble_fragments(
                    lines.where(_is_in_splits(partial_splits)), positions
                )
            )
        )
        if partial_splits
        else complete
    )


def _assemble_fragments(
    lines: DataFrame, positions: Mapping[int, _SplitPosition | None]
) -> DataFrame:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in _group_by_split(batches):
            if split_id not in positions:
                raise RuntimeError(
                    "the files, or the settings that split them, changed meanwhile"
                )
            if positions[split_id]:
                yield from _with_split_id(
                    _iter_fragments(split_batches, positions[split_id]), split_id
                )

    return lines.drop("uri", "start").mapInArrow(
        assemble, f"{_FRAGMENTS_SCHEMA}, split long"
    )


def _select_complete_records(fragments: DataFrame) -> DataFrame:
    return fragments.where("whole").select(*_RECORD_COLUMNS)


def _merge_partial_records(fragments: DataFrame) -> DataFrame:
    fragment = struct("start", col("text").cast("string").alias("text"))
    sorted_fragments = sort_array(collect_list(fragment))
    return (
        fragments.where("NOT whole")
        .groupBy("file_name", "part", "record_no")
        .agg(array_join(sorted_fragments["text"], "\n").cast("binary").alias("text"))
        .select(*_RECORD_COLUMNS)
    )


def _find_splits_with_partial_records(
    positions: Mapping[int, _SplitPosition | None],
) -> set[int]:
    return {
        split_id
        for split_id, position in positions.items()
        if position and (position.begins_inside or position.ends_inside)
    }


def _is_in_splits(splits: Iterable[int]) -> Column:
    id_literals = ", ".join(f"{split_id}L" for split_id in splits)
    return expr(f"split IN ({id_literals})") if id_literals else lit(False)


def _with_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = col("fields")
    is_header = col("record_no") == 0
    defect = when(is_header, BAD_HEADER).when(size(fields) != len(columns), MALFORMED)
    return (
        with_columns_no_pushdown(records, *_field_parsing_steps())
        .where(~is_header | (fields != lit(list(columns))))
        .select(
            *(name for name in records.columns if name != "text"),
            *(
                blank_to_null(get(fields, i)).alias(name)
                for i, name in enumerate(columns)
            ),
            defect.alias("defect"),
        )
    )


class _DictAccumulatorParam(AccumulatorParam):
    """Merges dictionaries from tasks. Updates are idempotent, so task retries are safe."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, acc: dict, updates: dict) -> dict:
        acc.update(updates)
        return acc


def _parse_speculatively(
    lines: DataFrame,
    resolve_name: Callable[[str], str | None],
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, list[_Split], dict[int, int]]:
    """Run the first pass, materializing records as if every split started outside quotes.

    Returns the records, the split summaries, and each fully parsed split's assumed record offset:
    0 at the start of a file, otherwise 1 for the header. Parsing of a split is aborted once an
    entire batch of its lines is inside quotes, so an unmatched quote cannot exhaust task memory.
    """
    split_accumulator = lines.sparkSession.sparkContext.accumulator(
        {}, _DictAccumulatorParam()
    )

    def track_split(
        batches: Iterable[pa.RecordBatch], split: _Split
    ) -> Iterator[pa.RecordBatch]:
        aborted = False
        for batch in batches:
            ends_in_quotes, _, _ = _trace_quote_state(batch, split.ends_inside[False])
            split = split.after(batch)
            aborted = aborted or bool(ends_in_quotes.all())
            if not aborted:
                yield batch
        split_accumulator.add({split: aborted})

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in _group_by_split(batches):
            first_batch = next(split_batches)
            split = _Split.before(first_batch)
            position = _SplitPosition(
                file_name=resolve_name(split.uri) or "",
                part=0,
                start=split.start,
                begins_inside=False,
                ends_inside=False,
                records_before=int(split.start > 0),
                closed_records=sys.maxsize,
                rows_in_earlier_parts=0,
            )
            yield from _with_split_id(
                _iter_fragments(
                    track_split(chain([first_batch], split_batches), split), position
                ),
                split_id,
            )

    fragments = lines.mapInArrow(parse_partition, f"{_FRAGMENTS_SCHEMA}, split long")
    speculative_rows = materialize(
        fragments.where("whole").select(*_RECORD_COLUMNS, "split")
    )
    completed_splits = (
        split for split, aborted in split_accumulator.value.items() if not aborted
    )
    return (
        speculative_rows,
        list(split_accumulator.value),
        {split.split: int(split.start > 0) for split in completed_splits},
    )


def _correct_speculative_records(
    speculative_rows: DataFrame,
    assumed_offsets: Mapping[int, int],
    lines: DataFrame,
    positions: Mapping[int, _SplitPosition | None],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Renumber records in the splits where speculation succeeded, and reparse the rest."""
    offsets = {
        split_id: position.rows_in_earlier_parts
        + position.records_before
        - assumed_offsets[split_id]
        for split_id, position in positions.items()
        if position
        and not position.begins_inside
        and assumed_offsets.get(split_id) == min(position.records_before, 1)
    }
    invalid_splits = positions.keys() - offsets.keys()
    rows = speculative_rows.where(~_is_in_splits(invalid_splits))
    if "record_no" in rows.columns and any(offsets.values()):
        offset_rows = (
            {"split": split_id, "offset": offset}
            for split_id, offset in offsets.items()
        )
        offset_rows = create_small_dataframe(
            rows.sparkSession, "split long, offset long", offset_rows
        )
        record_no = expr("IF(record_no = 0, 0, record_no + offset)")
        rows = rows.join(broadcast(offset_rows), "split").withColumn(
            "record_no", record_no
        )
    rows = rows.drop("split", "offset")

    splits_to_reparse = _find_splits_with_partial_records(positions) | {
        split_id for split_id in invalid_splits if positions[split_id]
    }
    if not splits_to_reparse:
        return rows
    fragments = _assemble_fragments(
        lines.where(_is_in_splits(splits_to_reparse)), positions
    )
    missing = measured(fragments.where(~col("whole") | _is_in_splits(invalid_splits)))
    return rows.unionByName(
        materialize(
            _select_complete_records(missing).union(_merge_partial_records(missing))
        )
    )


def _located(scan: DataFrame) -> DataFrame:
    return scan.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)"
        " AS split",
        "value AS text",
    )


@cache
def _line_flags() -> dict[str, Column]:
    """Flag lines that end in quotes when starting outside (``opens``) or inside (``stays``)."""
    text = col("text")
    has_quote = text.contains('"')
    return {
        "opens": has_quote & csv_text.ends_inside_quotes(text),
        "stays": ~has_quote | csv_text.ends_inside_quotes(concat(lit('"'), text)),
        "blank": text.isin("", "\r"),
        "text": text.cast("binary"),
    }


@cache
def _field_parsing_steps() -> tuple[dict[str, Column], ...]:
    text, record = col("text"), col("record")
    without_cr = substring(
        text, 1, length(text) - endswith(text, lit(b"\r")).cast("int")
    )
    fields = when(record.contains('"'), csv_text.fields(record)).otherwise(
        F.split(record, ",")
    )
    return {"record": without_cr.cast("string")}, {"fields": fields}


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            boundaries = [
                0,
                *(np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1),
                len(batch),
            ]
            yield from (
                batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
            )

    return groupby(slice_by_split(), lambda run: run["split"][0].as_py())


def _trace_quote_state(
    run: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of lines that end in quotes, start a record, or are blank between records."""
    opens, stays, blank = (
        run[name].to_numpy(False) for name in ("opens", "stays", "blank")
    )
    # Each line preserves the quote state, toggles it, or sets it regardless of the previous state.
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(run)), -1)
    )
    ends_in_quotes = (
        np.where(last_set_index < 0, in_quotes, (opens ^ toggle_parity)[last_set_index])
        ^ toggle_parity
    )
    starts_unquoted = ~np.append(in_quotes, ends_in_quotes[:-1])
    return ends_in_quotes, starts_unquoted & ~blank, starts_unquoted & blank


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, split_batches in _group_by_split(batches):
        split = None
        for batch in split_batches:
            split = (split or _Split.before(batch)).after(batch)
        yield pa.RecordBatch.from_pylist([split._asdict()])


def _with_split_id(
    fragments: Iterable[pa.RecordBatch], split: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.append_column("split", pa.repeat(split, len(batch)))
        for batch in fragments
    )


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], position: _SplitPosition
) -> Iterator[pa.RecordBatch]:
    """Yield a split's records. The first and last may be partial, with ``whole`` set to false."""

    def join_lines(
        lines: list[pa.Array],
        end_offsets: np.ndarray,
        record_numbers: np.ndarray,
        is_complete: np.ndarray,
    ):
        grouped = pa.ListArray.from_arrays(
            np.append(0, end_offsets), pa.concat_arrays(lines)
        )
        return pa.record_batch(
            {
                "file_name": pa.repeat(position.file_name, len(end_offsets)),
                "record_no": np.where(
                    record_numbers > 1,
                    record_numbers - 1 + position.rows_in_earlier_parts,
                    0,
                ),
                "part": np.full(len(end_offsets), position.part, np.int32),
                "start": np.full(len(end_offsets), position.start),
                "whole": is_complete,
                "text": pc.binary_join(grouped, pa.scalar(b"\n", lines[0].type)),
            }
        )

    in_quotes = position.begins_inside
    count = position.records_before
    pending_lines = []
    for batch in batches:
        if count > position.closed_records:
            return
        ends_in_quotes, starts_record, is_blank = _trace_quote_state(batch, in_quotes)
        record_numbers, end_indices = count + np.cumsum(starts_record), np.flatnonzero(
            ~ends_in_quotes
        )
        in_quotes = ends_in_quotes[-1]
        count = record_numbers[-1]
        if len(end_indices):
            end_offsets, record_numbers = (
                end_indices + 1 + sum(map(len, pending_lines)),
                record_numbers[end_indices],
            )
            is_complete = record_numbers > position.records_before
            fragments = join_lines(
                [*pending_lines, batch["text"]],
                end_offsets,
                record_numbers,
                is_complete,
            )
            yield fragments.filter(~is_blank[end_indices])
            pending_lines = [batch["text"][end_indices[-1] + 1 :]]
        else:
            pending_lines.append(batch["text"])
    if in_quotes and count <= position.closed_records:
        yield join_lines(
            pending_lines,
            np.array([sum(map(len, pending_lines))]),
            np.array([count]),
            [False],
        )
