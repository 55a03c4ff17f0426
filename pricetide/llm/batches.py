"""Helpers to run vectorized code on size-bounded Arrow batches and pass other columns through."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pricetide.workers import ship_library

# Approximate input size per call. Vectorized code needs tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers and cap Arrow batches at a few slices, unless already configured.

    Several off-heap copies of each batch are held across the JVM and the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply a function to slices of rows that hold about ``SLICE_BYTES`` of ``text`` each."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)


def map_values(
    values: Column | str, func: Callable[..., Any], ddl: str, *extra_cols: Column | str
) -> Column:
    """Apply a function to slices of a string or array column and of any ``extra_cols``.

    The function returns one value per row: an array or, for a struct, a mapping of arrays.
    """
    prepare_workers(SparkSession.active())
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    def to_arrow_array(result: Any) -> pa.Array:
        if isinstance(result, Mapping):
            return pa.RecordBatch.from_pydict(
                result, pa.schema(arrow_type)
            ).to_struct_array()
        return pa.array(result, arrow_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches if extra_cols else zip(batches):
            for row_slice in slices(columns[0]):
                yield to_arrow_array(func(*(column[row_slice] for column in columns)))

    # Mark the UDF nondeterministic so the optimizer never runs it for both a filter and a projection.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        values, *extra_cols
    )


def map_groups(
    df: DataFrame, key: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply a function to each group. The caller must ensure that group sizes are bounded."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    return df.groupBy(*key).applyInArrow(process_group, ddl)


def expand_rows(
    df: DataFrame, func: Callable[[dict], Iterator[Mapping]], ddl: str
) -> DataFrame:
    """Flat-map a function over large rows, streaming output from the worker one row at a time."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for output_row in func(row):
                    yield pa.RecordBatch.from_pylist([output_row], schema)

    return df.mapInArrow(process_batches, ddl)


def slices(values: pa.Array) -> Iterator[slice]:
    """Return contiguous slices covering the array. A single value is never split, however long."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    # Assign values by start offset to avoid a tiny final slice when a batch is just over a
    # multiple of SLICE_BYTES.
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def wrap_input_row(
    df: DataFrame, drop_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``.

    ``select("row.*", ...)`` restores the input columns, except for ``drop_cols``.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.drop(*drop_cols).select(struct("*").alias("row"), *aliased_cols)
