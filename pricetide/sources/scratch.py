"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.sources import filesystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="pricetide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/pricetide-{purpose}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so downstream steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so the optimizer has accurate size statistics.

    Unlike a checkpoint, the result supports column pruning, and Spark broadcasts it in a join
    exactly when it is under the broadcast threshold. It also suits iterative jobs, where a
    checkpoint would propagate ever larger size estimates between iterations.
    """
    spark = rows.sparkSession
    folder = filesystem.TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.release)
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(folder.path))


def materialize_split(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize with ``measured``, returning matching and other rows as separate partitions.

    Spark sorts each task's rows by the partition column unless it can keep more than two files
    open, so the concurrent writer limit is raised for this write. An existing session setting
    takes precedence.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_OPEN_FILES_SETTING, None) is None:
            stack.callback(conf.unset, _OPEN_FILES_SETTING)
            conf.set(_OPEN_FILES_SETTING, 3)
        materialized_df = measured(
            rows.withColumn("is_met", condition.eqNullSafe(True)), "is_met"
        )
    return materialized_df.where("is_met").drop("is_met"), materialized_df.where(
        "NOT is_met"
    ).drop("is_met")


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` with ``measured`` and drop its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(measured, build_df())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the tables ``measured`` writes in this block on exit, so streams don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this block as soon as the action completes.

    Otherwise they remain until JVM garbage collection, and a chain of materialized steps can need
    disk space for all its shuffles at once. An existing session setting takes precedence.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        yield


def create_small_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame of job metadata. Timestamps are given in epoch microseconds."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
