"""Spark session setup, shared scratch storage, and helpers for running jobs concurrently."""

import contextvars
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.sources import filesystem

log = logging.getLogger(__name__)

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_TASK_BYTES = 128 * 1024
SPLIT_BYTES = 128 * 1024 * 1024
MAX_LOGGED_LINES = 30
# For wide tables: compresses better than Spark's default codec at a slightly higher CPU cost.
COMPACT_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Successive load batches run the same stages, so cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folder: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_folder", default=None
)


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("hirelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config option, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hirelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, label: str, target: str | None = None
) -> str:
    """Return ``target`` if given, otherwise a unique output path in the shared folder."""
    folder = target or f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", label, folder)
    return folder


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside this context on exit."""
    folder = filesystem.ManagedFolder(spark, get_shared_folder(spark), "scratch")
    token = _scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder.

    It is deleted when the enclosing `scratch_space` exits, or at application exit if there is none.
    """
    parent = _scratch_folder.get()
    if parent is None:
        folder = filesystem.ManagedFolder(spark, get_shared_folder(spark), "scratch")
        folder.remove_at_exit()
        parent = folder.path
    return f"{parent}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        path, compression=codec
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*df.columns) if partition_by else written_df


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a scratch table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics, so Spark broadcasts it only when it is small and can split skewed joins otherwise.
    """
    return write_table(df, new_scratch_path(df.sparkSession), partition_by)


def materialize_compressed(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like `materialize`, but with stronger compression for text-heavy rows."""
    return write_table(
        df, new_scratch_path(df.sparkSession), partition_by, COMPACT_CODEC
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint in the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive per-row work.

    An input that already has a split for every core is returned unchanged. ``key`` must be unique.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if count_input_files(df) >= parallelism:
        return df
    files = df.inputFiles()
    total_bytes = sum(filesystem.size_in_bytes(spark, unquote(file)) for file in files)
    num_partitions = min(parallelism, total_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > max(len(files), total_bytes // SPLIT_BYTES)
        else df
    )


def run_in_parallel(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for task in tasks
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def log_reports(logger: logging.Logger, reports: Mapping[str, DataFrame]) -> None:
    """Log the first rows of each stored report if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        for name, report in reports.items():
            for row in report.take(MAX_LOGGED_LINES):
                logger.info("%s: %s", name, row.asDict())
