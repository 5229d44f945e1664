"""Shared scratch space, reliable checkpoints, and metrics collected during writes."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local Spark property holding the directory for the thread's staged tables.
_SCRATCH_PROPERTY = "marketsift.scratch"

# Bounds on rows per task: the minimum that justifies a separate task, and the maximum allowed.
SMALL_TASK_ROWS = 100_000
LARGE_TASK_ROWS = 4_000_000

Result = TypeVar("Result")

_folder_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_root = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if scratch_root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            scratch_root = "file://" + tempfile.mkdtemp(prefix="marketsift-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/marketsift-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Stage this thread's tables in a new directory that is deleted on exit.

    Write or collect all results inside the block, as they may depend on those tables. The scope covers work
    started by ``run_concurrently``, but not work on other threads. Blocks may be nested.
    """
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark)
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


class ObservedMetrics:
    """Metrics collected while another action consumes ``rows``, avoiding an extra pass over the data.

    The row count is always included as ``count``.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._source = rows
        self._aggregates = [
            count("*").alias("count"),
            *(c.alias(name) for name, c in aggregates.items()),
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    def figures(self) -> dict[str, Any]:
        """Return the metrics by name. Call this only after an action has fully consumed ``rows``."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes a plan branch that turns out to feed an empty result, dropping its metrics too.
            return self._source.agg(*self._aggregates).first().asDict()


class StagedDataFrame(NamedTuple):
    """A DataFrame materialized in the shared scratch directory, with the metrics collected during the write."""

    rows: DataFrame
    figures: dict[str, Any]

    @property
    def size(self) -> int:
        """The number of rows."""
        return self.figures["count"]


def stage(rows: DataFrame, **aggregates: Column) -> StagedDataFrame:
    """Checkpoint ``rows`` to the shared scratch directory, so they survive executor loss, and collect metrics."""
    get_scratch_root(rows.sparkSession)
    observed = ObservedMetrics(rows, **aggregates)
    return StagedDataFrame(observed.rows.checkpoint(), observed.figures())


def stage_as_table(rows: DataFrame, **aggregates: Column) -> StagedDataFrame:
    """Stage ``rows`` as a Parquet table, so Spark knows their actual size. Use this instead of ``stage`` in loops.

    A checkpoint inherits the size estimate of its plan. Every join multiplies estimates, so in a loop
    the estimate's digit count doubles on each iteration, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    observed = ObservedMetrics(rows, **aggregates)
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}" if scratch_dir else new_scratch_path(spark)
    )
    observed.rows.write.parquet(path)
    return StagedDataFrame(
        spark.read.schema(rows.schema).parquet(path), observed.figures()
    )


def task_count(
    rows: int, parallelism: int, small_task_rows: int = SMALL_TASK_ROWS
) -> int:
    """Return the number of tasks for a known row count, using the full parallelism if there are enough rows."""
    return max(
        1,
        min(math.ceil(rows / small_task_rows), parallelism),
        math.ceil(rows / LARGE_TASK_ROWS),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
