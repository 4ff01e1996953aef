"""Spark session setup, the cluster's shared directory, and reliable checkpoints that survive executor loss."""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A row can hold an entire HTML page, so keep the Arrow batches sent to Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    # Streaming state retains every key seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_previous_settings = defaultdict(list)
_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also run on an externally created session."""
    builder = SparkSession.builder.appName("prospectra").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config within the block. If threads overlap, the last to exit restores the original value."""
    with _settings_lock:
        _previous_settings[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := _previous_settings[spark, name].pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within the block, auto-broadcast a table only if AQE runtime statistics put it under the session's threshold.

    Static estimates use compressed file sizes and assume 20 bytes per string. A table estimated to fit can take
    dozens of times the threshold in memory on the driver, which holds all of a job's broadcasts at once.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(adaptive_key) or spark.conf.get(static_key)
    with temporary_setting(spark, adaptive_key, threshold), temporary_setting(
        spark, static_key, "-1"
    ):
        yield


@contextmanager
def reused_partitions(spark: SparkSession) -> Iterator[None]:
    """Within the block, let joins skip the shuffle for inputs already partitioned by a subset of the join keys.

    Spark cannot split skewed partitions in such a join, so materialize any join on a potentially hot key beforehand.
    """
    with temporary_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        yield


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="prospectra-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a :func:`new_shared_path` for intermediate data, which an enclosing :func:`scratch_scope` cleans up."""
    return _register_scratch_dir(new_shared_path(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, for reuse and to truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if _scratch_dirs.get() is not None:
        _register_scratch_dir(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch directories this thread created in the block. Write results first."""
    registered_dirs = []
    token = _scratch_dirs.set(registered_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for hadoop_path in map(spark._jvm.org.apache.hadoop.fs.Path, registered_dirs):
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def _register_scratch_dir(path: str) -> str:
    if (registered_dirs := _scratch_dirs.get()) is not None:
        registered_dirs.append(path)
    return path


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, or round-robin without keys, into a fixed number of partitions that AQE won't coalesce.

    AQE coalesces partitions by byte size, which underestimates the work for rows that are about to be exploded or
    are expensive to process.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
