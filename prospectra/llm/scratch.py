"""Intermediate tables in shared storage. They truncate lineage, so executor loss only recomputes the current step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from prospectra.session import (
    new_shared_path,
    new_scratch_path,
    scratch_scope,
    temporary_setting,
)
from prospectra.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    The upstream shuffle files are not needed once the table is written, so shuffle cleanup is enabled to free their
    disk space immediately instead of waiting for garbage collection.
    """
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, the result has size statistics and allows column pruning."""
    return write_table(df, new_scratch_path(df.sparkSession))


def read_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed table at ``path``, or write ``build()`` there and clean up its intermediate tables.

    Partial output from an interrupted write is neither read nor deleted. Retries write to ``<path>.1``, and so on.
    """
    for attempt in count():
        attempt_path = f"{path}.{attempt}" if attempt else path
        if not files.exists(spark, attempt_path):
            with scratch_scope(spark):
                write_table(build(), attempt_path)
            files.touch(spark, f"{attempt_path}/_SUCCESS")
        if files.exists(spark, f"{attempt_path}/_SUCCESS"):
            return spark.read.parquet(attempt_path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it on exit."""
    folder = new_shared_path(spark)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
