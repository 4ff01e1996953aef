"""Read and write input tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from prospectra.schemas import TABLE_SCHEMAS

# Approximate input size per core for each micro-batch when a stream processes its backlog.
_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_table(
    spark: SparkSession, data_dir: str, name: str, rows: Sequence[tuple] = ()
) -> None:
    """Create an input table from a small set of seed rows if it does not already exist."""
    spark.createDataFrame(list(rows), TABLE_SCHEMAS[name]).write.parquet(
        f"{data_dir}/{name}.parquet", "ignore"
    )


def append_to_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append rows to an input table, which must be stored as a directory."""
    df.select(TABLE_SCHEMAS[name].names).write.parquet(
        f"{data_dir}/{name}.parquet", "append"
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream that processes each file once."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark ignores files a week older than the newest one, but late-arriving files must be processed.
    reader = reader.option("maxFileAge", "36500d")
    # File streams require a directory or a glob. The braces make the path a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
