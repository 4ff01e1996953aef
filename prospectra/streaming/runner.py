"""Shared helpers for streaming jobs: deduplication and running queries with the ``availableNow`` trigger."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from prospectra.sources.outputs import OutputFolder

# Pickle the map-side deduplication function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream. Only the keys are held in the state store.

    Spark does no partial aggregation before streaming deduplication, so all duplicates of a hot key would be shuffled
    to one task. To limit this skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {"_row": np.arange(batch.num_rows), **{key: batch[key] for key in keys}}
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def append_to_files(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Append the stream to a Parquet directory with exactly-once semantics and return the directory's full contents."""
    path = f"{folder.path}/{name}"
    _run_available_now(
        stream_df.writeStream,
        folder,
        name,
        path=path,
        format="parquet",
        partitionBy=partition_by,
    )
    return folder.spark.read.schema(stream_df.schema).parquet(path)


def run_foreach_batch(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``. It must be idempotent: restarts can replay the last batch."""
    _run_available_now(stream_df.writeStream.foreachBatch(process_batch), folder, name)


def _run_available_now(
    writer: DataStreamWriter,
    folder: OutputFolder,
    name: str,
    **sink_options: str | None,
) -> None:
    checkpoint_dir = f"{folder.path}/_progress/{name}"
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir, **sink_options
    ).awaitTermination()
