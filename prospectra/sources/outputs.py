"""Fault-tolerant, commit-based storage for job outputs.

Nothing is overwritten or deleted. Each write goes to a new ``commit=...`` directory and becomes visible once that
directory has its ``_SUCCESS`` marker, so partial writes are ignored and atomic renames are not required. A table
supports only one writer at a time.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from prospectra.operators.joins import skew_join
from prospectra.session import new_shared_path, run_concurrently
from prospectra.sources import files

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"

_COMMIT_NAME_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>full|delta|from(?P<first>\d+))(?:-batch(?P<batch_id>\d+))?"
)
_COMPACTION_THRESHOLD = 8


class FileFormat(NamedTuple):
    """A Spark data source name and the read/write options needed to round-trip data through it."""

    name: str
    options: Mapping[str, object]


PARQUET = FileFormat("parquet", {})
JSON_LINES = FileFormat("json", {"ignoreNullFields": False})
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "quoteAll": True,
        "escape": '"',
        # Multiline CSV files are not splittable (one task per file), so keep the files small.
        "multiLine": True,
        "maxRecordsPerFile": 200_000,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
)


@dataclass
class StoredTable:
    """A table made up of the latest full commit in a directory plus any subsequent delta commits.

    ``merge`` turns appends into upserts (merge-on-read). It reduces rows from multiple commits to the current rows
    and can order them by the ``commit`` column. The rows within each commit must already be merged. Tables with a
    ``merge`` function periodically compact their latest commits, so readers only have to load a few. ``arrange``
    partitions and sorts the rows before each write.

    Writes with a ``batch_id`` are idempotent: a committed batch is skipped, so a stream can safely replay it.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    schema: StructType | str | None = None
    partition_by: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._live_commits())

    def read(
        self, keys_df: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return the table's current rows. A table with a declared schema and no commits reads as empty.

        If ``keys_df`` is given, only matching rows are merged. Its columns must be a subset of the merge keys.
        ``predicate`` must hold for all of those rows and is used to prune partitions and row groups.
        """
        commits = self._live_commits()
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"No finished write in {self.path}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self._load(commits)
            if predicate is None
            else self._load(commits).filter(predicate)
        )
        if keys_df is not None:
            df = skew_join(df, keys_df, keys_df.columns, "left_semi")
        return (self.merge(df) if self.merge and len(commits) > 1 else df).drop(
            "commit"
        )

    def create(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, writing ``build_df()`` first if it does not exist. Makes a job stage restartable."""
        return self.read() if self.exists() else self.replace(build_df())

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the committed rows."""
        return self._commit(rows, "full", batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` as a delta commit and return the committed rows."""
        self._compact_if_due()
        return self._commit(rows, "delta", batch_id)

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits. Deleting them is left to the owner's retention policy."""
        live_commits = self._live_commits()
        return [
            f"{self.path}/{name}"
            for name in self._all_commits()
            if live_commits and name < live_commits[-1] and name not in live_commits
        ]

    def _compact_if_due(self) -> None:
        """Compact the latest commits, stopping at one over twice their total size so old rows are rarely rewritten."""
        commits = self._live_commits() if self.merge else []
        if len(commits) < _COMPACTION_THRESHOLD:
            return
        sizes = [
            files.size_in_bytes(self.spark, f"{self.path}/{name}") for name in commits
        ]
        start = len(commits) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        kind = (
            f"from{int(_COMMIT_NAME_PATTERN.fullmatch(commits[start - 1])['number']) + 1}"
            if start
            else "full"
        )
        self._commit(self.merge(self._load(commits[start:])).drop("commit"), kind, None)

    def _commit(self, rows: DataFrame, kind: str, batch_id: int | None) -> DataFrame:
        self.schema = self.schema or rows.schema
        existing_commits = self._all_commits()
        for name, match in existing_commits.items():
            if match["batch_id"] == str(batch_id) and self._is_finished(name):
                # A stateful stream only saves its state when the batch is evaluated, so evaluate replayed batches too.
                rows.write.format("noop").mode("append").save()
                return self._load([name]).drop("commit")
        commit_number = (
            max(
                (int(match["number"]) for match in existing_commits.values()), default=0
            )
            + 1
        )
        name = f"commit={commit_number:09d}-{kind}" + (
            "" if batch_id is None else f"-batch{batch_id}"
        )
        self._write(self.arrange(rows) if self.arrange else rows, f"{self.path}/{name}")
        return self._load([name]).drop("commit")

    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        rows.write.save(
            commit_dir,
            self.file_format.name,
            partitionBy=self.partition_by,
            **self.file_format.options,
        )
        if self.partition_by and not any(
            "=" in name for name in files.list_names(self.spark, commit_dir)
        ):
            # An empty partitioned write produces no files, so add an empty partition to preserve the schema.
            empty_partition_dir = f"{commit_dir}/{self.partition_by}=none"
            rows.drop(self.partition_by).limit(0).write.save(
                empty_partition_dir, self.file_format.name
            )
        files.touch(self.spark, f"{commit_dir}/_SUCCESS")

    def _load(self, commits: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format.name).options(
            basePath=self.path, **self.file_format.options
        )
        return reader.load(
            [f"{self.path}/{name}" for name in commits], schema=self.schema
        )

    def _all_commits(self) -> dict[str, re.Match]:
        matches = map(
            _COMMIT_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return {match.string: match for match in matches if match}

    def _live_commits(self) -> list[str]:
        live_commits, superseded_from = [], math.inf
        for name, match in reversed(self._all_commits().items()):
            if int(match["number"]) < superseded_from and self._is_finished(name):
                live_commits.append(name)
                superseded_from = (
                    0
                    if match["kind"] == "full"
                    else int(match["first"] or match["number"])
                )
        return live_commits[::-1]

    def _is_finished(self, commit: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{commit}/_SUCCESS")


class OutputFolder:
    """The output directory for a job's tables. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_shared_path(spark)

    def child(self, name: str) -> "OutputFolder":
        """Return the subdirectory with the given name."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def table(self, name: str, **table_kwargs) -> StoredTable:
        """Return the named table. The format is Parquet unless the name ends in ``.json`` or ``.csv``.

        ``table_kwargs`` are passed through to :class:`StoredTable`.
        """
        file_format = (
            JSON_LINES
            if name.endswith(".json")
            else CSV if name.endswith(".csv") else PARQUET
        )
        return StoredTable(
            self.spark, f"{self.path}/{name}", file_format, **table_kwargs
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named table's contents with ``rows`` and return the committed rows."""
        return self.table(name).replace(rows)

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Save multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.save, name, df) for name, df in tables.items())
        )


def parse_run_id(run_id: str) -> datetime:
    """Parse a run ID into a UTC datetime. Raise ``ValueError`` unless it matches ``yyyyMMdd_HHmmss``."""
    return datetime.strptime(run_id, RUN_ID_FORMAT).replace(tzinfo=UTC)


def resolve_run_id(run_id: str | None) -> str:
    """Validate and return the given run ID, or generate one from the current UTC time."""
    return (parse_run_id(run_id) if run_id else datetime.now(UTC)).strftime(
        RUN_ID_FORMAT
    )
