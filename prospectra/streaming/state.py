"""Per-site streaming state, laid out so that a micro-batch can skip most data belonging to other sites.

Rows are partitioned into a few buckets by site hash, sorted by site and code, and written in small Parquet row groups.
Each micro-batch filters on its own sites, so Spark prunes the other partitions and Parquet dictionary filtering skips
row groups that contain none of those sites. As the state grows, row groups increase in number rather than in size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.sources.outputs import FileFormat, OutputFolder, StoredTable

_N_BUCKETS = 16
_ROW_GROUP_BYTES = 2 << 20

# The site filter is inlined in the query plan. Batches with more sites fall back to a full scan, with the same result.
_MAX_NAMED_SITES = 20_000


class SiteState:
    """A state table reduced by ``merge``, with the schema of ``template_df``. Requires ``site`` and ``ramz_code``."""

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        template_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        row_group_bytes: int = _ROW_GROUP_BYTES,
    ) -> None:
        file_format = FileFormat("parquet", {"parquet.block.size": row_group_bytes})
        schema = _with_bucket(template_df).schema
        self._table = StoredTable(
            folder.spark,
            f"{folder.path}/{name}",
            file_format,
            schema,
            "bucket",
            merge,
            _range_partition_by_site,
        )

    def update(self, batch_df: DataFrame, batch_id: int, *keys: str) -> DataFrame:
        """Idempotently merge a micro-batch into the state and return its distinct ``keys``."""
        return (
            self._table.append(_with_bucket(self._table.merge(batch_df)), batch_id)
            .select(*keys)
            .distinct()
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are ``site`` and optionally other merge keys."""
        site_buckets = _with_bucket(keys_df.select("site").distinct()).take(
            _MAX_NAMED_SITES + 1
        )
        if len(site_buckets) > _MAX_NAMED_SITES:
            return self._table.read(keys_df).drop("bucket")
        bucket_filter, site_filter = (
            F.col(name).isin(sorted({row[name] for row in site_buckets}))
            for name in ("bucket", "site")
        )
        return self._table.read(keys_df, bucket_filter & site_filter).drop("bucket")


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "bucket", F.pmod(F.xxhash64("site"), F.lit(_N_BUCKETS)).cast("string")
    )


def _range_partition_by_site(rows: DataFrame) -> DataFrame:
    """Range-partition and sort the rows, which splits large sites by code and keeps the file count low."""
    sort_columns = ("bucket", "site", "ramz_code")
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
