"""Join helpers shared by the deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from prospectra.llm.columns import text_hash, unique_column_name
from prospectra.llm.scratch import stored
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import first_per_key

# Maximum number of ids to broadcast. The broadcast hash table takes about 32 bytes per id.
MAX_BROADCAST_IDS = 2_000_000


def pack_documents(docs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each distinct document as a ``key`` struct and a ``row`` struct, which avoids column name collisions.

    The key consists of ``doc_id``, ``text_hash`` and ``extra_keys``, and is compared null-safely. Among rows with the
    same key, the one whose other columns sort first as JSON is kept, and the rest are dropped before the shuffle.
    """
    packed = docs.select(
        F.struct("doc_id", text_hash(), *extra_keys).alias("key"),
        F.struct("*").alias("row"),
    )
    if _has_unique_ids(docs):
        return packed
    return first_per_key(packed, ["key"], [F.to_json(F.col("row").dropFields("text"))])


def select_documents_by_key(
    docs: DataFrame, keep_keys: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``doc_id`` and ``text_hash`` in ``keep_keys``.

    ``keep_keys`` must be drawn from ``docs``. If ids are unique integers and at most ``max_broadcast_ids`` rows are
    dropped, a broadcast anti-join avoids shuffling the texts. Otherwise a shuffle join gives the same result.
    """
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and _has_unique_ids(
        docs
    ):
        drop_id_col = unique_column_name(docs, "lost_id")
        drop_ids = stored(
            docs.select("doc_id")
            .join(keep_keys.hint("merge"), "doc_id", "left_anti")
            .toDF(drop_id_col)
        )
        if drop_ids.count() <= max_broadcast_ids:
            return docs.join(
                F.broadcast(drop_ids),
                F.col("doc_id") == F.col(drop_id_col),
                "left_anti",
            )
    keys = keep_keys.select(F.struct("doc_id", "text_hash").alias("key"))
    # Avoid a semi-join: Catalyst would push it below the deduplication and shuffle all identical rows to one task.
    return pack_documents(docs).join(keys.distinct(), "key").select("row.*")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Run an inner equi-join on keys that may be skewed on both sides.

    Each side of a skewed key is salted into strips of about ``tile_rows`` rows, and each pair of strips (a tile) gets
    its own join key. Both inputs are read twice, so they should be materialized.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    strip_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("n_left"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("n_right"),
    )
    skewed_keys = stored(strip_counts.filter("n_left > 1 OR n_right > 1"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = (
            skew_join(df, skewed_keys, keys)
            .fillna(1, ["n_left", "n_right"])
            .filter(f"n_{other_side} > 0")
        )
        return with_counts.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"n_{side}").alias(f"{side}_strip"),
            F.expr(f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_strip"),
        )

    joined = add_salt(left, "left", "right").join(
        add_salt(right, "right", "left"), [*keys, "left_strip", "right_strip"]
    )
    return joined.drop("left_strip", "right_strip")


def _has_unique_ids(docs: DataFrame) -> bool:
    """Check that ``doc_id`` is unique and non-null. This is the usual case, and far cheaper than comparing texts."""
    return (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty()
    )
