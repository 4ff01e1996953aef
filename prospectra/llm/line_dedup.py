"""Deduplicate boilerplate lines, such as menus and footers, across documents using only Spark SQL functions.

Counting shuffles only line hashes and positions. The texts are shuffled once, to join with the positions to drop.

A single line may occur in a third of all documents, so documents are salted to avoid skew, with as many salt values as
there are shuffle partitions. Documents are counted per salt, the partial counts are summed, and the result is joined
back on hash and salt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import let
from prospectra.llm.columns import ascii_lower, text_hash, text_or_empty
from prospectra.llm.scratch import stored
from prospectra.operators.joins import skew_join
from prospectra.session import get_shuffle_partitions

_TRIM_CHARS = " \t\n\v\f\r"

# Lines are identified by this many leading bytes of the SHA-256 of their deduplication key.
_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from all but the document with the largest id.

    Texts are split on line feeds, and a null or empty text counts as one empty line. Lines are compared by their
    deduplication key: the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines whose key is shorter
    than ``min_length`` code points are never removed, and the document that keeps a key keeps every occurrence of it.

    All rows and columns are preserved. ``text`` holds the remaining lines unmodified, and null stays null. ``n_lines``
    (before removal), ``n_dropped`` and ``dropped`` (zero-based positions) are added, replacing any existing columns
    with those names. Rows that share a ``doc_id`` are one document, so duplicate rows count once and get the same
    result. Rows with a null id also form one document, which ranks below all others. Texts and lines are never
    truncated, and empty input gives empty output.
    """
    if min_documents < 1:
        raise ValueError("A line must be in at least one document to count as common.")
    drop_positions_df = _find_lines_to_drop(
        stored(_hash_lines(docs, min_length)), min_documents
    )
    packed_df = docs.select(_document_key(), F.struct("*").alias("row"))
    # The drop positions grow with the corpus, so force a sort-merge join instead of a broadcast.
    joined_df = skew_join(packed_df, drop_positions_df.hint("merge"), ["document"])

    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    output_columns = {
        "text": F.when(F.isnull("dropped"), F.col("row.text")).otherwise(
            _remove_lines(F.col("row.text"), dropped)
        ),
        "n_lines": F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast(
            "long"
        ),
        "n_dropped": F.size(dropped).cast("long"),
        "dropped": dropped,
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return joined_df.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    return F.struct("doc_id", text_hash()).alias("document")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``document``, ``position`` and ``hash`` of each line at least ``min_length`` long after trimming."""
    lines_df = docs.select(_document_key(), text_or_empty().alias("text")).select(
        "document", F.posexplode(F.split("text", "\n"))
    )
    eligible_df = lines_df.withColumn(
        "line", F.btrim("col", F.lit(_TRIM_CHARS))
    ).filter(F.length("line") >= min_length)
    digest = F.unhex(F.left(F.sha2(ascii_lower("line"), 256), F.lit(2 * _HASH_BYTES)))
    return eligible_df.select(
        "document", F.col("pos").alias("position"), digest.alias("hash")
    )


def _find_lines_to_drop(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the sorted ``dropped`` positions for each ``document`` that has lines to remove."""
    salt = F.pmod(
        F.xxhash64("document.doc_id"),
        F.lit(get_shuffle_partitions(lines_df.sparkSession)),
    )
    salted_df = lines_df.withColumn("salt", salt)
    # Wrap the id in a struct so that count_distinct also counts null ids.
    partial_aggs = F.count_distinct(F.struct("document.doc_id")).alias("n"), F.max(
        "document.doc_id"
    ).alias("last_id")
    per_salt_df = salted_df.groupBy("hash", "salt").agg(*partial_aggs)
    per_line_df = per_salt_df.groupBy("hash").agg(
        F.sum("n").alias("n_documents"),
        F.max("last_id").alias("keep_id"),
        F.collect_list("salt").alias("salts"),
    )
    common_lines_df = per_line_df.filter(
        F.col("n_documents") >= min_documents
    ).selectExpr("hash", "keep_id", "explode(salts) salt")
    duplicates_df = salted_df.join(
        common_lines_df.hint("merge"), ["hash", "salt"]
    ).filter("document.doc_id IS DISTINCT FROM keep_id")
    return duplicates_df.groupBy("document").agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )


def _remove_lines(text: Column, dropped: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(
            F.transform(positions, lambda position: F.get(lines, position)), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
