"""Exact substring deduplication using difference-cover anchors.

A *difference cover* modulo ``period`` is a set of residues such that any two positions can be moved by the same
shift, smaller than the period, onto residues of the set (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array
Construction and Checking", 2003). An *anchor* is the n-gram of ``window - period + 1`` words at such a position. Two
occurrences of a window therefore contain an identical anchor at the same offset, wherever they start.

1. Only anchors are hashed and counted: for a 20-word window, those at 4 of every 13 positions.
2. Each anchor that occurs more than once is expanded to the windows that contain it.
3. Identical windows are shuffled to one bucket, which keeps the earliest and reports the duplicates to their blocks.

Occurrences are never compared pairwise, and a block sends only its own first occurrence of a window to that bucket.
"""

from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.llm import arrays
from prospectra.llm.blocks import (
    BLOCK_BYTES,
    lookup_corpus_counts,
    count_duplicate_hashes,
    partition_into_blocks,
    unpack_packets,
    build_packets,
    row_hash,
)
from prospectra.llm.columns import text_or_empty
from prospectra.operators.joins import skew_join

_WINDOW_PACKET_SCHEMA = (
    "address int, sender int, high array<long>, low array<long>, doc_id array<long>, start array<int>, "
    "settled array<boolean>"
)
_DUPLICATE_PACKET_SCHEMA = "address int, sender int, start array<int>"
_RESULT_SCHEMA = (
    "row_hash long, doc_id long, text binary, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>"
)

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 24

_MAX_PERIOD = 31


class _AnchorConfig(NamedTuple):
    window: int
    period: int
    cover: tuple[int, ...]
    n_buckets: int


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        (0, *others)
        for size in range(period)
        for others in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_duplicate_passages(
    docs: DataFrame, window: int = 20, period: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs earlier in the corpus.

    Corpus order is by document id, then by start position. Duplicates are detected on the original input using
    128-bit fingerprints. A longer ``period`` gives fewer but shorter anchors and does not change the result.

    Each output row has ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``, and
    the ``removed`` ranges of word positions. Null text is treated as empty, and texts shorter than a window are
    unchanged. Rows with the same id and text count as one document and get the same result. Null ids sort last, and
    ties on id are broken by a hash of id and text. Other columns are ignored. A text longer than ``block_bytes`` is
    processed whole by a single task. Empty input returns no rows.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window length, and at most {_MAX_PERIOD}."
        )
    input_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = (
        input_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    blocks = partition_into_blocks(input_df, total_bytes, block_bytes)
    anchoring = _AnchorConfig(window, period, difference_cover(period), blocks.count)

    duplicate_anchors = count_duplicate_hashes(
        blocks, partial(_anchor_hashes, anchoring)
    )
    windows = blocks.apply(
        duplicate_anchors,
        lambda block, mail: _fingerprint_windows(anchoring, block, mail),
        _WINDOW_PACKET_SCHEMA,
    )
    duplicates = windows.groupBy("address").applyInArrow(
        _find_duplicate_windows, _DUPLICATE_PACKET_SCHEMA
    )
    deduped_df = blocks.apply(
        duplicates,
        lambda block, mail: _remove_duplicate_windows(window, block, mail),
        _RESULT_SCHEMA,
    )
    return (
        _restore_duplicate_rows(deduped_df, input_df)
        .drop("row_hash")
        .withColumn("text", F.col("text").cast("string"))
    )


def _restore_duplicate_rows(result_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Repeat each result once per matching input row. A cheap check skips the join when all ids are unique."""
    if input_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return result_df
    keys_df = input_df.select(
        F.struct("doc_id", row_hash(input_df).alias("row_hash")).alias("key")
    )
    return skew_join(
        keys_df, result_df.withColumn("key", F.struct("doc_id", "row_hash")), ["key"]
    ).drop("key")


def _sort_in_corpus_order(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that word positions are stable across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])


def _find_anchors(
    anchoring: _AnchorConfig, words: arrays.HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each anchor, skipping texts shorter than a window."""
    anchor_length = anchoring.window - anchoring.period + 1
    doc_indices = words.owners()
    positions = np.arange(len(doc_indices)) - words.bounds[doc_indices]
    n_words = np.diff(words.bounds)[doc_indices]
    in_cover = np.isin(np.arange(anchoring.period), anchoring.cover)[
        positions % anchoring.period
    ]
    starts = np.flatnonzero(
        in_cover
        & (positions + anchor_length <= n_words)
        & (n_words >= anchoring.window)
    )
    return starts, arrays.hash_ngrams(words.hashes[0], starts, anchor_length)


def _anchor_hashes(anchoring: _AnchorConfig, block: pa.Table) -> np.ndarray:
    return _find_anchors(
        anchoring, arrays.hash_words(*arrays.flatten_to_bytes(block["text"]))
    )[1]


def _fingerprint_windows(
    anchoring: _AnchorConfig, block: pa.Table, counts: pa.Table
) -> pa.Table:
    """Fingerprint the windows that contain a duplicated anchor."""
    block = _sort_in_corpus_order(block)
    words = arrays.hash_words(*arrays.flatten_to_bytes(block["text"]))
    doc_indices = words.owners()
    anchors, hashes = _find_anchors(anchoring, words)
    anchors = anchors[lookup_corpus_counts(hashes, counts, anchoring.n_buckets) > 1]
    min_starts = np.maximum(
        anchors - anchoring.period + 1, words.bounds[doc_indices[anchors]]
    )
    max_starts = np.minimum(
        anchors, words.bounds[doc_indices[anchors] + 1] - anchoring.window
    )
    starts = np.flatnonzero(
        arrays.ranges_to_mask(len(doc_indices), min_starts, max_starts + 1)
    )
    high, low = (
        arrays.hash_ngrams(word_hashes, starts, anchoring.window)
        for word_hashes in words.hashes
    )

    # Duplicates within the block need no global check, so route them through the bucket matching the block's id.
    is_local_duplicate = _duplicate_mask(high, low)
    to_send = ~_is_redundant_window(starts, is_local_duplicate, anchoring.window)
    starts, high, low, is_local_duplicate = (
        starts[to_send],
        high[to_send],
        low[to_send],
        is_local_duplicate[to_send],
    )
    block_id = block["block"][0].as_py()
    return build_packets(
        block_id,
        np.where(is_local_duplicate, block_id, high % anchoring.n_buckets),
        high=high,
        low=low,
        doc_id=block["doc_id"]
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()[doc_indices[starts]],
        start=starts.astype(np.int32),
        settled=is_local_duplicate,
    )


def _duplicate_mask(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each fingerprint, ordered by ``sort_keys`` and then by position."""
    order = np.lexsort((*reversed(sort_keys), low, high))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (high[order[1:]] == high[order[:-1]]) & (
        low[order[1:]] == low[order[:-1]]
    )
    return is_duplicate


def _is_redundant_window(
    starts: np.ndarray, is_local_duplicate: np.ndarray, window: int
) -> np.ndarray:
    """Flag redundant local duplicates: a consecutive run is covered by its endpoints and every ``window``-th window."""
    continues_run = np.zeros(len(starts) + 1, bool)
    continues_run[1:-1] = (
        is_local_duplicate[1:] & is_local_duplicate[:-1] & (np.diff(starts) == 1)
    )
    return continues_run[:-1] & continues_run[1:] & (starts % window > 0)


def _find_duplicate_windows(mail: pa.Table) -> pa.Table:
    """Find the duplicate windows in a bucket and report them to their source blocks.

    Blocks are range-partitioned by row hash, so breaking ``doc_id`` ties by block id matches row hash order.
    """
    windows = unpack_packets(mail)
    is_duplicate = windows["settled"] | _duplicate_mask(
        windows["high"], windows["low"], windows["doc_id"], windows["sender"]
    )
    return build_packets(
        mail["address"][0].as_py(),
        windows["sender"][is_duplicate],
        start=windows["start"][is_duplicate],
    )


def _remove_duplicate_windows(
    window: int, block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    """Remove duplicate windows from the block's texts, including the whitespace after each removed span."""
    block = _sort_in_corpus_order(block)
    data, offsets = arrays.flatten_to_bytes(block["text"])
    word_starts, _ = arrays.find_word_ranges(data, offsets)
    doc_bounds = np.searchsorted(word_starts, offsets)
    starts = unpack_packets(duplicates)["start"]
    run_starts, run_stops = arrays.find_runs(
        arrays.ranges_to_mask(len(word_starts), starts, starts + window), doc_bounds
    )
    doc_indices = np.searchsorted(doc_bounds, run_starts, "right") - 1
    run_offsets = np.searchsorted(run_starts, doc_bounds)

    byte_starts = word_starts[run_starts]
    byte_stops = np.minimum(
        np.append(word_starts, len(data))[run_stops], offsets[doc_indices + 1]
    )
    remaining_bytes = data[~arrays.ranges_to_mask(len(data), byte_starts, byte_stops)]
    texts = arrays.to_binary_array(
        remaining_bytes,
        offsets - arrays.lengths_to_offsets(byte_stops - byte_starts)[run_offsets],
    )
    ranges = pa.StructArray.from_arrays(
        [run_starts - doc_bounds[doc_indices], run_stops - doc_bounds[doc_indices]],
        ["start", "stop"],
    )
    return pa.table(
        {
            "row_hash": block["row_hash"],
            "doc_id": block["doc_id"],
            "text": texts.cast(pa.binary()),
            "n_words": np.diff(doc_bounds),
            "n_removed": np.diff(
                arrays.lengths_to_offsets(run_stops - run_starts)[run_offsets]
            ),
            "removed": pa.ListArray.from_arrays(run_offsets.astype(np.int32), ranges),
        }
    )
