"""Corpus-wide counts of word sequences without a shuffled row for each of them.

The texts are shuffled once, into *blocks* of a few megabytes. Hashes are divided among as many *buckets*. Blocks and
buckets exchange *packets*: rows with an ``address``, a ``sender`` and arrays of equal length. A block reports each
hash once, so the commonest phrase of a corpus costs its bucket one entry per block. All passes over the blocks that
belong to one action read the same shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 4 << 20

_COUNT_PACKET_SCHEMA = "address int, sender int, token array<int>, count array<long>"


@dataclass(frozen=True)
class BlockedRows:
    """Distinct rows with their ``block`` and ``row_hash``, and the number of blocks. A block is a range of hashes."""

    rows: DataFrame
    count: int

    def apply(self, mail: DataFrame, function: Callable, schema: str) -> DataFrame:
        """Call ``function(rows, packets)`` for each block, with the packets of ``mail`` that are addressed to it."""
        return (
            self.rows.groupBy("block")
            .cogroup(mail.groupBy("address"))
            .applyInArrow(function, schema)
        )


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that is never negative."""
    return F.shiftrightunsigned(F.xxhash64(*rows.columns), 1)


def partition_into_blocks(
    rows: DataFrame, total_bytes: int, block_bytes: int
) -> BlockedRows:
    """Spread the distinct rows evenly. Equal rows are merged before the shuffle, so copies cannot swell a block."""
    count = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // block_bytes),
    )
    hashed = rows.withColumn("row_hash", row_hash(rows))
    block = (
        F.shiftright(F.shiftright("row_hash", 31) * count, 32)
        .cast("int")
        .alias("block")
    )
    members = hashed.groupBy(block).agg(
        F.collect_set(F.struct(*hashed.columns)).alias("members")
    )
    return BlockedRows(members.select("block", F.inline_outer("members")), count)


def build_packets(
    sender: int, addresses: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """One packet for each address, holding the entries of ``columns`` that are meant for it."""
    order = np.argsort(addresses, kind="stable")
    receivers, sizes = np.unique(addresses, return_counts=True)
    offsets = lengths_to_offsets(sizes).astype(np.int32)
    envelope = {
        "address": receivers.astype(np.int32),
        "sender": np.full(len(receivers), sender, np.int32),
    }
    return pa.table(
        envelope
        | {
            name: pa.ListArray.from_arrays(offsets, it[order])
            for name, it in columns.items()
        }
    )


def unpack_packets(mail: pa.Table) -> dict[str, np.ndarray]:
    """The entries of some packets by column, with the ``sender`` of each."""
    names = mail.column_names[2:]
    senders = np.repeat(
        mail["sender"].to_numpy(), pc.list_value_length(mail[names[0]]).to_numpy()
    )
    return {"sender": senders} | {
        name: pc.list_flatten(mail[name]).to_numpy() for name in names
    }


def count_duplicate_hashes(
    blocks: BlockedRows, hashes_of: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count the hashes of all blocks, and tell each block which of its own occur more than once, and how often.

    Only 32 bits of a hash travel; its bucket implies more. Hashes that agree in both are counted together, so a
    count is never too low, is the same for every block, and is too high for about one hash in five thousand.
    """
    n_buckets = blocks.count

    def report(block: pa.Table) -> pa.Table:
        tokens, counts = np.unique(
            _compact_hashes(hashes_of(block), n_buckets), return_counts=True
        )
        return build_packets(
            block["block"][0].as_py(),
            tokens >> 32,
            token=tokens.astype(np.int32),
            count=counts,
        )

    reports = blocks.rows.groupBy("block").applyInArrow(report, _COUNT_PACKET_SCHEMA)
    return reports.groupBy("address").applyInArrow(
        _aggregate_bucket_counts, _COUNT_PACKET_SCHEMA
    )


def lookup_corpus_counts(
    hashes: np.ndarray, answers: pa.Table, n_buckets: int
) -> np.ndarray:
    """How often each of a block's hashes occurs in the corpus, from the block's packets of :func:`count_repeats`."""
    entries = unpack_packets(answers)
    repeated = (entries["sender"].astype(np.int64) << 32) | entries["token"].view(
        np.uint32
    )
    place = pc.index_in(
        _compact_hashes(hashes, n_buckets), pa.array(repeated)
    ).fill_null(len(repeated))
    return np.append(entries["count"], 1)[place.to_numpy()]


def _compact_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) % n_buckets << 32) | (hashes & 0xFFFFFFFF)


def _aggregate_bucket_counts(reports: pa.Table) -> pa.Table:
    entries = unpack_packets(reports)
    which = pa.array(entries["token"]).dictionary_encode().indices.to_numpy()
    totals = np.bincount(which, entries["count"]).astype(np.int64)[which]
    repeated = totals > 1
    bucket = reports["address"][0].as_py()
    return build_packets(
        bucket,
        entries["sender"][repeated],
        token=entries["token"][repeated],
        count=totals[repeated],
    )
