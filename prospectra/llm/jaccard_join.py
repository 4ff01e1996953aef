"""Exact Jaccard similarity join over word shingles, with adaptive prefix filtering.

Each shingle set is sorted by corpus frequency, rarest first. If two sets meet the threshold, and each minimal prefix is
extended by ``m - 1`` shingles, the two prefixes share at least ``m`` shingles (Wang, Li and Feng, "Can We Beat the
Prefix Filtering?", 2012). ``m`` is chosen per text from a cost estimate based on its posting lists, and a pair is
verified only if its prefix overlap reaches the smaller of the two values.

Filtering starts in the posting list join. Each posting carries a bitmap *signature* of its extended prefix, in which
every shingle flips one bit. The Hamming distance between two signatures is at most the symmetric difference of their
prefixes. This bounds the prefix overlap, so most non-matching pairs are pruned within their tile and never shuffled.

When only groups are needed, pairs that are already known to be connected are skipped:

1. Identical texts are collapsed into one *node*. Nodes with too many unique shingles to meet the threshold are excluded.
2. Each node is verified against one *hub*, the most typical text on its posting lists. This connects a large cluster of
   near-duplicates with one comparison per node.
3. The remaining candidates, which pair nodes of different hubs, are then filtered and verified.
"""

import hashlib
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import with_pushdown_barrier
from prospectra.llm import arrays
from prospectra.llm.blocks import (
    BLOCK_BYTES,
    lookup_corpus_counts,
    count_duplicate_hashes,
    partition_into_blocks,
)
from prospectra.llm.columns import text_hash, text_or_empty
from prospectra.llm.groups import select_documents_by_key, tiled_join
from prospectra.llm.scratch import stored
from prospectra.operators.graphs import connected_components
from prospectra.operators.joins import skew_join, add_group_totals

_NODE_SCHEMA = (
    "digest binary, node long, size long, matches long, typicality double, prefix array<long>, shared array<long>, "
    "signature array<long>"
)

# Per-row overhead in a block, in bytes, excluding the text.
_ROW_BYTES = 64

# Signature length in 64-bit words.
_SIGNATURE_WORDS = 16

# Hub selection is only a heuristic, so it caps the required matches, and thus the prefix extension, at this value.
_HUB_MATCHES = 8


class NearDuplicates(NamedTuple):
    """Each document's node and group, and verified links between nodes."""

    documents: DataFrame
    links: DataFrame


def find_jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = 2048,
) -> NearDuplicates:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    A document's shingle set holds the 64-bit hashes of its distinct ASCII-lowercased ``width``-word n-grams. A shorter
    text is a single shingle. A null or wordless text has no shingles and is never linked, even to its duplicates. The
    threshold is converted to a fraction and compared in integer arithmetic, so a pair exactly at the threshold links.

    ``documents`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``kept`` (true for that document), ``node`` and ``text_hash``. Null ids sort last, ties are broken by ``text_hash``,
    and identical rows get the same result. ``links`` has enough verified node pairs ``a`` and ``b``, with their
    ``similarity``, to connect each group. Other columns are ignored, and empty input returns no rows. ``block_bytes``
    and ``tile_rows`` affect only speed and memory; a text larger than ``block_bytes`` is read whole by one task.
    """
    ratio = _validate_and_get_ratio(width, threshold)
    members, nodes = _build_members_and_nodes(docs, width, ratio, block_bytes)
    linkable_nodes = nodes.filter("matches > 0")
    hub_links = stored(
        _verify_pairs(
            _find_hub_candidates(linkable_nodes, ratio), linkable_nodes, ratio
        )
    )
    links = hub_links.union(
        _find_cross_hub_links(linkable_nodes, hub_links, ratio, tile_rows)
    )
    return NearDuplicates(
        _assign_groups(members, nodes, connected_components(links)), links
    )


def find_jaccard_links(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = 2048,
) -> NearDuplicates:
    """Like :func:`find_jaccard_groups`, but return all links between distinct texts and each row's degree, ``n_links``.

    Exact duplicates still share one node, but cost and output are quadratic in the size of a near-duplicate cluster.
    """
    ratio = _validate_and_get_ratio(width, threshold)
    members, nodes = _build_members_and_nodes(docs, width, ratio, block_bytes)
    empty_hub_links = nodes.selectExpr("node AS a", "node AS b").limit(0)
    links = _find_cross_hub_links(
        nodes.filter("matches > 0"), empty_hub_links, ratio, tile_rows
    )
    documents = _assign_groups(members, nodes, connected_components(links))

    doc_counts = documents.filter("n_shingles > 0").groupBy("node").count()
    neighbors = skew_join(
        links.selectExpr("stack(2, a, b, b, a) AS (own, node)"),
        doc_counts,
        ["node"],
        "inner",
    )
    link_counts = doc_counts.selectExpr("node", "count - 1 AS count").union(
        neighbors.select("own", "count")
    )
    degrees = link_counts.groupBy("node").agg(F.sum("count").alias("n_links"))
    return NearDuplicates(
        skew_join(documents, degrees, ["node"]).fillna(0, ["n_links"]), links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group from :func:`find_jaccard_groups`."""
    return select_documents_by_key(
        docs,
        stored(find_jaccard_groups(docs, width, threshold).documents.filter("kept")),
    )


def required_matches(frequencies: np.ndarray, size: int, min_overlap: int) -> int:
    """Choose how many prefix shingles a candidate must share. Each match after the first extends the prefix by one.

    ``frequencies`` are the ascending corpus frequencies of the text's shared shingles, of which a similar text has at
    least ``min_overlap``. A passing candidate matches the minimal prefix and appears on ``m`` of the posting lists, so
    their total length divided by ``m`` estimates the number of passing pairs. Each pair costs a shuffle and a
    comparison of both the prefixes and the full sets.
    """
    matches = np.arange(1, min_overlap + 1)
    prefix_lengths = len(frequencies) - min_overlap + matches
    n_postings = np.cumsum(frequencies - 1.0)[prefix_lengths - 1]
    cost = np.minimum(n_postings[0], n_postings / matches) * (prefix_lengths + size)
    return int(matches[cost.argmin()])


def _validate_and_get_ratio(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_members_and_nodes(
    docs: DataFrame, width: int, ratio: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``digest``, and one node per distinct text from :func:`_build_nodes`."""
    text = text_or_empty().cast("binary").alias("text")
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    members = stored(
        docs.select(
            "doc_id", text_hash(), digest, F.octet_length(text).alias("n_bytes")
        )
    )

    total_bytes = members.agg(F.sum(F.col("n_bytes") + _ROW_BYTES)).first()[0] or 0
    blocks = partition_into_blocks(docs.select(text), total_bytes, block_bytes)
    n_buckets = blocks.count
    frequencies = count_duplicate_hashes(
        blocks, lambda block: _build_shingle_sets(block["text"], width)[0]
    )
    nodes = blocks.apply(
        frequencies,
        lambda block, counts: _build_nodes(block, counts, width, ratio, n_buckets),
        _NODE_SCHEMA,
    )
    return members, stored(nodes)


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as one flat array, with the offsets of each set."""
    data, byte_offsets = arrays.flatten_to_bytes(texts)
    words = arrays.hash_words(arrays.lowercase_ascii_bytes(data), byte_offsets)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = arrays.lengths_to_offsets(n_shingles)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.bounds[:-1] - offsets[:-1], n_shingles
    )
    lengths = np.minimum(n_words, width)

    hashes = np.empty(len(starts), np.int64)
    for length in np.unique(lengths):
        mask = np.repeat(lengths == length, n_shingles)
        hashes[mask] = arrays.hash_ngrams(words.hashes[0], starts[mask], length)
    for shingle_set in np.split(hashes, offsets[1:-1]):
        shingle_set.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], arrays.lengths_to_offsets(is_first[:-1])[offsets]


def _build_nodes(
    block: pa.Table, counts: pa.Table, width: int, ratio: Fraction, n_buckets: int
) -> pa.Table:
    """Build a node for each text in a block. Linkable nodes get ``shared`` shingles, rarest first, and a ``prefix``.

    Shingles unique to one text would sort first and can never match, so both lists omit them.
    """
    texts = block["text"].sort()
    hashes, offsets = _build_shingle_sets(texts, width)
    frequencies = lookup_corpus_counts(hashes, counts, n_buckets)
    sizes = np.diff(offsets)
    min_overlaps = -(-sizes * ratio.numerator // ratio.denominator)
    n_shared = np.diff(arrays.lengths_to_offsets(frequencies > 1)[offsets])

    matches = np.zeros(len(texts), np.int64)
    typicality = np.zeros(len(texts))
    prefixes = [None] * len(texts)
    shared = [None] * len(texts)
    for row in np.flatnonzero((sizes > 0) & (n_shared >= min_overlaps)):
        start, stop = offsets[row : row + 2]
        order = (
            start + np.argsort(frequencies[start:stop], kind="stable")[-n_shared[row] :]
        )
        matches[row] = required_matches(
            frequencies[order], sizes[row], min_overlaps[row]
        )
        typicality[row] = np.log(frequencies[order]).sum() / sizes[row]
        shared[row] = hashes[order]
        prefixes[row] = shared[row][: n_shared[row] - min_overlaps[row] + matches[row]]
    return pa.table(
        {
            "digest": [hashlib.sha256(text).digest() for text in texts.to_pylist()],
            "node": (block["block"][0].as_py() << 32) + np.arange(len(texts)),
            "size": sizes,
            "matches": matches,
            "typicality": typicality,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "signature": pa.array(
                [
                    prefix if prefix is None else _prefix_signature(prefix)
                    for prefix in prefixes
                ],
                pa.list_(pa.int64()),
            ),
        }
    )


def _prefix_signature(prefix: np.ndarray) -> np.ndarray:
    n_bits = 64 * _SIGNATURE_WORDS
    return np.packbits(np.bincount(prefix % n_bits, minlength=n_bits) & 1).view(
        np.int64
    )


def _meets_threshold(
    overlap: Column, size_a: str, size_b: str, ratio: Fraction
) -> Column:
    """Check whether sets of these sizes meet the Jaccard threshold when they share ``overlap`` shingles."""
    return (
        overlap * ratio.denominator
        >= (F.col(size_a) + F.col(size_b) - overlap) * ratio.numerator
    )


def _find_hub_candidates(nodes: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each node ``a`` with the most typical node ``b`` that ranks first on enough of its posting lists."""
    matches = F.least("matches", F.lit(_HUB_MATCHES))
    node_struct = F.struct(
        "typicality", "node", "size", matches.alias("matches")
    ).alias("own")
    prefix = F.slice("prefix", 1, F.size("prefix") - F.col("matches") + matches)
    postings = nodes.select(node_struct, F.explode(prefix).alias("shingle"))
    shingle_hubs = postings.groupBy("shingle").agg(F.max("own").alias("hub"))
    size_filter = _meets_threshold(
        F.least("own.size", "hub.size"), "own.size", "hub.size", ratio
    )
    pairs = (
        skew_join(postings, shingle_hubs, ["shingle"], "inner")
        .filter("own.node <> hub.node")
        .filter(size_filter)
    )
    candidates = (
        pairs.groupBy("own", "hub")
        .count()
        .filter("count >= least(own.matches, hub.matches)")
    )
    return candidates.groupBy(F.col("own.node").alias("a")).agg(
        F.max("hub")["node"].alias("b")
    )


def _find_cross_hub_links(
    nodes: DataFrame, hub_links: DataFrame, ratio: Fraction, tile_rows: int
) -> DataFrame:
    candidates = _with_enough_matches(
        _find_cross_hub_candidates(nodes, hub_links, ratio, tile_rows), nodes
    )
    return stored(_verify_pairs(stored(candidates), nodes, ratio))


def _find_cross_hub_candidates(
    nodes: DataFrame, hub_links: DataFrame, ratio: Fraction, tile_rows: int
) -> DataFrame:
    """Return the node pairs with different hubs that pass the prefix, positional and signature filters."""
    min_overlap = F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    min_prefix_length = F.size("prefix") - F.col("matches") + 1
    postings = (
        nodes.join(hub_links.selectExpr("a AS node", "b AS hub"), "node", "left")
        .select(
            "*",
            (min_overlap + min_prefix_length - 1).alias("n_shared"),
            F.posexplode(F.slice("prefix", 1, min_prefix_length)),
        )
        .selectExpr(
            "col AS shingle",
            "node",
            "coalesce(hub, node) AS hub",
            "size",
            "n_shared - pos AS remaining",
        )
    )
    # The smaller set of a pair must have enough shingles remaining to link with a set of its own size.
    postings = postings.withColumn(
        "is_early", _meets_threshold(F.col("remaining"), "size", "size", ratio)
    )
    hub_stats = postings.groupBy("shingle", "hub").agg(
        F.expr("count(*) AS n"), F.expr("min(IF(is_early, size, NULL)) s")
    )
    shingle_stats = hub_stats.groupBy("shingle").agg(
        F.expr("count(*) AS n_hubs"),
        F.expr("max(struct(n, hub)).hub AS crowd"),
        F.expr("min(s) AS smallest"),
    )
    cross_hub_postings = skew_join(
        postings, shingle_stats.filter("n_hubs > 1"), ["shingle"], "inner"
    )
    cross_hub_postings = cross_hub_postings.filter(
        _meets_threshold(F.col("remaining"), "size", "smallest", ratio)
    )
    signatures = nodes.select(
        "node", "matches", "signature", F.size("prefix").alias("length")
    )
    cross_hub_postings = stored(cross_hub_postings.join(signatures, "node"))

    # Nodes of a posting list's largest hub (``crowd``) join only with other hubs' nodes, never with each other.
    probe_key = F.expr(
        "explode(IF(hub = crowd, array(false), array(false, true))) AS in_crowd"
    )
    fields = F.struct(
        "node", "hub", "size", "remaining", "matches", "signature", "length"
    )
    smaller = cross_hub_postings.filter("is_early").select(
        "shingle", probe_key, fields.alias("x")
    )
    larger = cross_hub_postings.select(
        "shingle", F.expr("hub = crowd AS in_crowd"), fields.alias("y")
    )
    hamming_distance = " + ".join(
        f"bit_count(x.signature[{i}] ^ y.signature[{i}])"
        for i in range(_SIGNATURE_WORDS)
    )
    return (
        tiled_join(smaller, larger, ["shingle", "in_crowd"], tile_rows)
        .filter(
            "x.hub <> y.hub AND (x.size < y.size OR x.size = y.size AND x.node < y.node)"
        )
        .filter(
            _meets_threshold(
                F.least("x.remaining", "y.remaining"), "x.size", "y.size", ratio
            )
        )
        .filter(
            f"x.length + y.length - ({hamming_distance}) >= 2 * least(x.matches, y.matches)"
        )
        .selectExpr("x.node AS a", "y.node AS b")
        .distinct()
    )


def _join_node_fields(pairs: DataFrame, nodes: DataFrame, *fields: str) -> DataFrame:
    """Add each field of the nodes ``a`` and ``b`` as ``<field>_a`` and ``<field>_b``."""
    for side in "ab":
        node_fields = nodes.select(
            F.col("node").alias(side),
            *(F.col(field).alias(f"{field}_{side}") for field in fields),
        )
        pairs = skew_join(pairs, node_fields, [side], "inner")
    return pairs


def _with_enough_matches(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    prefixes = _join_node_fields(pairs, nodes, "prefix", "matches")
    return prefixes.filter(
        "size(array_intersect(prefix_a, prefix_b)) >= least(matches_a, matches_b)"
    ).select("a", "b")


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, ratio: Fraction) -> DataFrame:
    with_shingles = _join_node_fields(pairs, nodes, "shared", "size")
    with_overlap = with_shingles.withColumn(
        "overlap",
        with_pushdown_barrier(
            F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        ),
    )
    verified = with_overlap.filter(
        _meets_threshold(F.col("overlap"), "size_a", "size_b", ratio)
    )
    return verified.selectExpr(
        "a", "b", "overlap / (size_a + size_b - overlap) AS similarity"
    )


def _assign_groups(
    members: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Label each input row with the first document in its node's connected component."""
    node_roots = nodes.join(components, "node", "left").selectExpr(
        "digest", "node", "size", "coalesce(root, node) AS root"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    labeled = stored(
        skew_join(members, node_roots, ["digest"], "inner").select(
            sort_key.alias("own"), "node", "size", "root"
        )
    )
    labeled = add_group_totals(labeled, ["root"], F.min("own").alias("first"))
    return labeled.withColumn("first", F.expr("IF(size = 0, own, first)")).selectExpr(
        "own.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "own = first AS kept",
        "node",
        "own.text_hash",
    )
