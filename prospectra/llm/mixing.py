"""Build a training mix from weighted sources using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into *blocks* with equal
word counts. The mix is a sequence of *seats*, one per block that fits in the budget. Each seat goes to the source with
the highest quotient, ``target / (2 * seats_won + 1)``, among those with blocks remaining. Seats are never reassigned,
so every prefix of the sequence is itself a proportional mix, and splitting the sequence into shards gives each shard
an integer quota per source. The seed only determines which block fills each seat, after quotas are fixed. All blocks
of one epoch are used before any block of the next.

Quotient ranks and word offsets are computed with range partitioning, so no task holds a whole source or all seats.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectra.functions.expressions import let, slice_by_index
from prospectra.llm.columns import SPACE, WORD, text_hash, text_or_empty
from prospectra.llm.groups import pack_documents
from prospectra.llm.scratch import stored
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import add_row_numbers
from prospectra.session import repartition_fixed

# Generate each source's bids in chunks of this size so the work can be spread across tasks.
_BIDS_PER_CHUNK = 1 << 16


class MixPlan(NamedTuple):
    """The result of :func:`plan_mix`."""

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    ranked_df = add_row_numbers(
        docs.select("source", _source_sort_key()).distinct(), [], ["source_key"]
    )
    weight = F.get(
        F.lit([float(w) for w in pattern]),
        ((F.col("position") - 1) % len(pattern)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 256,
    shard_blocks: int = 65536,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources by ``weight`` and select the spans to use.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    A source contributes one block per seat, which puts it within about one block of its target. Only the block that
    reaches a source's limit may be partial.

    - ``documents`` has one row per input row, with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
      ``source``, and the ``first_shard`` containing any of its words.
    - ``quotas`` has ``n_blocks`` and ``n_words`` for each ``shard`` and ``source``.
    - ``spans`` maps ``n_words`` words of a ``document``, starting at ``first_word``, to a ``shard`` and ``slot``.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and a source with several
    weights uses the largest. Null text counts as zero words. All rows are counted, including duplicates and rows with
    no id. Quotient ties are broken by source in code point order. Other columns are ignored, and the result is
    deterministic for a given seed. A long document spans multiple blocks, and empty input produces an empty mix.
    """
    if min(budget, max_epochs) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "The budget and the epochs cannot be negative, nor can a block or a shard be empty."
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    document_key = F.struct("doc_id", text_hash(), "source").alias("document")
    doc_sizes_df = stored(
        docs.select(document_key, _source_sort_key(), word_count).withColumn(
            "draw", F.xxhash64(F.lit(seed), "document")
        )
    )
    sources_df = _with_targets(doc_sizes_df, weights, budget, max_epochs)

    n_words, n_eligible_words = sources_df.selectExpr(
        "sum(source_size)", "sum(IF(weight > 0, source_size, 0))"
    ).first()
    n_seats = math.floor(
        min(budget * (n_words or 0), max_epochs * (n_eligible_words or 0)) / block_words
        + 0.5
    )
    seats_df = _apportion(
        _generate_bids(sources_df, max_epochs, block_words), n_seats, shard_blocks
    )
    quotas_df = seats_df.groupBy("shard", "source").agg(
        F.count("*").alias("n_blocks"), F.sum("length").alias("n_words")
    )
    doc_offsets_df = add_row_numbers(
        doc_sizes_df, ["source_key"], ["draw", "document"], end=F.col("size")
    )
    blocks_df = _select_blocks(seats_df, block_words, seed)
    spans_df = _spans(doc_offsets_df, blocks_df, block_words)

    usage_aggs = F.sum("n_words").alias("taken"), F.min(
        F.when(F.col("n_words") > 0, F.col("shard"))
    ).alias("first_shard")
    usage_df = spans_df.groupBy("source_key", "position", "document", "size").agg(
        *usage_aggs
    )
    documents_df = skew_join(usage_df, sources_df, ["source_key"], "inner")
    return MixPlan(
        documents_df.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_shard",
        ),
        quotas_df,
        spans_df.filter("n_words > 0").drop("source_key"),
    )


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the selected text with the schema of ``docs``, one row per epoch and contiguous span of a document.

    Fully selected documents are returned unchanged. Otherwise ``text`` and, if present, ``n_chars`` describe the span.
    Rows keep their ``doc_id``, so ids may repeat. Each text is split into words once for all of its spans, so the cost
    stays linear in its length even for very long documents.
    """
    doc_epoch_keys = ["document", "position", "epoch"]
    preceding_words = F.sum("n_words").over(
        Window.partitionBy(*doc_epoch_keys).orderBy("first_word")
    ) - F.col("n_words")
    merged_span = F.expr(
        "struct(int(min(first_word)) AS first_word, int(sum(n_words)) AS n_words) AS stretch"
    )
    merged_spans_df = (
        plan.spans.withColumn("skipped", F.col("first_word") - preceding_words)
        .groupBy(*doc_epoch_keys, "size", "skipped")
        .agg(merged_span)
        .groupBy(*doc_epoch_keys, "size")
        .agg(F.collect_list("stretch").alias("stretches"))
        .selectExpr(
            "document AS key", "stretches", "stretches[0].n_words = size AS is_whole"
        )
    )

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return row

    def extract_span_texts(words: Column) -> Column:
        return F.transform(
            "stretches",
            lambda span: F.array_join(
                slice_by_index(words, span["first_word"], span["n_words"]), ""
            ),
        )

    span_rows = F.transform(
        let(
            F.regexp_extract_all("row.text", F.lit(f"{WORD}{SPACE}*"), 0),
            extract_span_texts,
        ),
        with_text,
    )
    joined_df = skew_join(
        stored(merged_spans_df), pack_documents(docs, "source"), ["key"], "inner"
    )
    return joined_df.select(
        F.inline(F.when(F.col("is_whole"), F.array("row")).otherwise(span_rows))
    )


def _source_sort_key() -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    ).alias("source_key")


def _with_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: raise the words per unit weight until uncapped sources use the budget."""
    grouped_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _source_sort_key()
    )
    source_sizes_df = doc_sizes_df.groupBy("source_key", "document.source").agg(
        F.sum("size").alias("source_size")
    )
    joined_df = source_sizes_df.join(
        grouped_weights.agg(F.max("weight").cast("double").alias("weight")),
        "source_key",
        "left",
    )
    sources_df = stored(joined_df.fillna(0.0, ["weight"]))

    max_words = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * rate
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_rate = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources_df.withColumn(
                "target", F.least(max_words, F.col("weight") * rate)
            )
        rate = next_rate


def _divisor(n_seats: Column) -> Column:
    return 2 * n_seats + 1


def _generate_bids(
    sources_df: DataFrame, max_epochs: float, block_words: int
) -> DataFrame:
    """Generate each source's bid (quotient) for ``seat`` 0, 1, ..., up to its word ``limit``.

    A source can exceed its target by at most half a seat per other source, so bids beyond that cannot win.
    """
    n_blocks_sql = f"(limit + {block_words - 1}) DIV {block_words}"
    n_bids_sql = f"least({n_blocks_sql}, ceil(target / {block_words}) + {sources_df.count() // 2 + 1}) AS n_bids"
    eligible_df = sources_df.withColumn(
        "limit", F.floor(F.col("source_size") * max_epochs)
    ).filter("target > 0 AND limit > 0")
    bid_counts_df = eligible_df.selectExpr("*", n_bids_sql)
    chunks_df = bid_counts_df.selectExpr(
        "*", f"explode(sequence(0L, n_bids - 1, {_BIDS_PER_CHUNK})) AS piece"
    )
    seats_df = repartition_fixed(chunks_df, "source_key", "piece").selectExpr(
        "*",
        f"explode(sequence(piece, least(piece + {_BIDS_PER_CHUNK}, n_bids) - 1)) AS seat",
    )
    negated_quotient = (-F.col("target") / _divisor(F.col("seat"))).alias(
        "negated_quotient"
    )
    block_length = F.expr(
        f"least({block_words}, limit - seat * {block_words}) AS length"
    )
    # Materialize the bids, or Spark estimates their size from the sources table and broadcasts them however large.
    return stored(
        seats_df.select(
            negated_quotient,
            "source_key",
            "seat",
            "source",
            "source_size",
            "limit",
            block_length,
        )
    )


def _apportion(bids_df: DataFrame, n_seats: int, shard_blocks: int) -> DataFrame:
    """Keep the top ``n_seats`` bids and assign each a ``shard`` and ``slot`` by quotient rank."""
    top_bids_df = add_row_numbers(
        bids_df, [], ["negated_quotient", "source_key", "seat"]
    ).filter(F.col("position") <= n_seats)
    return top_bids_df.selectExpr(
        "*",
        f"(position - 1) DIV {shard_blocks} shard",
        f"(position - 1) % {shard_blocks} slot",
    )


def _select_blocks(seats_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a block to each seat, as a range of source word offsets from ``low`` to ``high`` per ``epoch``.

    An epoch's blocks are used in cyclic order from a seeded offset, which keeps documents intact. A block that is
    partial or crosses into the next epoch comes last.
    """
    epoch_sql = f"(seat * {block_words} DIV source_size)"
    first_block = F.expr(
        f"({epoch_sql} * source_size + {block_words - 1}) DIV {block_words}"
    )
    stop_block = F.expr(
        f"least(({epoch_sql} + 1) * source_size, limit) DIV {block_words}"
    )
    random_offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "source_key", first_block), 2
    )
    rotated_block = first_block + (F.col("seat") + random_offset) % (
        stop_block - first_block
    )
    start = (
        F.when(F.col("seat") < stop_block, rotated_block).otherwise(F.col("seat"))
        * block_words
    )
    explode_epochs_sql = "explode(sequence(start DIV source_size, (start + length - 1) DIV source_size)) AS epoch"
    low_sql = "greatest(start - epoch * source_size, 0) AS low"
    high_sql = "least(start + length - epoch * source_size, source_size) AS high"
    epoch_blocks_df = seats_df.withColumn("start", start).selectExpr(
        "*", explode_epochs_sql
    )
    return epoch_blocks_df.selectExpr(
        "source_key", "epoch", low_sql, high_sql, "shard", "slot"
    )


def _spans(
    doc_offsets_df: DataFrame, blocks_df: DataFrame, block_words: int
) -> DataFrame:
    """Intersect documents with the selected blocks via a binned range join. Unmatched documents get a zero-word row."""
    bin_words = 4 * block_words
    doc_bins_sql = f"IF(size > 0, sequence((end - size) DIV {bin_words}, (end - 1) DIV {bin_words}), array(-position))"
    doc_bins_df = doc_offsets_df.selectExpr("*", f"explode({doc_bins_sql}) AS cell")
    block_bins_df = blocks_df.selectExpr(
        "*",
        f"explode(sequence(low DIV {bin_words}, (high - 1) DIV {bin_words})) AS own_cell",
    )
    start = F.expr(f"greatest(cell * {bin_words}, end - size, low)")
    stop = F.expr(f"least((cell + 1) * {bin_words}, end, high)")
    overlaps = F.expr("source_key = own_key AND cell = own_cell") & (start < stop)
    joined_df = doc_bins_df.join(
        block_bins_df.withColumnRenamed("source_key", "own_key").hint("merge"),
        overlaps,
        "left",
    )
    span_cols = (start - F.expr("end - size")).alias("first_word"), F.nvl2(
        "shard", stop - start, F.lit(0)
    ).alias("n_words")
    return joined_df.select(
        "source_key",
        "position",
        "document",
        "size",
        "epoch",
        "shard",
        "slot",
        *span_cols,
    )
