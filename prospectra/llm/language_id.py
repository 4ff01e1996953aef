"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with counts. A byte is encoded in the longest context where it was observed,
after an *escape* from each longer one. Escapes follow method C (Moffat, 1990): a context with ``n`` observations of
``d`` distinct bytes escapes with probability ``d / (n + d)``, and bytes that it would have predicted are excluded from
the shorter contexts. The statistics are frozen after training, so a text's code length is a sum over its bytes, and the
language with the shortest code length is predicted. ASCII letters are lowercased first.

Some language always ranks first, even for out-of-distribution text, so the best code length is also compared with that
language's baseline on held-out texts. A text that does not compress at all matches none of the languages.

An *n-gram* is a byte and its preceding bytes, packed into an integer as one nine-bit digit per byte. No digit is zero,
so the shorter n-grams at the start of a text are just smaller integers, and an n-gram's context is the n-gram without
its last digit.
"""

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectra.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lowercase_ascii_bytes,
)
from prospectra.llm.columns import lookup_literal, text_hash, unique_column_name
from prospectra.llm.scratch import stored
from prospectra.operators.ranking import first_per_key, top_n_per_key
from prospectra.session import repartition_fixed

UNDETERMINED = "und"

_DIGIT_BITS = 9
_HIGHEST_ORDER = 6

# Every tenth sampled text is held out. A language's baseline is this quantile of their bits per byte.
_HOLDOUT_INTERVAL = 10
_BASELINE_QUANTILE = 0.95
_UNCOMPRESSED_BITS_PER_BYTE = 8.0

# Code lengths are integer multiples of this many bits, so that sums do not depend on how texts are batched.
_CODE_LENGTH_RESOLUTION = 2.0**-24

# Texts are processed in chunks of this many bytes, regardless of the length of any single text.
_BATCH_BYTES = 1 << 20


class ContextTree(NamedTuple):
    """PPM model of one language: sorted n-grams with last-byte code lengths, and sorted contexts with escape costs."""

    grams: np.ndarray
    gram_costs: np.ndarray
    contexts: np.ndarray
    escape_costs: np.ndarray


class LanguageModel(NamedTuple):
    """The maximum context length in bytes, and each language's tree and baseline bits per byte, sorted by language."""

    order: int
    trees: dict[str, ContextTree]
    usual_rates: list[float]


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    max_texts: int = 900,
    max_bytes: int = 16 << 20,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a PPM model for each ``lang`` on a bounded sample of untruncated texts.

    ``max_bytes`` is split evenly into per-language budgets. Of a language's distinct texts that fit its budget, the
    ``max_texts`` with the lowest hashes are sampled, then added shortest first until the budget is used up. The sample
    therefore never exceeds ``max_bytes``, which also bounds the model at ``order + 1`` n-grams per byte. A language
    with no text that fits is skipped with a warning. One with fewer than ten texts is calibrated on its training texts.

    Rows with a null language or a null or empty text are ignored, and texts are deduplicated. More than
    ``max_languages`` labels raise a ``ValueError``.
    """
    if not 0 <= order <= _HIGHEST_ORDER:
        raise ValueError(f"The order must be from 0 to {_HIGHEST_ORDER}.")
    sample_df = _sample_training_texts(labelled_df, max_texts, max_bytes, max_languages)
    train_df = repartition_fixed(sample_df.filter("NOT held_back"), "text_hash")
    longest_ngrams_df = train_df.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "lang string, gram long, n long"
    )
    suffixes = F.array_distinct(
        F.array(
            *(F.col("gram").bitwiseAND(_digit_mask(n)) for n in range(1, order + 2))
        )
    )
    counts_df = (
        longest_ngrams_df.withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )

    counts_table = counts_df.toArrow().sort_by("gram")
    counts_by_lang = {
        lang: counts_table.filter(pc.field("lang") == lang)
        for lang in sorted(counts_table["lang"].unique().to_pylist())
    }
    trees = {
        lang: _build_context_tree(counts["gram"].to_numpy(), counts["n"].to_numpy())
        for lang, counts in counts_by_lang.items()
    }
    calibration_table = sample_df.filter("calibrates").select("lang", "text").toArrow()
    baselines = [
        _baseline_bits_per_byte(
            calibration_table.filter(pc.field("lang") == lang)["text"], order, tree
        )
        for lang, tree in trees.items()
    ]
    return LanguageModel(order, trees, baselines)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the text's ``bits_per_byte`` in that language, and a ``score`` from 0 to 1.

    The score is the language's posterior probability among the trained languages, times a goodness-of-fit factor. That
    factor is 1 up to the language's baseline bits per byte and falls linearly to 0 at eight, so text in an unseen
    script, or in no language, scores 0.

    Only ``text`` is read. The prior over languages is uniform, and ties go to the first language by name. A text that
    is null or has no letter gets ``und`` with score 0, as does every text if the model has no languages. All rows are
    preserved, including duplicates, and existing columns with the output names are replaced. Long texts are scored in
    full, in chunks to bound memory use. Empty input gives empty output.
    """
    order = model.order
    labels = [*model.trees, UNDETERMINED]
    baselines = np.array([*model.usual_rates, 0])
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        [tuple(tree) for tree in model.trees.values()]
    )

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        bits = compute_code_lengths(
            _lowercase_texts(texts),
            order,
            [ContextTree(*tree) for tree in broadcast_trees.value],
        )
        is_scorable = (sizes > 0) & (len(bits) > 0)
        bits = bits if len(bits) else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        best_idx = bits.argmin(axis=0)
        bits_per_byte = min_bits / np.maximum(sizes, 1)
        fit_factor = np.clip(
            (_UNCOMPRESSED_BITS_PER_BYTE - bits_per_byte)
            / (_UNCOMPRESSED_BITS_PER_BYTE - baselines[best_idx]),
            0,
            1,
        )
        fields = {
            "lang_pred": pa.array(labels).take(
                np.where(is_scorable, best_idx, len(labels) - 1)
            ),
            "score": is_scorable * fit_factor / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic, or Catalyst would re-evaluate it for each filter on the prediction.
    predict_once = predict.asNondeterministic()
    prediction_col = unique_column_name(docs, "prediction")
    scored_df = docs.withColumn(
        prediction_col, predict_once(F.when(has_letter(), F.col("text").cast("binary")))
    )
    return scored_df.withColumns(
        {name: F.col(prediction_col)[name] for name in predict.returnType.names}
    ).drop(prediction_col)


def has_letter() -> Column:
    """Return whether ``text`` contains at least one Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def compute_code_lengths(
    texts: pa.Array, order: int, trees: list[ContextTree]
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per tree and one column per text."""
    totals = np.zeros((len(trees), len(texts)), np.int64)
    for ngrams, offsets in _iter_ngrams(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty_idx = np.flatnonzero(np.diff(offsets))
        for total, tree in zip(totals, trees):
            total[nonempty_idx] += np.add.reduceat(
                _ngram_code_lengths(tree, unique_ngrams, order)[indices],
                offsets[nonempty_idx],
            )
    return totals * _CODE_LENGTH_RESOLUTION


def _sample_training_texts(
    labelled_df: DataFrame, max_texts: int, max_bytes: int, max_languages: int
) -> DataFrame:
    """Select the sample using only hashes and sizes, so that unselected texts are never shuffled."""
    valid_df = labelled_df.filter("lang IS NOT NULL AND text <> ''")
    texts_df = valid_df.select(
        F.col("lang").cast("string"), text_hash(), F.col("text").cast("binary")
    )
    sizes_df = stored(
        texts_df.groupBy("lang", "text_hash").agg(
            F.max(F.octet_length("text")).alias("size")
        )
    )
    languages = {
        row.lang for row in sizes_df.select("lang").distinct().take(max_languages + 1)
    }
    if len(languages) > max_languages:
        raise ValueError(
            f"The labels name at least {len(languages)} languages, more than max_languages."
        )
    byte_budget = max_bytes // max(len(languages), 1)
    eligible_df = sizes_df.filter(F.col("size") <= byte_budget)
    n_texts = dict(eligible_df.groupBy("lang").count().collect())
    if skipped_languages := sorted(languages - n_texts.keys()):
        warnings.warn(
            f"No text of {', '.join(skipped_languages)} fits a share of {byte_budget} bytes. Raise max_bytes to learn it."
        )

    # Hashes are uniform, so prefilter to the range holding a language's lowest ones to limit the rows sent to one task.
    hash_cutoff = (2 * max_texts + 50) / F.try_element_at(
        lookup_literal(n_texts, "map<string, long>"), F.col("lang")
    )
    candidates_df = eligible_df.filter(
        F.col("text_hash") / 2.0**64 + 0.5 <= hash_cutoff
    )
    sampled_df = top_n_per_key(candidates_df, ["lang"], ["text_hash"], max_texts)
    lang_window = Window.partitionBy("lang")
    cumulative_df = sampled_df.withColumn(
        "through", F.sum("size").over(lang_window.orderBy("size", "text_hash"))
    )
    is_holdout = (
        F.row_number().over(lang_window.orderBy("text_hash")) % _HOLDOUT_INTERVAL == 0
    )
    split_flags = {
        "held_back": is_holdout,
        "calibrates": is_holdout | (F.count("*").over(lang_window) < _HOLDOUT_INTERVAL),
    }
    # Safe to broadcast: there are at most max_texts * max_languages rows.
    sample_keys_df = F.broadcast(
        cumulative_df.filter(F.col("through") <= byte_budget)
        .withColumns(split_flags)
        .select("lang", "text_hash", *split_flags)
    )
    return stored(
        first_per_key(
            texts_df.join(sample_keys_df, ["lang", "text_hash"]),
            ["lang", "text_hash"],
            ["text"],
        )
    )


def _baseline_bits_per_byte(
    texts: pa.ChunkedArray, order: int, tree: ContextTree
) -> float:
    bits_per_byte = (
        compute_code_lengths(_lowercase_texts(texts), order, [tree])[0]
        / pc.binary_length(texts).to_numpy()
    )
    return min(
        float(np.quantile(bits_per_byte, _BASELINE_QUANTILE)),
        _UNCOMPRESSED_BITS_PER_BYTE - 1,
    )


def _lowercase_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    return to_binary_array(lowercase_ascii_bytes(data), offsets)


def _digit_mask(n_digits: int) -> int:
    return (1 << _DIGIT_BITS * n_digits) - 1


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the longest n-gram ending at each byte and the offsets that delimit each text's n-grams."""
    data, offsets = flatten_to_bytes(texts)
    for start in range(0, len(data), _BATCH_BYTES):
        context_start = max(start - order, 0)
        stop = min(start + _BATCH_BYTES, len(data))
        digits = data[context_start:stop].astype(np.int64) + 1
        text_starts = np.clip(offsets, context_start, stop) - context_start
        ngrams = digits.copy()
        contexts = np.zeros(len(digits) + 1, np.int64)
        for _ in range(order):
            np.left_shift(ngrams, _DIGIT_BITS, out=contexts[1:])
            contexts[text_starts] = 0
            np.bitwise_or(contexts[:-1], digits, out=ngrams)
        yield ngrams[start - context_start :], np.clip(offsets, start, stop) - start


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for ngrams, _ in _iter_ngrams(
                _lowercase_texts(batch["text"].filter(pc.equal(batch["lang"], lang))),
                order,
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )


def _build_context_tree(ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Convert the counts of a language's sorted n-grams into code lengths.

    Any byte observed in a context is also observed in its shorter contexts. Exclusion therefore rescales the next
    shorter context by a factor that depends only on the context being escaped, so it is included in the escape cost.
    """
    contexts, first_idx, context_idx, n_distinct = np.unique(
        ngrams >> _DIGIT_BITS, True, True, True
    )
    context_totals = np.bincount(context_idx, counts) + n_distinct
    masks = np.array([_digit_mask(n) for n in range(_HIGHEST_ORDER + 1)])
    suffix_idx = np.searchsorted(
        ngrams, ngrams & masks[np.searchsorted(masks, ngrams) - 1]
    )
    exclusion_factors = (
        1
        - np.bincount(context_idx, counts[suffix_idx])
        / context_totals[context_idx[suffix_idx[first_idx]]]
    )
    # An escape from the empty context falls back to a uniform distribution over the language's unseen bytes.
    exclusion_factors[0] = max(256 - n_distinct[0], 1)

    def to_code_length(inverse_probs: np.ndarray) -> np.ndarray:
        return np.rint(np.log2(inverse_probs) / _CODE_LENGTH_RESOLUTION).astype(
            np.int64
        )

    return ContextTree(
        ngrams,
        to_code_length(context_totals[context_idx] / counts),
        contexts,
        to_code_length(context_totals / n_distinct * exclusion_factors),
    )


def _ngram_code_lengths(
    tree: ContextTree, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including any escape costs."""
    costs = np.zeros(len(ngrams), np.int64)
    is_encoded = np.zeros(len(ngrams), bool)
    for n_digits in range(order + 1, 0, -1):
        pending_idx = np.flatnonzero(~is_encoded & (ngrams > _digit_mask(n_digits - 1)))
        suffixes = ngrams[pending_idx] & _digit_mask(n_digits)
        found, cost = _lookup_sorted(tree.grams, tree.gram_costs, suffixes)
        cost[~found] = _lookup_sorted(
            tree.contexts, tree.escape_costs, suffixes[~found] >> _DIGIT_BITS
        )[1]
        costs[pending_idx] += cost
        is_encoded[pending_idx] = found
    return costs


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` and return whether each query was found, and its value (0 if missing)."""
    idx = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[idx] == queries
    return found, values[idx] * found
