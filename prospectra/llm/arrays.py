"""Helpers for processing texts and words as flat NumPy arrays inside a Spark task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Concatenated word hashes for a batch of texts.

    Word ``i`` has two independent 64-bit hashes, ``hashes[:, i]``. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lowercase_ascii_bytes(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_weight(
    values: pa.Array, weights: pa.Array, limit: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose total weight, excluding the last value, is below ``limit``."""
    slice_ids = lengths_to_offsets(weights.fill_null(0).to_numpy())[:-1] // limit
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any range ``starts[i]:stops[i]``."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values, splitting runs at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the output of :func:`flatten_to_bytes`."""
    return find_runs(_is_word_byte(data), offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Hash each word in the output of :func:`flatten_to_bytes`."""
    starts, ends = find_word_ranges(data, offsets)
    words = to_binary_array(
        data[_is_word_byte(data)], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, words.dictionary.to_numpy(zero_copy_only=False))
    )
    hashes = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T.take(words.indices.to_numpy(), axis=1)
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of ``ngram_size`` words at each index in ``starts``."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        state += word_hashes[offset:][starts]
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state.view(np.int64)
