"""SentencePiece BPE encoding using a prefix table, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair on its own yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each
prefix of a text therefore has one possible last piece: the one that ends there and is compatible with the piece before
it. An Aho-Corasick automaton finds the pieces that end at each position, the table stores the compatible one, and the
ids are recovered by backtracking. No merges are applied to the text itself.

Texts are first split into *segments* between bytes that are never adjacent in any piece. Each distinct segment in a
batch is encoded once, and the results are gathered with Arrow. No shuffle is required.
"""

import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.llm.arrays import to_binary_array, flatten_to_bytes, split_by_weight
from prospectra.llm.columns import unique_column_name, text_or_empty
from prospectra.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)

# Number of text bytes or token ids a task processes at a time, and the capacity of each of its two LRU caches.
_SLICE_SIZE = 1 << 20
_CACHE_ENTRIES = 1 << 17

_END_OF_MERGES = (-inf, "", "")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame, model: PieceModel, add_special_tokens: bool = True
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, adding BOS and EOS ids unless ``add_special_tokens`` is false.

    Null text is treated as empty, out-of-vocabulary characters fall back to bytes, and literal control tokens are
    encoded as ordinary text. All rows are kept, including duplicates, and an existing ``ids`` column is replaced. Texts
    are never truncated, and empty input returns no rows. The broadcast size depends only on the vocabulary.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        build_encoder_tables(model)
    )
    bos_ids, eos_ids = (
        ([model.begin_id], [model.end_id]) if add_special_tokens else ([], [])
    )

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, broadcast_tables.value, bos_ids, eos_ids)

    return docs.withColumn("ids", encode(F.make_valid_utf8(text_or_empty())))


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. The result is null if the array is null
    or contains a null or out-of-vocabulary id. All rows are kept.
    """
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        build_decoder_tables(model)
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sequences in split_by_weight(
                batch, pc.list_value_length(batch), _SLICE_SIZE
            ):
                yield _decode_batch(sequences, broadcast_tables.value)

    return df.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply :func:`encode_texts` then :func:`decode_ids`, using one Python worker per task instead of two."""
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (build_encoder_tables(model), build_decoder_tables(model))
    )
    bos_ids = [model.begin_id]
    eos_ids = [model.end_id]

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder_tables, decoder_tables = broadcast_tables.value
        for sequences in _encode_batches(batches, encoder_tables, bos_ids, eos_ids):
            yield pa.StructArray.from_arrays(
                [sequences, _decode_batch(sequences, decoder_tables)],
                ["ids", "decoded"],
            )

    result_col = unique_column_name(docs, "both")
    result_df = docs.withColumn(
        result_col,
        encode_and_decode.asNondeterministic()(F.make_valid_utf8(text_or_empty())),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in ("ids", "decoded")}
    ).drop(result_col)


def _encode_batches(
    batches: Iterator[pa.Array], tables: dict, bos_ids: list[int], eos_ids: list[int]
) -> Iterator[pa.Array]:
    encoder = PrefixTableEncoder(**tables)
    for batch in batches:
        for texts in split_by_weight(batch, pc.binary_length(batch), _SLICE_SIZE):
            yield encoder.encode(texts, bos_ids, eos_ids)
    # Python workers are reused across tasks, so release the caches and buffers explicitly.
    del encoder
    gc.collect()
    pa.default_memory_pool().release_unused()


def _decode_batch(sequences: pa.Array, tables: dict) -> pa.Array:
    return pa.array(
        [decode_sequence(ids.values, **tables) for ids in sequences], pa.string()
    )


def build_encoder_tables(model: PieceModel) -> dict:
    """Build the arguments for :class:`PrefixTableEncoder`, replacing the space symbol in each piece with a space."""
    piece_to_id = {
        piece.text.replace(SPACE_SYMBOL, " "): piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.kind == NORMAL and " " not in piece.text
    }
    scores = {
        text: model.pieces[piece_id].score for text, piece_id in piece_to_id.items()
    }
    return {
        "ids": piece_to_id,
        "byte_ids": {
            int(piece.text[1:-1], 16): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        },
        "scores": scores,
        "histories": {
            text: merges
            for text in scores
            if len(text) > 1 and (merges := _merge_history(text, scores))
        },
        "prefix": " " if model.dummy_prefix else "",
    }


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[float, str, str]] | None:
    """Return (score, first symbol, last symbol) after each merge that builds a piece, or None if it is unreachable."""
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        if (best_score := max(pair_scores)) == -inf:
            return None
        index = pair_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        merges.append((best_score, symbols[0], symbols[-1]))
    return [*merges, _END_OF_MERGES]


class PrefixTableEncoder:
    """Per-task BPE encoder with its own Aho-Corasick automaton and LRU caches."""

    def __init__(
        self, ids: dict, byte_ids: dict, scores: dict, histories: dict, prefix: str
    ) -> None:
        self._ids = {
            text: piece_id.to_bytes(4, "little") for text, piece_id in ids.items()
        }
        self._byte_ids = {
            byte: piece_id.to_bytes(4, "little") for byte, piece_id in byte_ids.items()
        }
        self._scores = scores
        self._histories = histories
        self._prefix = prefix
        self._automaton = ahocorasick.Automaton()
        for piece in histories:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # 0xFF is a safe separator because it never occurs in valid UTF-8.
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, histories)), np.uint8)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[piece_bytes[:-1], piece_bytes[1:]] = True
        self._joinable[:, 0x80:0xC0] = True
        self._compatible = lru_cache(_CACHE_ENTRIES)(self.compatible)
        self._segment_ids = lru_cache(_CACHE_ENTRIES)(self._read_backwards)

    def compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that no merge across their boundary comes first."""
        left_merges = iter(self._histories.get(left, [_END_OF_MERGES]))
        right_merges = iter(self._histories.get(right, [_END_OF_MERGES]))
        (left_score, _, next_left_symbol), (right_score, next_right_symbol, _) = next(
            left_merges
        ), next(right_merges)
        left_symbol, right_symbol = left[-1], right[0]
        while True:
            # On equal scores, the leftmost merge takes priority.
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_symbol, (right_score, next_right_symbol, _) = (
                    next_right_symbol,
                    next(right_merges),
                )
            elif left_score > -inf:
                left_symbol, (left_score, _, next_left_symbol) = next_left_symbol, next(
                    left_merges
                )
            else:
                return True

    def last_pieces(self, segment: str) -> list[str]:
        """Build the prefix table: the last piece in each prefix's encoding, falling back to a single character."""
        table = list(segment)
        resolved_end = -1
        compatible = self._compatible
        for end, piece in self._automaton.iter(segment) if len(segment) > 1 else ():
            if end != resolved_end and (
                end < len(piece) or compatible(table[end - len(piece)], piece)
            ):
                table[end], resolved_end = piece, end
        return table

    def _read_backwards(self, segment: bytes) -> bytes:
        table = self.last_pieces(segment.decode())
        ids = []
        end = len(table) - 1
        while end >= 0:
            piece = table[end]
            ids.append(
                self._ids.get(piece)
                or b"".join(map(self._byte_ids.get, piece.encode()))
            )
            end -= len(piece)
        return b"".join(ids[::-1])

    def encode(
        self, texts: pa.Array, bos_ids: list[int], eos_ids: list[int]
    ) -> pa.Array:
        """Return the token ids of each text, with ``bos_ids`` prepended and ``eos_ids`` appended."""
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_SYMBOL, " ")
        prefixes = pc.if_else(pc.equal(normalized, ""), "", self._prefix)
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(prefixes, normalized, "")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        encoded_segments = map(
            self._segment_ids, segments.dictionary.to_numpy(zero_copy_only=False)
        )
        packed_ids, packed_offsets = flatten_to_bytes(
            pa.array(list(encoded_segments), pa.large_binary()).take(segments.indices)
        )
        id_offsets = packed_offsets[np.searchsorted(segment_offsets, offsets)] // 4

        special_ids = bos_ids + eos_ids
        insert_positions = np.column_stack([id_offsets[:-1], id_offsets[1:]]).repeat(
            [len(bos_ids), len(eos_ids)], axis=1
        )
        ids = np.insert(
            packed_ids.view("<i4"), insert_positions.ravel(), special_ids * len(texts)
        )
        return pa.ListArray.from_arrays(
            (id_offsets + len(special_ids) * np.arange(len(id_offsets))).astype(
                np.int32
            ),
            ids,
        )


def build_decoder_tables(model: PieceModel) -> dict:
    """Build the lookup arrays for :func:`decode_sequence`, each indexed by token id."""
    decoders_by_kind = {
        NORMAL: lambda text: text.replace(SPACE_SYMBOL, " ").encode(),
        UNKNOWN: lambda text: model.unknown_surface.encode(),
        CONTROL: lambda text: b"",
        BYTE: lambda text: bytes([int(text[1:-1], 16)]),
    }
    return {
        "surfaces": np.array(
            [decoders_by_kind[piece.kind](piece.text) for piece in model.pieces], object
        ),
        "is_control": np.array([piece.kind == CONTROL for piece in model.pieces]),
        "has_prefix": np.array(
            [
                model.dummy_prefix and piece.text[0] == SPACE_SYMBOL
                for piece in model.pieces
            ]
        ),
    }


def decode_sequence(
    ids: pa.Array | None,
    surfaces: np.ndarray,
    is_control: np.ndarray,
    has_prefix: np.ndarray,
) -> str | None:
    """Decode one sequence of token ids."""
    if ids is None or ids.null_count:
        return None
    ids = ids.to_numpy()
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(surfaces):
        return None
    # A multi-byte character cannot span a control token.
    control_mask = is_control[ids]
    text = "".join(
        _decode_utf8_lenient(b"".join(run.tolist()))
        for run in np.split(surfaces[ids], np.flatnonzero(control_mask))
    )
    return text[1:] if text and has_prefix[ids[control_mask.argmin()]] else text


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
