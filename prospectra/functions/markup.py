"""Column expressions for parsing HTML.

Flat extraction (tag names, script contents) uses regular expressions in the JVM. Nesting requires a stack, so
:func:`select_elements` runs a small scanner over Arrow batches. Both use the same token pattern and are
site-agnostic: site-specific rules are Spark expressions over their output.

Tag and attribute names are case-insensitive, entities are decoded, and the content of comments, scripts and styles
is not parsed as markup. An unclosed element ends with its parent or at the end of the page.

Unclosed elements nest, so the total size of their texts and descendants can be quadratic in the page size. The scanner
therefore copies neither. It returns the page text once and each element once, with a *span* (byte offsets into that
text) and an index range of its descendants. Spark then slices out what each job needs.
"""

import re
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from html import unescape
from html.entities import html5
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from prospectra.functions.expressions import ColumnOrName, as_column, let
from prospectra.functions.text import WHITE_SPACE

# Pickle this module by value so that executors can run the scanner without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens that can follow a "<": an end tag, a comment, a script or style with its content, a start tag, or a
# declaration. An unterminated token extends to the end of the page. The patterns behave the same in Java and Python,
# and the possessive quantifiers keep matching linear on adversarial input.
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_SCRIPT_START = rf"script(?=[\s/>]){_ATTRIBUTES}>"
_SCRIPT_CONTENT = r"(?:(?<=/>)|(?:[^<]++|<(?!/script[\s/>]))*+)"
_TOKEN_PATTERNS = (
    r"/[^>]*+>?",
    r"!--.*?(?:-->|(?!.))",
    _SCRIPT_START + _SCRIPT_CONTENT,
    (_SCRIPT_START + _SCRIPT_CONTENT).replace("script", "style"),
    f"[a-z]{_ATTRIBUTES}>?",
    r"[!?][^>]*+>?",
)
_TOKEN = "|".join(_TOKEN_PATTERNS)

_TOKEN_REGEX = re.compile(f"(?is)<({_TOKEN})".encode())
_PLAIN_TAG = re.compile(
    rb"""(?i)</.*>|<(?!script|style)[a-z](?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+>"""
)
_TAG = re.compile(rf"(?ai)(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>")
_ATTRIBUTE = re.compile(r"""(?a)([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ENTITY = re.compile("&(#[0-9A-Za-z]+;?|[0-9A-Za-z]+[;=]?)")
_ASCII_WHITESPACE_MASK = bytes(
    code < 128 and chr(code) in WHITE_SPACE for code in range(256)
)
_MULTIBYTE_SPACES = [space.encode() for space in WHITE_SPACE if not space.isascii()]

# Approximate number of bytes to scan per chunk. A larger page is never split across chunks.
_SCAN_BYTES = 1 << 20


class PhraseSearch(NamedTuple):
    """A search that returns the index of the first of ``phrases`` contained in an element's text, or null."""

    phrases: Sequence[str]


class SpanSearch(NamedTuple):
    """A search for the span of an element's text between the first ``after`` match and the next ``until`` match.

    If ``after`` is None, the span starts at the beginning of the text. If ``after`` does not match, the span is empty.
    Patterns are matched against UTF-8 bytes, and matches of the same pattern must not overlap.
    """

    after: str | None
    until: Sequence[str]


class ElementSelector(NamedTuple):
    """Specifies which elements to select, in document order, and which fields to extract from each.

    ``tags`` and ``fields`` are space-separated names. A field is ``tag``, ``text`` (the stripped span of all text
    inside the element), ``source`` (the content of a script or style) or an attribute, which is null when absent. Each
    entry in ``searches`` adds a field. If ``counting`` lists tags, ``n_before`` and ``n_inside`` count the elements
    with those tags that start up to and inside the element. These are the offset and length of its descendants in a
    selection of those tags. ``outermost`` excludes elements nested inside another selected element.
    """

    tags: str
    fields: str = ""
    counting: str = ""
    searches: Mapping[str, PhraseSearch | SpanSearch] = {}
    outermost: bool = False


def extract_tag_names(html: ColumnOrName, tags: Sequence[str]) -> Column:
    """Return the lowercase tag name of each element matching ``tags``. Scripts and styles are not supported."""
    names = _extract_tokens(html, rf"({'|'.join(tags)})(?=[\s/>]){_ATTRIBUTES}>")
    return F.transform(names, F.lower)


def extract_script_texts(html: ColumnOrName) -> Column:
    """Return the content of each script on a page. External scripts yield an empty string."""
    return _extract_tokens(html, f"{_SCRIPT_START}({_SCRIPT_CONTENT})")


def _extract_tokens(html: ColumnOrName, pattern: str) -> Column:
    """Extract the single capture group of ``pattern`` from each matching token, skipping all content in between."""
    skip_pattern = f"(?:[^<]++|<(?!{pattern})(?:{_TOKEN})?+)*+"
    return F.regexp_extract_all(html, F.lit(rf"(?is)\G{skip_pattern}<{pattern}"), 2)


def select_elements(html: ColumnOrName, **selects: ElementSelector) -> Column:
    """Scan a page once and return a struct with one array of elements per named selector.

    A null page has no elements. If any selector extracts or searches ``text``, the struct also includes the page's
    ``text`` as UTF-8 bytes. The result is at most a few times the size of the page.
    """

    @F.arrow_udf(from_arrow_type(_scan_pages([], selects).type))
    def scan_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = batch.fill_null(b"")
            chunk_ids = (
                _lengths_to_offsets(pc.binary_length(pages).to_numpy())[:-1]
                // _SCAN_BYTES
            )
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(pages)]
            ):
                yield _scan_pages(pages[start:stop].to_pylist(), selects)

    # Mark the UDF as nondeterministic so that Catalyst does not duplicate it into every filter on its result.
    return scan_pages.asNondeterministic()(F.make_valid_utf8(html).cast("binary"))


def span_length(span: Column) -> Column:
    """Return the length of a span in bytes. Spans are stripped, so blank text has length 0."""
    return span["stop"] - span["start"]


def span_text(page: ColumnOrName, span: Column) -> Column:
    """Return the text of a span in a scanned page. Each call reads the full page text; see :func:`with_span_texts`."""
    return _slice_span(as_column(page)["text"], span)


def with_span_texts(
    page: ColumnOrName, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Return ``body(get_text)``, reading the page text once so each ``get_text(span)`` costs only O(span length)."""
    return let(
        as_column(page)["text"], lambda text: body(lambda span: _slice_span(text, span))
    )


def _slice_span(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span_length(span)).cast("string")


def _scan_pages(pages: list[bytes], selects: Mapping[str, ElementSelector]) -> pa.Array:
    """Apply the selectors to all pages as one token stream. Each element is a pair of start and end token indices."""
    tokens, segments, page_bounds = _tokenize(pages)
    needs_text = any(
        selector.searches or "text" in selector.fields.split()
        for selector in selects.values()
    )
    text_index = _TextIndex(segments) if needs_text else None
    encoded_tokens = tokens.dictionary_encode()
    tags = [
        _TAG.match(token.decode()) for token in encoded_tokens.dictionary.to_pylist()
    ]
    token_ids = encoded_tokens.indices.to_numpy()
    tag_ids = {}
    start_tag_ids, stack_ops = (
        np.array([_classify_tag(tag, tag_ids) for tag in tags], np.int32)
        .reshape(-1, 2)
        .T.take(token_ids, axis=1)
    )

    # Pages generated from the same template have the same tag sequence, so cache the nesting computation.
    get_extents = cache(_compute_element_extents)
    extents = np.concatenate(
        [
            stack_ops[:0],
            *(
                get_extents(stack_ops[a:b].tobytes())
                for a, b in pairwise(page_bounds.tolist())
            ),
        ]
    )

    def find_start_tags(tag_names: str) -> np.ndarray:
        return np.flatnonzero(
            np.isin(
                start_tag_ids, [tag_ids.get(name, -1) for name in tag_names.split()]
            )
        )

    def apply_selector(selector: ElementSelector) -> pa.Array:
        starts = find_start_tags(selector.tags)
        if selector.outermost:
            starts = starts[_is_outermost(starts, starts + extents[starts])]
        ends = starts + extents[starts]
        list_offsets = np.searchsorted(starts, page_bounds)
        columns, searches = {}, dict(selector.searches)
        for field in selector.fields.split():
            if field == "text":
                searches[field] = SpanSearch(None, ())
            else:
                unique_ids, inverse = np.unique(token_ids[starts], return_inverse=True)
                columns[field] = pa.array(
                    [_get_tag_field(tags[i], field) for i in unique_ids], pa.string()
                ).take(inverse)
        if searches:
            spans = text_index.stripped(
                text_index.offsets[starts], text_index.offsets[ends]
            )
            page_offsets = np.repeat(
                text_index.offsets[page_bounds[:-1]], np.diff(list_offsets)
            )
            columns |= {
                field: text_index.answer(search, *spans, page_offsets)
                for field, search in searches.items()
            }
        if selector.counting:
            counted_starts = find_start_tags(selector.counting)
            n_preceding = np.searchsorted(counted_starts, starts, "right")
            columns["n_before"] = _to_int32_array(
                n_preceding
                - np.repeat(
                    np.searchsorted(counted_starts, page_bounds[:-1]),
                    np.diff(list_offsets),
                )
            )
            columns["n_inside"] = _to_int32_array(
                np.maximum(np.searchsorted(counted_starts, ends) - n_preceding, 0)
            )
        return pa.ListArray.from_arrays(
            _to_int32_array(list_offsets), _to_struct_array(columns)
        )

    columns = {name: apply_selector(selector) for name, selector in selects.items()}
    if needs_text:
        columns["text"] = _slice_bytes(
            text_index.data,
            text_index.offsets[page_bounds[:-1]],
            text_index.offsets[page_bounds[1:]],
        )
    return _to_struct_array(columns)


def _tokenize(pages: list[bytes]) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return all tokens without their leading "<", the text segment after each, and each page's token offset.

    Most tokens are plain tags that end at the next ">", which is checked once per distinct candidate. The full token
    pattern only runs at the remaining positions.
    """
    data = b"".join(pages)
    page_offsets = _lengths_to_offsets(list(map(len, pages)))
    starts, close_brackets = (
        _find_matches(data, bracket, False)[0] for bracket in (b"<", b">")
    )
    starts, next_starts = starts[:-1], starts[1:]
    page_ends = page_offsets[page_offsets.searchsorted(starts, "right")]
    stops = np.minimum(
        close_brackets[close_brackets.searchsorted(starts)] + 1,
        np.minimum(next_starts, page_ends),
    )
    candidates = _slice_bytes(data, starts, stops).dictionary_encode()
    is_token = np.array(
        list(map(_PLAIN_TAG.fullmatch, candidates.dictionary.to_pylist())), bool
    )[candidates.indices]
    last_match_end = 0
    for i in np.flatnonzero(~is_token).tolist():
        if starts[i] >= last_match_end and (
            match := _TOKEN_REGEX.match(data, starts[i], page_ends[i])
        ):
            is_token[i], stops[i], last_match_end = True, match.end(), match.end()
    token_indices = np.flatnonzero(is_token)[
        _is_outermost(starts[is_token], stops[is_token])
    ]
    starts = starts[token_indices]
    stops = stops[token_indices]
    text_ends = np.minimum(np.append(starts[1:], len(data)), page_ends[token_indices])
    return (
        _slice_bytes(data, starts + 1, stops),
        _slice_bytes(data, stops, text_ends),
        starts.searchsorted(page_offsets),
    )


def _slice_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Slice ``data`` into a binary array. The ranges must be ascending and must not overlap."""
    offsets = np.append(np.column_stack([starts, stops]), len(data)).astype(np.int32)
    with_gaps = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _is_outermost(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    return starts >= np.maximum.accumulate(np.append(0, stops))[:-1]


class _TextIndex:
    """An index over the decoded, concatenated text segments. Matches are cached and looked up by binary search."""

    def __init__(self, segments: pa.Array) -> None:
        has_entity = pc.match_substring_regex(segments, "&")
        escaped = segments.filter(has_entity).dictionary_encode()
        decoded = pa.array(
            [
                _decode_entities(segment.decode()).encode()
                for segment in escaped.dictionary.to_pylist()
            ],
            pa.binary(),
        )
        segments = pc.replace_with_mask(
            segments, has_entity, decoded.take(escaped.indices)
        )
        self.offsets = _lengths_to_offsets(pc.binary_length(segments).to_numpy())
        self.data = data = bytes(segments.buffers()[2] or b"")[: self.offsets[-1]]
        self.matches = cache(partial(_find_matches, data))
        for space in _MULTIBYTE_SPACES:
            data = data.replace(space, b" " * len(space)) if space[0] in data else data
        self.is_space = np.frombuffer(
            data.translate(_ASCII_WHITESPACE_MASK) + b"\0", bool
        )
        self.space_edges = np.flatnonzero(np.diff(self.is_space, prepend=False))

    def stripped(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        start, stop = spans = np.array([start, stop])
        to_trim = np.flatnonzero(self.is_space[start] & (start < stop))
        run_ends = self.space_edges[
            self.space_edges.searchsorted(start[to_trim], "right")
        ]
        start[to_trim] = np.minimum(run_ends, stop[to_trim])
        to_trim = np.flatnonzero(self.is_space[stop - 1] & (start < stop))
        stop[to_trim] = self.space_edges[
            self.space_edges.searchsorted(stop[to_trim]) - 1
        ]
        return spans

    def answer(
        self,
        search: PhraseSearch | SpanSearch,
        start: np.ndarray,
        stop: np.ndarray,
        page_offset: np.ndarray,
    ) -> pa.Array:
        """Run the search within each span. Returned spans are relative to ``page_offset``."""
        if isinstance(search, PhraseSearch):
            found = np.array(
                [
                    self._first(phrase, False, start, stop)[0] < stop
                    for phrase in search.phrases
                ]
            )
            return pa.array(found.argmax(axis=0), pa.int32(), mask=~found.any(axis=0))
        if search.after:
            start = self._first(search.after, True, start, stop)[1]
        stop = np.min(
            [
                stop,
                *(
                    self._first(pattern, True, start, stop)[0]
                    for pattern in search.until
                ),
            ],
            axis=0,
        )
        start, stop = self.stripped(start, stop) - page_offset
        return _to_struct_array(
            {"start": _to_int32_array(start), "stop": _to_int32_array(stop)}
        )

    def _first(
        self, sought: str, is_pattern: bool, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the start and stop of the first match in each span. Both are the span's stop if nothing matches."""
        matches = self.matches(sought.encode(), is_pattern)
        match = matches.take(matches[0].searchsorted(start), axis=1)
        return np.where(match[1] <= stop, match, stop)


def _find_matches(text: bytes, sought: bytes, is_pattern: bool) -> np.ndarray:
    """Return the start and stop offsets of all matches, plus a sentinel past the end. Literal matches may overlap."""
    if len(sought) == 1 and (sought.isspace() or not is_pattern):
        starts = np.flatnonzero(np.frombuffer(text + sought, np.uint8) == sought[0])
    elif is_pattern:
        return np.array(
            [*map(re.Match.span, re.finditer(sought, text)), (len(text), len(text) + 1)]
        ).T.copy()
    else:
        starts, pos = [], -1
        while (pos := text.find(sought, pos + 1)) >= 0:
            starts.append(pos)
        starts = np.array([*starts, len(text)])
    return np.array([starts, starts + len(sought)])


def _classify_tag(tag: re.Match | None, tag_ids: dict[str, int]) -> tuple[int, int]:
    """Return a token's start tag id (0 if not a start tag) and stack operation (+id opens, -id closes, 0 is a no-op)."""
    if not tag:
        return 0, 0
    name = tag[2].lower()
    tag_id = tag_ids.setdefault(name, len(tag_ids) + 1)
    if tag[1]:
        return 0, -tag_id
    return tag_id, (
        0 if name in _VOID_TAGS or tag[3][-2:].lstrip() in ("/", '"/', "'/") else tag_id
    )


def _compute_element_extents(template: bytes) -> np.ndarray:
    """Return each element's length in tokens. End tags also close open descendants; unmatched ones are ignored."""
    stack_ops = np.frombuffer(template, np.int32).tolist()
    extents = [0] * len(stack_ops)
    stack = []
    open_counts = dict.fromkeys(stack_ops, 0)
    for i, op in enumerate(stack_ops):
        if op > 0:
            stack.append(i)
            open_counts[op] += 1
        elif op and open_counts.get(-op):
            while True:
                start = stack.pop()
                extents[start] = i - start
                open_counts[stack_ops[start]] -= 1
                if stack_ops[start] == -op:
                    break
    for start in stack:
        extents[start] = len(stack_ops) - start
    return np.array(extents, np.int32)


def _get_tag_field(tag: re.Match, field: str) -> str | None:
    if field == "tag":
        return tag[2].lower()
    if field == "source":
        return tag.string[tag.end() :]
    for name, *value_groups in reversed(_ATTRIBUTE.findall(tag[3])):
        if name.lower() == field:
            return _ENTITY.sub(_decode_attribute_entity, "".join(value_groups))
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, so ``&reg`` in ``?id=1&region=3`` is preserved."""
    return (
        _decode_entities(entity[0])
        if entity[1].startswith("#")
        else html5.get(entity[1], entity[0])
    )


def _decode_entities(text: str) -> str:
    try:
        # Fast path: "&nbsp;" is by far the most common entity, and replacing it is much faster than general decoding.
        return unescape(text.replace("&nbsp;", "\xa0"))
    except ValueError:
        # Numeric entities with thousands of digits exceed Python's integer string conversion limit.
        return unescape(re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def _to_int32_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def _to_struct_array(columns: Mapping[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
