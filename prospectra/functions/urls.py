"""RFC 3986 URL resolution, query parameter parsing, and helpers for programme page ids and URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.expressions import ColumnOrName, as_column, let

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"\A(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_DOT_SEGMENT = rf"{_ORIGIN}(?=/)[^?#]*?/\.\.?(?:[/?#]|\z)"


def resolve_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL, preserving case, percent-encoding and the fragment."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    def resolve(link: Column) -> Column:
        base_prefix = (
            F.when(link.rlike(rf"\A{_SCHEME}"), "")
            .when(link.startswith("//"), extract_base_prefix(rf"\A{_SCHEME}"))
            .when(link.startswith("/"), extract_base_prefix(_ORIGIN))
            .otherwise(
                F.concat(extract_base_prefix(rf"{_ORIGIN}(?:[^?#]*(?=/))?"), F.lit("/"))
            )
        )
        return (
            F.when(
                F.substring(link, 1, 1).isin("", "#"),
                F.concat(strip_fragment(base), link),
            )
            .when(
                link.startswith("?"), F.concat(extract_base_prefix(r"\A[^?#]*"), link)
            )
            .otherwise(let(F.concat(base_prefix, link), _remove_dot_segments))
        )

    return let(href, resolve)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    origin, path, suffix = (
        F.regexp_extract(url, rf"(?s)({_ORIGIN})/([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    normalized_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), suffix
    )
    return F.when(url.rlike(_DOT_SEGMENT), normalized_url).otherwise(url)


def strip_fragment(url: ColumnOrName) -> Column:
    """Remove the ``#`` fragment from a URL."""
    return F.substring_index(url, "#", 1)


def web_page_url(url: ColumnOrName) -> Column:
    """Return an HTTP(S) URL without its fragment, or null for any other scheme."""
    return F.regexp_substr(url, F.lit(r"\A(?i:https?):[^#]*"))


def get_form_value(params: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a field in form-encoded text (``a=1&b=2``), decoded, or null."""
    encoded = F.regexp_substr(params, F.lit(rf"(?<=(?:\A|&){re.escape(name)}=)[^&]+"))
    # Treat a percent sign that does not start a valid escape sequence as a literal.
    return F.url_decode(F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"))


def get_query_param(url: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a URL query parameter, decoded, or null."""
    return get_form_value(F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1), name)


def build_site_url(site: ColumnOrName, path: ColumnOrName) -> Column:
    """Build a URL from a site and a path."""
    return F.concat(F.lit(layout.SCHEME), site, path)


def split_site_url(url: ColumnOrName) -> tuple[Column, Column]:
    """Split a URL into site and path, inverting :func:`build_site_url`. Both are empty if the URL does not match."""
    pattern = rf"(?s)\A{re.escape(layout.SCHEME)}([^/]*+)(.*)"
    return F.regexp_extract(url, pattern, 1), F.regexp_extract(url, pattern, 2)


def build_detail_url(site: ColumnOrName, ramz_id: ColumnOrName) -> Column:
    """Build the URL of a programme's detail page."""
    return build_site_url(site, F.concat(F.lit(layout.DETAIL_PATH), ramz_id))


def id_code(ramz_id: ColumnOrName) -> Column:
    """Extract the programme code from the end of an id. An id shorter than a code is returned unchanged."""
    return F.right(ramz_id, F.lit(layout.CODE_WIDTH))


def id_prefix(ramz_id: ColumnOrName) -> Column:
    """Extract the prefix before the programme code in an id. The prefix is empty if the id is only a code."""
    return F.left(ramz_id, F.length(ramz_id) - layout.CODE_WIDTH)


def is_programme_code(code: ColumnOrName) -> Column:
    """Check whether the text is exactly five ASCII digits."""
    return as_column(code).rlike(rf"\A[0-9]{{{layout.CODE_WIDTH}}}\z")


def storage_key(url: ColumnOrName) -> Column:
    """Return the file name used to store a page. Different URLs can collide on the same name."""
    return F.concat(F.translate(url, "/.:", "__"), F.lit(".html"))
