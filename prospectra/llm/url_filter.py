"""URL allowlist and blocklist filtering using a broadcast trie.

Each rule is keyed by its host labels in reverse order, a sentinel, and then its path segments. A lookup walks the
URL's host labels and matches its path at every sentinel along the way, so the cost depends on the URL rather than on
the number of rules. There is no shuffle, so skew across hosts needs no special handling.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.llm.columns import ascii_lower, unique_column_name

RULE_ACTIONS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Sentinel trie keys. They cannot collide with host labels or path segments, which never contain a slash.
_PATHS, _ENDINGS = "/paths", "/endings"


class UrlRule(NamedTuple):
    """A rule matching URLs on a host or its subdomains whose path starts with ``path``, which may end mid-segment."""

    verdict: str
    host: str
    path: str = "/"


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts. The text after a rule's last slash is matched as a prefix of the URL's segment."""
    root = {}
    for verdict, host, path in rules:
        if verdict not in RULE_ACTIONS or not host or "/" in host or path is None:
            raise ValueError(f"Not a rule: {verdict} {host} {path}")
        host = host.encode().lower().decode()
        *segments, segment_prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(segment_prefix),
        ):
            node = node.setdefault(key, {})
        # Tuple ordering encodes rule precedence; "block" wins ties because it sorts after "allow".
        entry = (len(host + path), len(host), verdict, host + path)
        node[segment_prefix] = max(entry, node.get(segment_prefix, entry))
    return root


def _iter_matching_entries(trie: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    host_node = trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, entries_by_prefix in path_node.get(_ENDINGS, {}).items():
                if entry := entries_by_prefix.get(segment[:length]):
                    yield entry
            path_node = path_node.get(segment)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = "allow",
    max_rules: int = 200_000,
) -> DataFrame:
    """Add the ``host``, ``path``, best-matching ``rule`` and ``verdict`` for each ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and includes any
    port. The path extends to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The rule with the
    longest combined host and path wins; ties go to the longer host, then to "block". If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    All rows are kept, including duplicates, and existing columns with those four names are replaced. Empty input
    returns no rows. URLs are never truncated. ``max_rules`` bounds the broadcast, which uses about a kilobyte per rule
    in each Python worker; exceeding it raises ``ValueError``.
    """
    rules = list(islice(rules, max_rules + 1))
    if len(rules) > max_rules:
        raise ValueError(
            f"There are more than {max_rules} rules; raise max_rules if the workers have the memory."
        )
    if default not in RULE_ACTIONS:
        raise ValueError(f"The default must be one of {RULE_ACTIONS}.")
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("verdict string, rule string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best_matches = [
            max(
                _iter_matching_entries(broadcast_trie.value, host, path),
                default=(default, None),
            )[-2:]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            best_matches, pa.struct({"verdict": pa.string(), "rule": pa.string()})
        )

    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    decision_col = unique_column_name(pages, "decision")
    return (
        pages.withColumns({"host": ascii_lower(host), "path": path})
        .withColumn(decision_col, match_rules("host", "path"))
        .withColumns(
            {
                "rule": F.col(decision_col)["rule"],
                "verdict": F.col(decision_col)["verdict"],
            }
        )
        .drop(decision_col)
    )
