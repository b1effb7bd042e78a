"""URL filtering with allow and block rules, where the longest matching rule takes precedence.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain
whose path starts with the rule's path. Rules are broadcast as a trie of reversed host labels and
then path segments, so lookup cost depends on the URL length rather than the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.columns import text_or_empty
from paytally.llm.staging import broadcast_object, settle

VERDICTS = ("allow", "block")
MAX_TRIE_BYTES = 16 << 20

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Host labels and path segments never contain a slash, so this cannot collide with a child key.
_PAYLOAD_KEY = "/"


class RuleTrie:
    """Trie of nested dictionaries, keyed by reversed host labels and then complete path segments.

    A rule's path may end mid-segment, so its last segment is stored in the node payload by length.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root: dict = {}
        for host, path, verdict in rules:
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (
                *reversed(host.split(".")),
                _PAYLOAD_KEY,
                *segments,
                _PAYLOAD_KEY,
                len(last_segment),
            ):
                node = node.setdefault(key, {})
            entry = (len(host) + len(path), len(host), verdict, host + path)
            node[last_segment] = max(entry, node.get(last_segment, entry))

    def _fitting(self, host: str, path: str) -> Iterator[tuple]:
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                return
            path_node = host_node.get(_PAYLOAD_KEY)
            for segment in segments:
                if path_node is None:
                    break
                for length, entries in path_node.get(_PAYLOAD_KEY, {}).items():
                    if entry := entries.get(segment[:length]):
                        yield entry
                path_node = path_node.get(segment)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the verdict and text of the longest matching rule, or None if no rule matches."""
        best_match = max(self._fitting(host, path), default=None)
        return best_match and best_match[2:]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    trie = broadcast_object(urls.sparkSession, RuleTrie(rules.collect()))
    result_type = pa.struct([("verdict", pa.string()), ("rule", pa.string())])

    @F.arrow_udf("verdict string, rule string")
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(trie.value.longest, hosts.to_pylist(), paths.to_pylist()), result_type
        )

    return urls.withColumn("best", find_longest_match("host", "path"))


def _match_by_joins(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest matching rule with equi-joins on parent domains and then path prefixes."""
    rules = rules.withColumnsRenamed({"host": "domain", "path": "prefix"})
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
    )
    best_matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(prefix_lengths, "domain")
        .withColumn("prefix", F.left("path", F.col("length")))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return urls.join(settle(best_matches), ["host", "path"], "left")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each input row, including duplicates.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. Ties on rule length go to the
    longer host, then to ``block``. A null rule path is treated as empty and matches every path. A
    missing rule host or an invalid verdict raises ``ValueError``. Either input may be empty.

    If the rule text exceeds ``max_trie_bytes``, matching falls back to joins with the same result.
    """
    rules = rules.select(
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        text_or_empty("verdict").alias("verdict"),
    )
    rule_bytes, invalid_count = rules.agg(
        F.coalesce(
            F.sum(F.octet_length(F.concat("host", "path", "verdict"))), F.lit(0)
        ),
        F.count_if(~F.col("host").rlike("^[^/]+$") | ~F.col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(
            f"every rule needs a host, and verdicts must be one of {VERDICTS}"
        )

    urls = pages.select(
        F.col(id_col).alias("id"),
        _ascii_lower(
            F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2).alias(
            "path"
        ),
    )
    match_rules = _match_in_trie if rule_bytes <= max_trie_bytes else _match_by_joins
    return match_rules(urls, rules).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
