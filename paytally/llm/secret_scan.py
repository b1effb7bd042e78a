"""Find and redact credentials, running each regex only on documents it could match.

A trigram index selects candidate documents for each rule, and the regex verifies them. Rules
without required trigrams fall back to a full scan. All logic uses DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.columns import let, text_or_empty
from paytally.llm.staging import broadcast_if_small, settle
from paytally.llm.trigrams import build_postings, search, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A regex that must not match the empty string. Drops matches with ``group`` under ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPANS_TYPE = "array<struct<start:long,rule:int,end:long,kind:string,first_byte:long,end_byte:long>>"


def _prefix_scan(numbers: Column, combine) -> Column:
    """Compute the running sum or maximum of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(F.lit(2), exponent).cast("int")), acc
        )
        return F.zip_with(acc, F.slice(shifted, 1, F.size(acc)), combine)

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<long>"), scan)


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans of a rule's leftmost matches, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn) -> Column:
            increments = F.zip_with(
                matches, gaps, lambda match, gap: length_fn(match) + length_fn(gap)
            )
            return _prefix_scan(increments, lambda a, b: a + b)

        matches_with_offsets = F.arrays_zip(
            matches,
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
            compute_end_offsets(F.length),
            compute_end_offsets(F.octet_length),
        ).cast("array<struct<text:string,tested:string,end:long,end_byte:long>>")
        return F.transform(
            F.filter(
                matches_with_offsets,
                lambda match: F.length(match.tested) >= rule.min_length,
            ),
            lambda match: F.struct(
                match.end - F.length(match.text),
                F.lit(rule_index),
                match.end,
                F.lit(rule.kind),
                match.end_byte - F.octet_length(match.text),
                match.end_byte,
            ),
        ).cast(_SPANS_TYPE)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_spans_if_matched
    )


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], id_col: str, text_col: str
) -> DataFrame:
    """Return each input ``row`` with its ``text`` and its ``spans`` sorted by start, then rule."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "there must be at least one rule, and each needs a kind of its own"
        )
    # A key collision merges the documents' postings, which can only add candidates.
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        text_or_empty(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("key"),
    )
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {kind: query for kind, query in queries.items() if query.trigrams}
    if indexed_queries:
        index = build_postings(
            keyed_docs,
            only=set().union(*(query.trigrams for query in indexed_queries.values())),
        )
        keyed_docs = keyed_docs.join(
            broadcast_if_small(settle(search(index, indexed_queries))), "key", "left"
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(F.col("text"), rule, rule_index)
        if rule.kind in indexed_queries:
            return F.when(F.array_contains("queries", rule.kind), spans)
        return spans

    spans_by_rule = F.array_compact(
        F.array(*(apply_rule(*numbered_rule) for numbered_rule in enumerate(rules)))
    )
    return keyed_docs.select(
        "row", "text", F.sort_array(F.flatten(spans_by_rule)).alias("spans")
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the secret ``spans`` of every input row, each with a ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points and the end is exclusive. A rule's matches are leftmost and
    non-overlapping. Matches of different rules may overlap, and ties on start follow the order of
    ``rules``. Null and empty texts have no spans, and long texts are not truncated. Duplicate rows
    and null ids are scanned normally, and empty input gives an empty result.
    """
    spans = F.transform(
        "spans", lambda span: span.dropFields("rule", "first_byte", "end_byte")
    )
    return _scan(docs, rules, id_col, text_col).select(
        f"row.{id_col}", spans.alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all rows, replacing each group of overlapping secret spans with one ``placeholder``.

    Rows in which :func:`find_secrets` finds nothing, including null texts, are unchanged.
    """
    spans = F.col("spans")

    def extract_gaps(text_bytes: Column) -> Column:
        gap_starts = F.array_prepend(
            _prefix_scan(spans.end_byte, lambda a, b: F.greatest(a, b)), 0
        )
        gap_ends = F.array_append(spans.first_byte, F.length(text_bytes).cast("long"))

        def slice_gap(start: Column, end: Column) -> Column:
            return F.when(
                end >= start, text_bytes.substr(start + 1, end - start).cast("string")
            )

        return F.zip_with(gap_starts, gap_ends, slice_gap)

    redacted = F.array_join(
        let(F.col("text").cast("binary"), extract_gaps), placeholder
    )
    text = F.when(F.size(spans) > 0, redacted).otherwise(F.col(f"row.{text_col}"))
    scanned = _scan(docs, rules, id_col, text_col)
    return scanned.select(F.col("row").withField(text_col, text).alias("row")).select(
        "row.*"
    )
