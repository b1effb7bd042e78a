"""Trigram inverted index, and translation of regular expressions into Boolean queries over it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII. A query may return false positives but never false negatives.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_EXACT_STRINGS = 12
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)
# Java and Python both accept nested classes, class intersections and \v, but differ in semantics.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    parts: frozenset[str | TrigramQuery] = frozenset()
    needs_all: bool = True

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams for p in self.parts)
        )

    def holds_for(self, text_trigrams: Column) -> Column:
        """Build a predicate that checks whether a text's trigram array satisfies the query."""
        conditions = (
            (
                F.array_contains(text_trigrams, part)
                if isinstance(part, str)
                else part.holds_for(text_trigrams)
            )
            for part in self.parts
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(frozenset(query for query in queries if query.parts))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    branches = frozenset(queries)
    return (
        TrigramQuery()
        if TrigramQuery() in branches
        else TrigramQuery(branches, needs_all=False)
    )


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )


def _analyse_character_class(members: list[tuple]) -> set[str] | TrigramQuery:
    code_points = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL and value < 128:
            code_points.add(value)
        elif opcode is syntax.RANGE and value[1] < 128:
            code_points.update(range(value[0], value[1] + 1))
        else:
            return TrigramQuery()
    exact_strings = {chr(code).lower() for code in code_points}
    return exact_strings if len(exact_strings) <= _MAX_EXACT_STRINGS else TrigramQuery()


def _analyse_element(opcode, value) -> set[str] | TrigramQuery:
    """Return a regex element's exact match set if small, or else a query every match satisfies."""
    if opcode is syntax.LITERAL:
        return _analyse_character_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyse_character_class(value)
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyse_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        if max_repeats <= 3:
            counts = range(min_repeats, max_repeats + 1)
            return _analyse_element(
                syntax.BRANCH, (None, [list(body) * count for count in counts])
            )
        return _as_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    return TrigramQuery()


def _analyse_sequence(elements: Iterable[tuple]) -> set[str] | TrigramQuery:
    required, exact_strings = [], {""}
    for opcode, value in elements:
        analysis = _analyse_element(opcode, value)
        if isinstance(analysis, TrigramQuery):
            required += [_as_query(exact_strings), analysis]
            exact_strings = {""}
        elif len(exact_strings) * len(analysis) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram prefilter for a regex. Java-specific syntax yields a match-all query."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return TrigramQuery()
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return TrigramQuery()


def build_postings(texts: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index from ``key`` and ``text``, with one row per ``trigram`` and ``key``.

    If the queries are known in advance, pass their trigrams as ``only`` to keep the index small.
    """
    if only is None:
        pattern = r"(?=(\p{ASCII}{3}))"
    elif only:
        prefilter = "".join(
            f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*only)
        )
        pattern = f"(?i)(?={prefilter})(?=({'|'.join(map(re.escape, sorted(only)))}))"
    else:
        pattern = "((?!))"
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 1))
    trigrams = F.array_distinct(F.transform(matches, lambda trigram: F.lower(trigram)))
    return texts.select(F.explode(trigrams).alias("trigram"), "key")


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``key`` that matches any query, with the matching query names in ``queries``.

    A single aggregation computes the posting list intersections and unions for all queries.
    Grouping by key avoids skew from very common trigrams.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    matched_names = [
        F.when(query.holds_for(F.col("present")), name)
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            "key",
            F.array_compact(F.array(*matched_names).cast("array<string>")).alias(
                "queries"
            ),
        )
        .filter(F.size("queries") > 0)
    )
