"""Whitespace trimming and keyword matching."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def _starts_with_visible_ascii(utf8: Column) -> Column:
    return (utf8 >= b"!") & (utf8 < b"\x7f")


def strip(text: Column | str) -> Column:
    """Strip surrounding whitespace; Spark's ``trim`` would leave tabs and non-breaking spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most values start and end with visible ASCII, and checking is cheaper than trimming.
    utf8 = text.cast("binary")
    is_trimmed = _starts_with_visible_ascii(utf8) & _starts_with_visible_ascii(
        F.substring(utf8, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_to_null(text: Column | str, min_length: int = 1) -> Column:
    """Return the stripped text, or null if fewer than ``min_length`` characters remain."""
    stripped = strip(text)
    return F.when(F.length(stripped) >= min_length, stripped)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any of the keywords as a substring."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN from ordered (condition, value) pairs; null if no condition is true."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


@dataclass(frozen=True)
class KeywordMatcher:
    """Substring matcher for lower-cased text. All specified conditions must be met."""

    all_of: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    exactly: str | None = None

    def found_in(self, lowercase_text: Column) -> Column:
        conditions = [lowercase_text.contains(keyword) for keyword in self.all_of]
        if self.any_of:
            conditions.append(contains_any(lowercase_text, self.any_of))
        if self.none_of:
            conditions.append(~contains_any(lowercase_text, self.none_of))
        if self.exactly is not None:
            conditions.append(strip(lowercase_text) == self.exactly)
        return reduce(operator.and_, conditions)


def has(
    *keywords: str, any_of: tuple[str, ...] = (), none_of: tuple[str, ...] = ()
) -> KeywordMatcher:
    """Build a matcher for all ``keywords``, at least one of ``any_of`` and none of ``none_of``."""
    return KeywordMatcher(keywords, any_of, none_of)


def has_any(*keywords: str) -> KeywordMatcher:
    """Build a matcher for at least one of the keywords."""
    return KeywordMatcher(any_of=keywords)
