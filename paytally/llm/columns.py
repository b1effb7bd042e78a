"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{ASCII_WHITESPACE}]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

DOCUMENT_KEY = ["key_id", "key_text"]
_MAX_ID = 2**63 - 1


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """Extract lowercased sequences of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements; empty for shorter arrays."""

    def map_windows(array: Column) -> Column:
        starts = F.when(
            F.size(array) >= width, F.sequence(F.lit(0), F.size(array) - width)
        )
        return F.transform(
            starts.otherwise(F.array()),
            lambda start: combine(
                array[start], *(array[start + n] for n in range(1, width))
            ),
        )

    return let(items, map_windows)


def spaced(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def total(numbers: Column, data_type: str = "long") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY`` columns used to join results back to their documents.

    Rows with the same integer id and text share a key. Null ids sort last.
    """
    return [
        F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)).alias("key_id"),
        F.xxhash64(text_or_empty(text_col)).alias("key_text"),
    ]


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (
        F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
