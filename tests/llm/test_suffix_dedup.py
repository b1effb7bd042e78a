import hashlib
import re
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm import queries
from paytally.llm.suffix_dedup import (
    longest_previous_factors,
    remove_duplicate_substrings,
    build_suffix_array,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows


def reference_suffix_dedup(rows, min_length):
    """Return each row's ID, size, removed spans and retained bytes, using a set of seen substrings."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, retained_bytes)
    return [results[row] for row in rows]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6).map(bytes), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(data, depth):
    starts = range(len(data) - depth + 1)
    expected = [
        max(
            (len(commonprefix([data[a : a + depth], data[b:]])) for b in range(a)),
            default=0,
        )
        for a in starts
    ]
    suffix_array = build_suffix_array(
        np.frombuffer(data, np.uint8), np.array(starts), depth
    )
    assert longest_previous_factors(*suffix_array).tolist() == expected


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 250_000), (100, 150), (7, 500)]
)
def test_substring_dedup_matches_brute_force(spark, length, bucket_suffixes):
    rng = Random(length)
    passage = generate_text(rng, 50)
    line = generate_text(rng, 8)
    long_text = generate_text(rng, 12_000)
    at_threshold = rng.randbytes(50).hex()
    below_threshold = rng.randbytes(50).hex()[1:]
    texts = [
        *(
            f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)} {line} x{n}"
            for n in range(25)
        ),
        *[passage] * 3,
        *(
            f"{delimiter}{shared}{delimiter}"
            for shared in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        long_text,
        long_text[30_000:70_000],
        "a" * 40_000,
        "abc" * 500 + "é" * 300,
        "".join(rng.choices("ab", k=3000)),
        passage[:60],
        passage[60:120],
        f"{at_threshold}{passage}",
    ]
    doc_ids = rng.sample(range(1000), len(texts))
    rows = [
        *zip(doc_ids, texts),
        *(row for row in make_edge_case_rows() if length == 100 or row[0] != 9010),
    ]
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), length, bucket_suffixes=bucket_suffixes
    )
    assert_rows_equal(
        deduped_df.drop("kept_text"), reference_suffix_dedup(rows, length)
    )


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    deduped_df = remove_duplicate_substrings(
        create_documents_df(spark, [(1, "abcé"), (2, "abcè!")]), min_length=4
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "kept_text"), [(1, "abcé"), (2, "\ufffd!")]
    )


def test_empty_table(spark):
    assert (
        collect_rows(remove_duplicate_substrings(create_documents_df(spark, []))) == []
    )


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(
            list(zip(*table.to_pydict().values())), 100
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
