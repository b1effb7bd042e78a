from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from paytally.llm import queries
from paytally.llm.simhash import (
    find_near_duplicate_groups,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from paytally.session import temporary_settings
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_final_plan, create_df, collect_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(fingerprint):
    return int(np.uint64(fingerprint).view(np.int64))


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_clusters(fingerprints, max_distance=3):
    distinct = set(fingerprints)
    pairs = combinations(distinct, 2)
    return groups(
        distinct,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def reference_simhash_dedup(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters(fp for _, fp in doc_fingerprints)

    def get_min_doc_id(cluster):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in cluster and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fp, get_min_doc_id(clusters[fp])) for doc_id, fp in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base = generate_text(rng, 800)
    texts = [base, base.upper(), base.replace(" ", "\n "), "a b", "A  B", "a b c d"]
    texts += [f"{base} {generate_text(rng, n)}" for n in range(1, 40)]
    texts += [generate_text(rng, 100) for _ in range(20)]
    return [
        *zip(rng.sample(range(500), len(texts)), texts),
        (None, base),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 512), (3, 4), (0, 512), (4, 16)]
)
def test_connected_components_match_brute_force(spark, distance, block_size):
    rng = Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [7 << 32 | rng.getrandbits(18) for _ in range(150)]
    nodes = set(map(signed, fingerprints))
    fingerprints_df = create_df(spark, "fingerprint long", [(node,) for node in nodes])
    edges = collect_rows(build_fingerprint_edges(fingerprints_df, distance, block_size))
    assert groups(nodes, edges) == reference_clusters(nodes, distance)


def test_groups_match_brute_force(spark, rows):
    expected = [
        (doc_id, signed(fp), min_doc_id)
        for doc_id, fp, min_doc_id in reference_simhash_dedup(rows)
    ]
    assert_rows_equal(near_duplicate_groups(create_documents_df(spark, rows)), expected)


def test_dedup_keeps_exactly_one_row_per_group(spark, rows):
    docs_df = create_documents_df(spark, rows)
    deduped_df = find_near_duplicate_groups(docs_df)
    expected = reference_simhash_dedup(rows)
    clusters = reference_clusters(fp for _, fp, _ in expected)
    actual = [
        (doc_id, clusters[reference_fingerprint(text)])
        for doc_id, text in collect_rows(deduped_df, "doc_id", "text")
    ]
    assert deduped_df.columns == docs_df.columns and len(actual) == len(set(actual))
    assert set(actual) == {(min_doc_id, clusters[fp]) for _, fp, min_doc_id in expected}


def test_dedup_tie_break_is_independent_of_input_order(spark):
    tied_rows = [(1, "a b c d", f"language {n % 7}") for n in range(3000)]
    rows = [
        *tied_rows,
        (2, "A B C D", "en"),
        (3, None, "en"),
        (3, "", "en"),
        (4, "e f g h", "en"),
    ]
    forward, backward = (
        collect_rows(
            find_near_duplicate_groups(create_documents_df(spark, input_rows)),
            "doc_id",
            "text",
            "lang",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(doc_id for doc_id, _, _ in forward) == [1, 3, 4]
    assert_rows_equal(forward, backward)


def test_dedup_does_not_shuffle_retained_text(spark):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "a b c"), (2, "a b c"), (3, "d e f")]
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = find_near_duplicate_groups(docs_df)
        assert "Exchange hashpartitioning" not in get_final_plan(deduped_df)
        assert_rows_equal(deduped_df, [(1, "a b c"), (3, "d e f")])


def test_empty_table(spark):
    assert collect_rows(near_duplicate_groups(create_documents_df(spark, []))) == []


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_simhash_dedup(list(zip(*table.to_pydict().values())))
    expected_hex = [
        (doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp, min_doc_id in expected
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected_hex)
