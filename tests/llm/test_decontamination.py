import re
from fractions import Fraction
from random import Random

import pytest

from paytally.llm import queries, sql
from paytally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    sketch_items,
)
from paytally.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_matches_statement,
    assert_native_plan,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def get_shingles(text):
    terms = re.findall(r"\w+", (text or "").lower())
    return {tuple(terms[i : i + 5]) for i in range(len(terms) - 4)}


def reference_containment(rows, items, threshold):
    shingles_by_row = {row: get_shingles(row[1]) for row in rows}
    return [
        (row, item_id, len(item_shingles & shingles_by_row[row]), len(item_shingles))
        for item_id, item_shingles in (
            (item_id, get_shingles(text)) for item_id, text in set(items)
        )
        for row in shingles_by_row
        if item_shingles
        and len(item_shingles & shingles_by_row[row])
        >= Fraction(str(threshold)) * len(item_shingles)
    ]


@pytest.fixture(scope="module")
def planted():
    rng = Random(1)
    template = generate_text(rng, 12)
    texts = [
        generate_text(rng, num_words)
        for num_words in (5, 6, 9, 14, 20, 21, 37, 70, 300)
    ]
    texts += [f"{template} {generate_text(rng, 9)}" for _ in range(3)]
    items = [*enumerate(texts), (0, texts[0]), (50, texts[3]), (None, texts[4])]
    items += [(51, None), (52, ""), (53, "too short to count")]
    excerpts = [
        " ".join(text.split()[offset:])
        for text in texts
        for offset in (0, 1, 2, 3, 6, 13, 59, 60)
    ]
    excerpts += [template, "too short to count", texts[6].upper().replace(" ", ",\n")]
    excerpts.append(" ".join(texts))
    rows = list(
        enumerate(
            f"{generate_text(rng, 30)} {excerpt} {generate_text(rng, 9)}"
            for excerpt in excerpts
        )
    )
    rows += [
        rows[0],
        (None, texts[2]),
        (500, f"{generate_text(rng, 40_000)} {texts[0]}"),
        *make_edge_case_rows(),
    ]
    return rows, items


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_find_contamination_matches_brute_force(spark, planted, threshold):
    rows, items = planted
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, SCHEMAS["benchmark"], items),
        threshold=threshold,
    )
    expected = reference_containment(rows, items, threshold)
    assert_rows_equal(
        matches_df,
        [
            (row[0], item_id, overlap, size, overlap / size)
            for row, item_id, overlap, size in expected
        ],
    )
    assert_native_plan(matches_df)


def test_only_contaminated_rows_are_dropped(spark, planted):
    rows, items = planted
    docs_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(docs_df, create_df(spark, SCHEMAS["benchmark"], items))
    contaminated_rows = {row for row, *_ in reference_containment(rows, items, 0.8)}
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row not in contaminated_rows],
    )


def test_sketches_are_compact_and_exclude_shared_shingles(spark):
    rows = [
        (item_id, 30, f"{item_id if i < 10 else 'all'} {i}")
        for item_id in range(3)
        for i in range(30)
    ]
    item_shingles_df = create_df(spark, "item long, size long, shingle string", rows)
    sketches = collect_rows(sketch_items(item_shingles_df, 0.8))
    assert len(sketches) == len({minhash for minhash, _, _ in sketches}) == 3 * 8


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e")])
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, "a b c d e")])
    assert collect_rows(find_contamination(docs_df.limit(0), benchmark_df)) == []
    assert collect_rows(
        drop_contaminated(docs_df, benchmark_df.limit(0)), "doc_id"
    ) == [(1,)]


def test_query_matches_reference_sql(spark, data_dir):
    leaks_df = queries.benchmark_leaks(spark, data_dir)
    assert_matches_statement(leaks_df, data_dir, sql.BENCHMARK_LEAKS)
