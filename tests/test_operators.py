"""Test the generic operators against brute-force results, for normal and oversized groups."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.operators import skew
from paytally.operators.components import connected_components
from paytally.operators.numbering import (
    transform_ordered_groups,
    number_all,
    number_few,
)
from paytally.operators.ranking import exact_median, rank_and_total, rank_and_total_sql
from paytally.operators.selection import (
    first_per_key,
    last_per_key,
    filter_latest_period,
    with_non_null_keys,
    union_by_name,
    top_per_group,
)
from paytally.operators.skew import lookup_join
from paytally.session import temporary_settings
from tests.support import assert_rows_equal, get_final_plan, create_df, collect_rows


def test_first_and_last_per_key_preserve_entire_rows_with_nulls(spark):
    rows = [(None, 2, "b"), (None, 1, None), (1, 9, "z"), (1, 3, "c"), (1, 3, "c")]
    rows = create_df(spark, "k int, at int, v string", rows).repartition(3)
    assert_rows_equal(
        first_per_key(rows, ["k"], ["at"]), [(None, 1, None), (1, 3, "c")]
    )
    assert_rows_equal(last_per_key(rows, ["k"], ["at"]), [(None, 2, "b"), (1, 9, "z")])


def test_filter_latest_period_applies_per_group_and_ignores_nulls(spark):
    df = create_df(
        spark, "g int, p int", [(1, 1), (1, 2), (1, 2), (1, None), (2, 1), (3, None)]
    )
    assert_rows_equal(filter_latest_period(df, ["g"], "p"), [(1, 2), (1, 2), (2, 1)])


def test_with_non_null_keys_drops_rows_with_any_null_key(spark):
    df = create_df(
        spark, "a string, b string", [("1", "x"), ("note", "x"), ("2", None)]
    )
    keyed_df = with_non_null_keys(
        df, number=F.col("a").try_cast("int"), name=F.upper("b")
    )
    assert_rows_equal(keyed_df, [("1", "x", 1, "X")])


def test_union_by_name_aligns_columns(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 1)] * 2),
    ]
    assert_rows_equal(union_by_name(dfs), [(1, 2, None), (1, None, 3), (1, None, 3)])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).select((F.col("id") % 2).alias("g"), "id")
    top_df = top_per_group(df, ["g"], [F.desc("id")], 2)
    assert_rows_equal(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "2, Partial" in get_final_plan(top_df)


def test_lookup_join_splits_skewed_key_between_two_aggregations(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("k")
    df = spark.range(300_000, numPartitions=8).select(key, F.xxhash64("id").alias("v"))
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with temporary_settings(spark, no_broadcast_conf):
        joined_df = lookup_join(df, df.groupBy("k").agg(F.max("v").alias("top")), ["k"])
        top_counts_df = joined_df.groupBy("k").agg(
            F.count_if(F.col("v") == F.col("top"))
        )
        assert "skew=true" in get_final_plan(top_counts_df)


@pytest.mark.parametrize(
    ("listed", "way_of_small_group"), [(2, "direct"), (1, "spread")]
)
def test_small_groups_bypass_skew_handling_unless_group_limit_is_exceeded(
    spark, monkeypatch, listed, way_of_small_group
):
    def make_strategy(name: str):
        return lambda df: df.groupBy("g", F.lit(name).alias("way")).count()

    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    df = create_df(spark, "g int", zip([1] * 3 + [2] * 4 + [None] * 5))
    with temporary_settings(spark, {skew.MAX_GROUP_ROWS_SETTING: 3}):
        routed_df = skew.transform_by_group_size(
            df, ["g"], make_strategy("direct"), make_strategy("spread")
        )
    assert_rows_equal(
        routed_df, [(1, way_of_small_group, 3), (2, "spread", 4), (None, "spread", 5)]
    )


@pytest.mark.parametrize("numbering", [number_all, number_few])
@pytest.mark.parametrize("count", [0, 500])
def test_numbering_is_consecutive_in_code_point_order(spark, numbering, count):
    letters = "aZé\N{FULLWIDTH LATIN CAPITAL LETTER Z}\N{GOTHIC LETTER AHSA}"
    names = [f"{letters[i % 5]}{i}" for i in range(count)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = numbering(
            create_df(spark, "name string", zip(names)), ["name"], "id", 41
        )
    assert_rows_equal(
        collect_rows(numbered_df, "id", "name"), enumerate(sorted(names), 41)
    )


def test_row_number_lag_and_lead_respect_group_boundaries(spark, any_group_size):
    rows = [
        (group, pos) for group, size in [(1, 9), (2, 2), (3, 5)] for pos in range(size)
    ]

    def add_window_columns(df, ops):
        numbered_df = ops.number(df, "no")
        return ops.neighbour(
            ops.neighbour(numbered_df, "at", -1, "before"), "at", 1, "after"
        )

    assert_rows_equal(
        transform_ordered_groups(
            create_df(spark, "g int, at int", rows), ["g"], ["at"], add_window_columns
        ),
        [
            (
                g,
                pos,
                pos + 1,
                pos - 1 if pos else None,
                pos + 1 if (g, pos + 1) in rows else None,
            )
            for g, pos in rows
        ],
    )


@pytest.fixture(scope="module")
def values():
    rng = Random(5)
    edge_cases = [None, 0.0, -0.0, 5.0, 5.0, -5.0, 1e-3]
    groups = {
        size: [
            rng.choice([*edge_cases, *[round(rng.gauss(100, 0.5), 2)] * 7])
            for _ in range(size)
        ]
        for size in (1, 2, 7, 8, 301, 400)
    }
    return groups | {0: [None] * 5}


def _create_grouped_values_df(spark, values):
    return create_df(
        spark, "g int, v double", [(g, v) for g, group in values.items() for v in group]
    )


def _reference_ranks(values):
    expected = []
    for g, group in values.items():
        non_null = [v for v in group if v is not None]
        for v in group:
            num_higher = (
                len(non_null) if v is None else sum(other > v for other in non_null)
            )
            expected.append((g, v, num_higher + 1, sum(non_null) if non_null else None))
    return expected


def test_rank_and_total(spark, any_group_size, values):
    assert_rows_equal(
        rank_and_total(_create_grouped_values_df(spark, values), ["g"], "v"),
        _reference_ranks(values),
    )


def test_rank_and_total_sql(spark, values):
    ranked_df = spark.sql(
        rank_and_total_sql("{rows}", ["g"], "v"),
        rows=_create_grouped_values_df(spark, values),
    )
    assert_rows_equal(ranked_df, _reference_ranks(values))


def test_exact_median(spark, any_group_size, values):
    non_null = {g: [v for v in group if v is not None] for g, group in values.items()}
    medians_df = exact_median(
        _create_grouped_values_df(spark, values), ["g"], "v", "median"
    )
    assert_rows_equal(
        medians_df,
        [(g, median(group)) for g, group in non_null.items() if group],
        tolerance=0,
    )


def test_connected_components(spark, any_group_size):
    rng = Random(7)
    chain = rng.sample(range(40), 40)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "hub": [(50, leaf) for leaf in range(100) if leaf != 50],
        "scatter": [tuple(rng.sample(range(80), 2)) for _ in range(50)],
        "pair": [(1, 2), (2, 1)],
    }
    expected = []
    for name, edges in graphs.items():
        components = defaultdict(set)
        for edge in edges:
            merged = {*edge, *components[edge[0]], *components[edge[1]]}
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(members))
            for node, members in components.items()
            if node != min(members)
        ]
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = create_df(spark, "g string, node int, other int", rows)
    assert_rows_equal(connected_components(edges, ["g"]), expected)


def test_run_concurrently_finishes_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
