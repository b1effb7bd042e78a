"""Test metrics that are hard to express in SQL against brute-force implementations."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from paytally.analytics import sketches
from paytally.analytics.names import find_wildcard_collisions, name_clusters
from paytally.operators.skew import MAX_GROUP_ROWS_SETTING
from paytally.queries import banks, sql
from paytally.session import temporary_settings
from tests.support import (
    assert_rows_equal,
    create_df,
    month,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
)


def _compute_residual_medians(rates: dict, key_index: int, other_effects: dict) -> dict:
    residuals = defaultdict(list)
    for key, rate in rates.items():
        residuals[key[0], key[key_index]].append(
            rate - other_effects.get((key[0], key[3 - key_index]), 0)
        )
    return {key: median(values) for key, values in residuals.items()}


@pytest.mark.parametrize("max_group_rows", [1_000_000, 100])
def test_median_polish(spark, any_dir, max_group_rows):
    rates = {
        (row["network_id"], row["report_month"], row["bank_name"]): row["td_pct"]
        for row in run_sql(any_dir, sql.build_statement("bank_rows")).to_pylist()
        if row["td_pct"] is not None
    }
    month_effects = {}
    for _ in range(5):
        bank_effects = _compute_residual_medians(rates, 2, month_effects)
        month_effects = _compute_residual_medians(rates, 1, bank_effects)
    fitted = [
        (*key, rate, bank_effects[key[::2]], month_effects[key[:2]])
        for key, rate in rates.items()
    ]
    with temporary_settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        actual_df = banks.decline_effects(spark, any_dir)
    assert_rows_equal(actual_df, [(*row, row[3] - row[4] - row[5]) for row in fitted])


def _within_one_edit(first: str, second: str) -> bool:
    while first and first[:1] == second[:1]:
        first, second = first[1:], second[1:]
    return first[1:] in (second, second[1:]) or first == second[1:]


def _brute_force_clusters(deliveries: list[dict]) -> list[tuple]:
    row_ids = defaultdict(set)
    for row in deliveries:
        row_ids[row["network_id"], row["bank_name"]].add(row["row_id"])
    clusters = {key: {key} for key in row_ids}
    for left, right in combinations(row_ids, 2):
        if left[0] == right[0] and _within_one_edit(left[1].lower(), right[1].lower()):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            *key,
            len(row_ids[key]),
            min((-len(row_ids[m]), m[1]) for m in members)[1],
            len(members),
        )
        for key, members in clusters.items()
    ]


def test_name_clusters_match_brute_force_on_dense_random_names(spark, any_group_size):
    rng = Random(13)
    alphabet = "abAé \N{GOTHIC LETTER AHSA}"
    names = ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(300)]
    names += ["x" * length for length in range(3, 25)] + [
        "y" * 3000,
        "y" * 1500 + "z" + "y" * 1500,
    ]
    rows = [
        {"row_id": row_id, "network_id": int(row_id < 100), "bank_name": name}
        for row_id, name in enumerate(names)
    ]
    rows += rows[:50]
    assert_rows_equal(
        name_clusters(table(spark, "bank_quality", rows)), _brute_force_clusters(rows)
    )


def test_name_clusters_match_brute_force_on_input_tables(spark, any_dir):
    deliveries = run_sql(
        any_dir, sql.build_statement("named_bank_deliveries")
    ).to_pylist()
    assert_rows_equal(
        banks.cluster_bank_names(spark, any_dir), _brute_force_clusters(deliveries)
    )


def test_active_bank_estimates_are_close_to_exact_counts(spark, any_dir):
    names_by_period = defaultdict(list)
    for row in run_sql(
        any_dir, sql.build_statement("tidy_bank_deliveries")
    ).to_pylist():
        report_month = row["report_month"]
        start_year = report_month.year - (report_month.month < 4)
        fiscal_year = f"FY{start_year}-{(start_year + 1) % 100:02}"
        for period in [
            ("month", f"{report_month:%Y-%m}"),
            ("fiscal_year", fiscal_year),
            ("all", "all"),
        ]:
            names_by_period[period].append(row["bank_name"])
    estimates = collect_rows(banks.approx_active_banks(spark, any_dir))
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, len(names)) for key, names in names_by_period.items()],
    )
    for level, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(names_by_period[level, period])), rel=0.05, abs=2
        )


def test_stored_sketches_merge_with_later_deliveries(spark, tmp_path):
    for start_id in (0, 100_000):
        deliveries_df = spark.range(start_id, start_id + 200_000).select(
            F.lit(month("2024-04")).alias("report_month"),
            F.hex("id").alias("bank_name"),
        )
        sketch_table = sketches.store_bank_sketches(deliveries_df, str(tmp_path))
    estimates = collect_rows(
        sketches.estimate_active_banks(sketch_table.read()), "deliveries", "banks"
    )
    assert estimates == [(400_000, pytest.approx(300_000, rel=0.05))] * 3


def test_decline_quantiles_are_within_rank_error_bound(spark, any_dir):
    rates = defaultdict(list)
    for row in run_sql(any_dir, sql.build_statement("bank_rows")).to_pylist():
        for measure in ("bd_pct", "td_pct"):
            if row[measure] is not None:
                rates[row["report_month"], measure].append(row[measure])
    estimates = collect_rows(banks.approx_decline_quantiles(spark, any_dir))
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in rates.items()],
    )
    for report_month, measure, n, *quantiles in estimates:
        ranked_rates = list(enumerate(sorted(rates[report_month, measure]), 1))
        assert quantiles == sorted(quantiles)
        for q, estimate in zip(sketches.QUANTILES.values(), quantiles):
            assert estimate in [
                rate
                for rank, rate in ranked_rates
                if abs(rank - q * n) <= 0.005 * n + 1
            ]


def test_wildcard_pattern_shuffle_excludes_name_strings(spark):
    rows = [(1, "alpha", 0), (1, "alpka", 1), (2, "alpha", 2)]
    collisions_df = find_wildcard_collisions(
        create_df(spark, "network_id long, node string, spelling long", rows)
    )
    assert_rows_equal(collisions_df.drop("hash"), [(0, 7), (1, 7)])
    shuffle_input = (
        get_physical_plan(collisions_df).split("Exchange")[1].splitlines()[1]
    )
    assert re.search(
        r"Project \[spelling#\w+, hole#\w+, xxhash64\(.*\) AS hash#\w+\]$",
        shuffle_input,
    )
