"""Compare each query's output with its independent DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from paytally.cli import QUERIES
from paytally.marts.flat import FlatMart
from paytally.marts.star import StarMart
from paytally.plans.increments import load_flat_from_deliveries
from paytally.plans.star_load import load_star_from_deliveries
from paytally.queries import sql
from paytally.session import temporary_settings
from paytally.sources.tables import read_table
from tests.support import (
    SMALL_PARTITION_CONF,
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
)

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|EvalPython|InPandas|InArrow"
    r"|windowspecdefinition\((specifiedwindowframe|[^, ]+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def started(request, spark, data_dir, odd_dir):
    """Run the selected tests' queries concurrently, as a single query leaves most cores idle."""

    def run_query(name: str, input_dir: str):
        result_df = QUERIES[name](spark, input_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    input_dirs = {"data_dir": data_dir, "odd_dir": odd_dir}
    selected_cases = [
        (item.callspec.params["name"], input_dirs[item.callspec.params["any_dir"]])
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(3)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & sql.names()))
def test_query_matches_its_sql(started, any_dir, name):
    result, plan = started[name, any_dir].result()
    assert_matches_sql(result, any_dir, sql.build_statement(name))
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)


@pytest.mark.parametrize(
    ("name", "id_column", "statement"),
    [
        ("fact_transactions", "txn_id", "transaction_facts"),
        ("fact_bank_performance", "perf_id", "bank_facts"),
        ("insert_new_months", "id", "inserted_months"),
        ("insert_new_bank_rows", "id", "inserted_bank_rows"),
    ],
)
def test_stored_rows_match_sql_and_have_unique_ids(
    spark, any_dir, name, id_column, statement
):
    stored_df = QUERIES[name](spark, any_dir)
    assert_matches_sql(
        stored_df.drop(id_column), any_dir, sql.build_statement(statement)
    )
    ids = [row_id for (row_id,) in collect_rows(stored_df, id_column)]
    assert min(ids) > 0 and len(set(ids)) == len(ids)
    if "batch" in stored_df.columns:
        batches = [
            batch for _, batch in sorted(collect_rows(stored_df, id_column, "batch"))
        ]
        assert batches == sorted(batches)


@pytest.mark.parametrize(
    "name",
    [
        "select_input_files",
        "bank_market_share",
        "bank_share_history",
        "restatement_history",
    ],
)
def test_oversized_groups_give_the_same_result(spark, odd_dir, name):
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, sql.build_statement(name)
        )


@pytest.mark.parametrize(
    "name", ["parse_numbers", "report_text_rows", "append_bank_flows"]
)
def test_results_do_not_depend_on_session_settings(spark, odd_dir, name):
    overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "America/Anchorage",
    }
    with temporary_settings(spark, overrides):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, sql.build_statement(name)
        )


@pytest.mark.parametrize(
    ("name", "period"), [("fy_summary", "fy_num"), ("growth_momentum", "month")]
)
def test_dashboard_views_are_ordered(spark, data_dir, name, period):
    sort_keys = collect_rows(QUERIES[name](spark, data_dir), "network_id", period)
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("kind", "load", "inputs"),
    [
        (FlatMart, load_flat_from_deliveries, ["monthly_figures", "bank_quality"]),
        (
            StarMart,
            load_star_from_deliveries,
            ["monthly_figures", "bank_flows", "known_banks"],
        ),
    ],
)
def test_catalog_views_match_their_sql(spark, odd_dir, tmp_path, kind, load, inputs):
    mart = kind(spark, tmp_path)
    load(mart, *(read_table(spark, odd_dir, table_name) for table_name in inputs))
    for view in mart.views:
        assert_matches_sql(mart.relation(view), odd_dir, sql.build_statement(view))


def test_prunes_columns_pushes_down_filter_and_deduplicates_before_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(QUERIES["decline_outliers"](spark, data_dir))
    assert "td_pct" in plan and "volume_mn" not in plan
    assert "PushedFilters: [IsNotNull(report_month)]" in plan
    assert plan.rindex("partial_min(") > plan.rindex("Exchange")
