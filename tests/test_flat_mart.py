"""Tests for the flat mart's views, loads and exports."""

from fractions import Fraction
from random import Random

import pytest

from paytally.marts.flat import FlatMart
from paytally.marts.flat_views import fy_summary, growth_momentum
from paytally.marts.mart import NoMonthlyData
from paytally.plans import dashboard, increments
from paytally.plans.flat_load import (
    load_flat,
    load_flat_from_folder,
    load_flat_incremental,
)
from paytally.session import temporary_settings
from paytally.storage.snapshots import SnapshotTable
from tests.files import QUALITY_HEADER, YEARLY_HEADER, build_workbook, write_files
from tests.support import (
    NAN,
    assert_rows_equal,
    make_timestamp,
    month,
    month_range,
    collect_rows,
    sheet,
    get_shuffle_row_counts,
    table,
)

# Published figures for a network's first 16 months: banks live, volume, value, month-over-month
# growth, year-over-year growth and the three-month moving average.
LAUNCH_ROWS = [
    (21, 0.0, 0.0, None, None, 0.0),
    (21, 0.0, 0.0, None, None, 0.0),
    (21, 0.0, 0.0, None, None, 0.0),
    (21, 0.09, 0.38, None, None, 0.03),
    (21, 0.09, 3.09, 0.0, None, 0.06),
    (25, 0.09, 32.64, 0.0, None, 0.09),
    (26, 0.1, 48.57, 11.1, None, 0.09),
    (30, 0.29, 100.46, 190.0, None, 0.16),
    (35, 1.99, 707.93, 586.2, None, 0.79),
    (36, 4.46, 1696.22, 124.1, None, 2.25),
    (44, 4.38, 1937.71, -1.8, None, 3.61),
    (44, 6.37, 2425.14, 45.4, None, 5.07),
    (48, 7.2, 2271.24, 13.0, None, 5.98),
    (49, 9.36, 2797.07, 30.0, None, 7.64),
    (52, 10.35, 3098.36, 10.6, None, 8.97),
    (53, 11.63, 3411.35, 12.4, 12822.2, 10.45),
]
GROWTH_COLUMNS = ("mom_growth_pct", "yoy_growth_pct", "vol_3m_avg")
APRIL = month("2023-04")


def _create_monthly_figures_df(spark, months, figures):
    columns = ("month", "banks_live", "volume_mn", "value_cr")
    rows = (dict(zip(columns, (period, *row))) for period, row in zip(months, figures))
    return table(spark, "monthly_figures", rows)


def test_views_match_published_launch_figures(spark):
    monthly_df = _create_monthly_figures_df(
        spark, month_range("2016-04", 16), LAUNCH_ROWS
    )
    assert collect_rows(growth_momentum(monthly_df), *GROWTH_COLUMNS) == [
        row[3:] for row in LAUNCH_ROWS
    ]
    assert collect_rows(fy_summary(monthly_df))[0] == (
        1,
        "FY2016-17",
        2017,
        17.9,
        6952.14,
        3893.0,
        44,
    )


def test_growth_is_computed_across_missing_months_and_partial_years_are_kept(spark):
    figures = [
        (653, 16106.19, 2196481.69),
        (661, 18301.51, 2477221.61),
        (713, 22346.8, 2902988.05),
        (720, 23201.93, 2990424.21),
    ]
    monthly_df = _create_monthly_figures_df(
        spark, month_range("2025-02", 2) + month_range("2026-04", 2), figures
    )
    assert collect_rows(growth_momentum(monthly_df), *GROWTH_COLUMNS)[2] == (
        22.1,
        None,
        18918.17,
    )
    _, partial_year = collect_rows(fy_summary(monthly_df))
    assert partial_year == (1, "FY2026-27", 2027, 45548.7, 5893412.26, 1294.0, 720)


def _build_yearly_workbook(**volumes: str) -> bytes:
    rows = (
        [f"{month_name}-23", "5", volume, "100"]
        for month_name, volume in volumes.items()
    )
    return build_workbook(Sheet1=[YEARLY_HEADER, *rows])


def _build_members_workbook(**volumes: str) -> bytes:
    return build_workbook(Members=[QUALITY_HEADER, *map(list, volumes.items())])


FILES = {
    "1/m 10:30.xlsx": _build_yearly_workbook(Apr="10", May="20"),
    "1/bank/a_jan_2024.xlsx": _build_members_workbook(Gone="9"),
    "1/bank/a_feb_2024.xlsx": _build_members_workbook(
        Alpha="1,000", Beta="400", Gamma="400", Delta="200", X="5"
    ),
    "1/bank/undated.xlsx": _build_members_workbook(Alpha="1"),
    "1/broken.xlsx": b"",
    "2/bank/a_feb_2024.xlsx": _build_members_workbook(Orphan="1"),
}


def test_very_large_totals_round_half_away_from_zero(spark):
    def round_half_away_from_zero(exact: Fraction, places: int) -> float:
        magnitude = int(abs(exact) * 10**places + Fraction(1, 2))
        return (magnitude if exact > 0 else -magnitude) / 10**places

    rng, rows = Random(5), []
    expected = [(0, 2e303, 4e303, 20.0)]
    figures_by_network = {0: [(1e303, 2e303)] * 2}
    for network_id in range(1, 301):
        # Values are in hundredths, chosen so that the volume or average ticket is a rounding tie.
        volume = rng.randrange(10**12, 3 * 10**12) * 20 + 5 * (network_id % 2)
        value = volume // 20 * rng.randrange(-21, 22, 2)
        april_volume = rng.randrange(volume)
        figures_by_network[network_id] = [
            (april_volume / 100, value / 100),
            ((volume - april_volume) / 100, 0.0),
        ]
        avg_ticket = round_half_away_from_zero(Fraction(10 * value, volume), 0)
        expected.append(
            (
                network_id,
                round_half_away_from_zero(Fraction(volume, 100), 1),
                value / 100,
                avg_ticket,
            )
        )
    for network_id, figures in figures_by_network.items():
        for period, (volume, value) in zip(month_range("2023-04", 2), figures):
            rows.append(
                dict(
                    network_id=network_id,
                    month=period,
                    volume_mn=volume,
                    value_cr=value,
                )
            )
    summary_df = fy_summary(table(spark, "monthly_figures", rows))
    assert_rows_equal(
        summary_df.drop("fy", "fy_num", "peak_banks_live"), expected, tolerance=0
    )


def test_incremental_load_adds_late_months_and_preserves_existing_rows(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", FILES)
    mart = FlatMart(spark, tmp_path / "it's a mart")
    assert load_flat_from_folder(mart, input_dir) == {
        "monthly": (2, 2),
        "bank_performance": (6, 6),
    }
    existing_rows = collect_rows(mart.monthly.read())
    view = f"{mart.database}.bank_market_share"
    shares_df = spark.sql(f"SELECT bank_name, vol_share_pct, rank FROM {view}")
    assert_rows_equal(
        shares_df,
        [("Alpha", 50, 1), ("Beta", 20, 2), ("Gamma", 20, 2), ("Delta", 10, 4)],
    )

    write_files(
        tmp_path / "in",
        {"1/a sorts first.xlsx": _build_yearly_workbook(Mar="5", May="99")},
    )
    assert_rows_equal(
        load_flat_incremental(FlatMart(spark, mart.root), input_dir),
        [(1, 2, 1, 6, 0, 35.0, 2010.0)],
    )
    assert set(existing_rows) < set(collect_rows(mart.relation("monthly")))
    assert_rows_equal(
        mart.profile(),
        [(1, 3, month("2023-03"), month("2023-05"), 2, 6, 4, 35.0, 2010.0)],
    )
    assert_rows_equal(
        mart.skipped.read(),
        [(1, "broken.xlsx", None, "unreadable"), (2, None, None, "no_monthly_data")],
    )


def _build_mart_with_banks(spark, root, rows) -> FlatMart:
    mart = FlatMart(spark, root).create()
    columns = ("network_id", "report_month", "bank_name", "volume_mn")
    banks_df = table(spark, "bank_quality", (dict(zip(columns, row)) for row in rows))
    increments.insert_bank_rows(mart.banks, banks_df)
    return mart


def test_market_share_view_does_not_shuffle_earlier_months(spark, tmp_path):
    months = month_range("2023-04", 12)
    network_months = [(1, period) for period in months] + [
        (2, period) for period in months[:3]
    ]
    rows = [
        (*network_month, f"Bank {i}", 1.0)
        for network_month in network_months
        for i in range(20)
    ]
    mart = _build_mart_with_banks(spark, tmp_path, rows)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert max(get_shuffle_row_counts(mart.relation("bank_market_share"))) == 2 * 20


def test_market_share_view_selects_latest_month_per_network(spark, tmp_path):
    # Use enough networks that some with different latest months collide in the same bucket.
    months = month_range("2023-04", 3)
    network_ids = range(-1500, 1500)
    rows = [
        (network_id, period, f"Bank {period}", 1.0)
        for network_id in network_ids
        for period in months[: network_id % 3 + 1]
    ]
    null_key_rows = [
        (None, APRIL, "Alpha", 1.0),
        (1, None, "Alpha", 1.0),
        (9000, None, "Alpha", 1.0),
    ]
    mart = _build_mart_with_banks(spark, tmp_path, [])
    assert mart.relation("bank_market_share").isEmpty()
    mart = _build_mart_with_banks(
        spark, tmp_path, [*rows, *null_key_rows, *[(9001, APRIL, "Beta", None)] * 2]
    )
    shares_df = mart.relation("bank_market_share").select(
        "network_id", "bank_name", "vol_share_pct"
    )
    expected = [
        (network_id, f"Bank {months[network_id % 3]}", 100)
        for network_id in network_ids
    ]
    assert_rows_equal(shares_df, [*expected, (9001, "Beta", None)])


def test_audit_accounts_for_every_input_row(spark, tmp_path):
    def load_with_audit(run_id: int, monthly_rows: list, bank_rows: list):
        rows = sheet("a.xlsx", [YEARLY_HEADER, *monthly_rows])
        rows += sheet("bank/undated.xlsx", [["Bank Name", "Volume"], *bank_rows])
        rows += sheet(
            "bank/undated.xlsx", [["Bank Name", "Volume"], *bank_rows], network=2
        )
        return load_flat(mart, table(spark, "sheet_rows", rows), audit_run=run_id)

    mart = FlatMart(spark, tmp_path)
    bank_rows = [["Alpha", "1"], ["Alpha", "2"], ["Beta", "-"]]
    load_with_audit(1, [["Apr-23", "1", "10"]], bank_rows)
    counts = load_with_audit(
        2,
        [["Apr-23", "1", "11"], ["May-23", "1", "5"]],
        [*bank_rows, *[["Gamma", "3"]] * 3],
    )
    assert counts == {"monthly": (2, 1), "bank_performance": (6, 1)}
    assert_rows_equal(
        mart.audit.read(),
        [
            (1, 1, "monthly", 1, 1, 0, 0, 0),
            (1, 1, "bank_performance", 3, 2, 0, 0, 1),
            (2, 1, "monthly", 2, 1, 1, 1, 0),
            (2, 1, "bank_performance", 6, 1, 3, 1, 2),
        ],
    )


def test_load_without_monthly_rows_fails_and_stores_only_skip_reason(spark, tmp_path):
    mart = FlatMart(spark, tmp_path)
    grid_df = table(
        spark, "sheet_rows", sheet("bank/a.xlsx", [QUALITY_HEADER, ["Alpha", "1"]])
    )
    with pytest.raises(NoMonthlyData):
        load_flat(mart, grid_df)
    assert collect_rows(mart.row_counts(), "row_count") == [(0,)] * 5
    assert_rows_equal(mart.skipped.read(), [(1, None, None, "no_monthly_data")])


def test_database_name_cannot_be_reused_for_another_location(spark, tmp_path):
    first_mart = FlatMart(spark, tmp_path / "first").create()
    with pytest.raises(ValueError, match="another database"):
        FlatMart(spark, tmp_path / "second", first_mart.database).create()


def test_refresh_dashboard_exports_workbook_data(spark, tmp_path):
    mart = FlatMart(spark, tmp_path / "mart")
    output_dir = str(tmp_path / "csv")
    statuses = dashboard.refresh_dashboard(
        mart, write_files(tmp_path / "in", FILES), output_dir
    )
    assert statuses == dict.fromkeys([*mart.views, *mart.tables], "exported")
    summary_df = dashboard.summarize_exports(mart, output_dir)
    assert_rows_equal(
        summary_df, [(1, "FY2023-24", 2024, 30.0, 200.0, 67.0, 5, 4, "Alpha")]
    )


def test_export_failures_are_isolated_and_rerun_replaces_previous_export(
    spark, tmp_path
):
    mart = FlatMart(spark, tmp_path / "mart").create()
    output_dir = str(tmp_path / "csv")
    rows = [
        {"month": APRIL, "volume_mn": 2.0},
        {"month": month("2023-05"), "volume_mn": NAN},
    ] * 2
    assert increments.insert_months(
        mart.monthly, table(spark, "monthly_figures", rows)
    ) == (4, 2)
    spark.sql(f"DROP VIEW {mart.sql_name('growth_momentum')}")
    for _ in range(2):
        statuses = dashboard.export_relations(
            mart, output_dir, ["growth_momentum", "..", "monthly"]
        )
    assert_rows_equal(
        dashboard.audit_exports(mart, output_dir, statuses),
        [
            ("growth_momentum", "failed", None, None, None),
            ("..", "failed", None, None, None),
            ("monthly", "exported", 2, 1, 2.0),
        ],
    )


def test_export_does_not_overwrite_non_export_directories(spark, tmp_path):
    mart = FlatMart(spark, tmp_path).create()
    increments.insert_months(
        mart.monthly, table(spark, "monthly_figures", [{"month": APRIL}])
    )
    write_files(tmp_path, {"fy_summary/notes.csv": "kept by hand"})
    statuses = dashboard.export_relations(mart, mart.root, ["monthly", "fy_summary"])
    assert set(statuses.values()) == {"failed"}
    assert (
        mart.monthly.read().count() == 1
        and (tmp_path / "fy_summary/notes.csv").exists()
    )


def test_merge_upserts_only_newer_records_and_is_idempotent(spark, tmp_path):
    target_table = SnapshotTable(spark, increments.CORRECTED_BANKS, tmp_path)

    def merge(batch_id: int, *rows: tuple):
        columns = ("bank_name", "received_at", "volume_mn")
        records = [dict(zip(columns, row), report_month=APRIL) for row in rows]
        return increments.merge_restatements(
            target_table, table(spark, "bank_quality", records), batch_id
        )

    first_batch = [("Alpha", make_timestamp(5), 1.0), ("Beta", make_timestamp(5), 2.0)]
    second_batch = [
        ("Alpha", make_timestamp(6), NAN),
        ("Beta", make_timestamp(4), 9.0),
        ("Gamma", make_timestamp(1), 3.0),
    ]
    counts = [
        merge(1, *first_batch),
        merge(2, *second_batch),
        merge(3, *first_batch),
        merge(4),
    ]
    assert counts == [(2, 0), (1, 1), (0, 0), (0, 0)]
    assert_rows_equal(
        collect_rows(
            target_table.read(), "bank_name", "volume_mn", "inserted_in", "changed_in"
        ),
        [("Alpha", None, 1, 2), ("Beta", 2.0, 1, 1), ("Gamma", 3.0, 2, 2)],
    )
