"""Tests for the star mart's loads, views and integrity checks. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paytally.marts import star_views
from paytally.marts.mart import NoMonthlyData
from paytally.marts.star import MartIntegrityError, StarMart
from paytally.plans import star_load
from paytally.plans.named_files import load_named_files
from paytally.queries import loads
from paytally.queries.sql import build_statement
from paytally.storage.tables import Table
from tests.files import FLOW_HEADER, build_workbook, write_files
from tests.odd_tables import write_tables
from tests.plain_decoder import reference_decode_workbooks
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    month,
    collect_rows,
    table,
)

APRIL, MAY = month("2023-04"), month("2023-05")
MONTHLY = [
    ["Month", "Banks live", "Volume", "P2P Volume", "P2M Volume"],
    ["May 2023", "12", "1,200.5"],
    ["Apr-23", "10", "1,000", "400", "600"],
]
FLOWS_SHEET = [
    FLOW_HEADER,
    ["IDBI Bank", "Apr-23", "1,500.9", "20.5", "900"],
    ["Gamma", "Jun-23", "10"],
]
REPORT_PAGE = {"page_no": 1, "text": "Apr-23 1 7 7\nJul-23 1 8 8"}


def test_workbook_load_is_idempotent_and_records_skipped_input(spark, tmp_path):
    files = {
        "1/combined/a.xlsx": build_workbook(Monthly=MONTHLY, Banks=FLOWS_SHEET),
        "1/combined/b.xlsx": build_workbook(Monthly=MONTHLY, Banks=[["no", "header"]]),
        "2/combined/a.xlsx": build_workbook(
            Banks=[FLOW_HEADER, ["Orphan", "Apr-23", "1"]]
        ),
    }
    input_dir = write_files(tmp_path / "in", files)
    mart = StarMart(spark, tmp_path / "mart")
    assert star_load.load_star_from_folder(mart, input_dir) == {
        "dim_date": 2,
        "dim_payment_type": 5,
        "dim_bank": 2,
        "fact_transactions": 4,
        "fact_bank_performance": 1,
    }
    assert not any(star_load.load_star_from_folder(mart, input_dir).values())

    expected_banks = [(1, "Gamma", "Private", True), (2, "IDBI Bank", "PSU", True)]
    assert_rows_equal(mart.read("dim_bank"), expected_banks)
    assert_rows_equal(
        mart.relation("bank_totals"), [(1, "IDBI Bank", "PSU", 1500, 900)]
    )
    overview_df = mart.relation("monthly_overview")
    assert_rows_equal(
        collect_rows(overview_df, "month", "total_vol_mn"),
        [(APRIL, 1000.0), (MAY, 1200.5)],
    )
    tables = map(mart.read, ["fact_transactions", "dim_date", "dim_payment_type"])
    double_counted_df = star_views.monthly_overview(*tables, all_types=True)
    assert_rows_equal(
        collect_rows(double_counted_df, "month", "total_vol_mn"),
        [(APRIL, 2000.0), (MAY, 1200.5)],
    )
    assert_rows_equal(
        mart.skipped.read(),
        [
            (1, "combined/a.xlsx", 2, "unknown_month"),
            (1, "combined/b.xlsx", None, "bank_sheet_no_header"),
            (2, "combined/a.xlsx", None, "no_sheet"),
            (2, "combined/a.xlsx", 1, "unknown_month"),
            (2, None, None, "no_monthly_data"),
        ],
    )


def test_reports_load_as_totals(spark, tmp_path):
    mart = StarMart(spark, tmp_path / "mart")
    with pytest.raises(NoMonthlyData):
        star_load.load_star_from_reports(
            mart, table(spark, "report_pages", [{"path": "a.pdf"}])
        )
    pages_df = table(spark, "report_pages", [REPORT_PAGE | {"path": "a.pdf"}])
    star_load.load_star_from_reports(mart, pages_df)
    assert_rows_equal(mart.fiscal_totals(), [(1, "FY2023-24", 2024, 2, 15.0, 15.0, 1)])
    assert mart.relation("dim_bank").count() == 0


def test_load_named_files_dispatches_by_extension_and_reports_per_file_status(
    spark, tmp_path
):
    files = {
        "1/any/b.XLSX": build_workbook(Monthly=MONTHLY, Banks=FLOWS_SHEET),
        "1/flows only.xlsx": build_workbook(
            Banks=[FLOW_HEADER, ["Refused", "Apr-23", "1"]]
        ),
        "1/c.xlsm": build_workbook(Monthly=MONTHLY),
    }
    input_dir = write_files(tmp_path / "in", files)
    mart = StarMart(spark, tmp_path / "mart")
    paths = [*files, "1/a.PDF", "1/cut.pdf", "1/missing.xls"]
    pages_df = table(
        spark,
        "report_pages",
        [REPORT_PAGE | {"path": path} for path in ("a.PDF", "b.pdf")],
    )
    assert_rows_equal(
        load_named_files(mart, input_dir, paths, report_pages=pages_df),
        [
            ("workbook", 1, "any/b.XLSX", "loaded", 2, 1),
            ("report", 1, "a.PDF", "loaded", 2, 0),
            ("workbook", 1, "flows only.xlsx", "no_monthly_data", 0, 0),
            ("workbook", 1, "c.xlsm", "unsupported", 0, 0),
            ("report", 1, "cut.pdf", "unreadable", 0, 0),
            ("workbook", 1, "missing.xls", "unreadable", 0, 0),
        ],
    )
    assert_rows_equal(
        collect_rows(mart.relation("payment_type_split"), "month", "volume_mn"),
        [(APRIL, 7.0), (MAY, 1200.5), (month("2023-07"), 8.0)],
    )
    assert_rows_equal(
        collect_rows(mart.read("dim_bank"), "bank_name"), [("Gamma",), ("IDBI Bank",)]
    )
    assert mart.skipped.read().count() == 4


def test_load_resumes_after_partial_failure(spark, tmp_path, monkeypatch):
    monthly_df = table(spark, "monthly_figures", [{"month": APRIL}, {"month": MAY}])
    flows_df = table(
        spark,
        "bank_flows",
        [{"month": period, "bank_name": "A"} for period in (APRIL, MAY)],
    )
    mart = StarMart(spark, tmp_path)
    original_append = Table.append

    def append_with_partial_failure(target: Table, df):
        if target.spec.name != "fact_bank_performance":
            return original_append(target, df)
        original_append(target, df.filter("date_id = 2"))
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", append_with_partial_failure)
        star_load.load_star_from_deliveries(mart, monthly_df, flows_df)
    rows_before_retry = {
        name: set(collect_rows(mart.read(name))) for name in mart.tables
    }

    inserted_counts = star_load.load_star_from_deliveries(
        StarMart(spark, tmp_path), monthly_df, flows_df
    )
    assert {name: count for name, count in inserted_counts.items() if count} == {
        "fact_bank_performance": 1
    }
    assert all(
        rows <= set(collect_rows(mart.read(name)))
        for name, rows in rows_before_retry.items()
    )
    mart.verify()

    fact_table = mart.tables["fact_bank_performance"]
    fact_table.append(fact_table.read().withColumn("date_id", F.lit(9)))
    with pytest.raises(MartIntegrityError, match="unique_key.*date_id_known"):
        mart.verify()


def test_missing_table_logs_warning_without_failing(spark, tmp_path, caplog):
    mart = StarMart(spark, tmp_path).create()
    spark.sql(f"DROP TABLE {mart.sql_name('dim_bank')}")
    assert mart.control_totals().count() == 4
    assert "dim_bank is missing" in caplog.text
    counted_relations = {
        name for (name,) in collect_rows(mart.row_counts(), "relation")
    }
    assert counted_relations == {*mart.tables, *mart.views} - {
        "dim_bank",
        "bank_totals",
    }


def test_sample_file_load_results_match_reference_sql(spark, data_dir, tmp_path):
    files, pages = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("workbook_files", "report_pages")
    )
    # Rewrite the paths so the combined-workbook SQL matches every file, regardless of directory.
    renamed_files = [
        file | {"path": f"combined/{file['path'].encode().hex()}.xlsx"}
        for file in files
    ]
    tables = {
        "workbook_files": files,
        "report_pages": pages,
        "sheet_rows": reference_decode_workbooks(renamed_files),
    }
    expected_sql = rf"""
        WITH files AS (
            SELECT 'workbook' AS source, network_id, path AS name,
                   'combined/' || lower(hex(path)) || '.xlsx' AS path,
                   regexp_matches(lower(name), '\.xlsx?$') AS supported
            FROM workbook_files
            UNION SELECT 'report', network_id, path, path, path ILIKE '%.pdf' FROM report_pages),
        dated AS (
            SELECT network_id, path, month FROM ({build_statement("conform_monthly_sheet")})
            UNION SELECT network_id, path, month FROM ({build_statement("report_table_rows")})
            UNION SELECT network_id, path, month FROM ({build_statement("report_text_rows")}))
        SELECT source, network_id, name AS path,
               CASE WHEN NOT supported THEN 'unsupported' WHEN count(error) > 0 THEN 'unreadable'
                    WHEN count(month) = 0 THEN 'no_monthly_data' ELSE 'loaded' END AS status,
               count(DISTINCT month) FILTER (supported) AS months,
               count(DISTINCT month || bank_name) FILTER (supported) AS bank_rows
        FROM files
        LEFT JOIN (FROM sheet_rows WHERE error IS NOT NULL) USING (network_id, path)
        LEFT JOIN dated USING (network_id, path)
        LEFT JOIN ({build_statement("conform_bank_flows")}) USING (network_id, path, month)
        GROUP BY source, network_id, name, supported
    """
    results_df = loads.load_named_files(spark, data_dir)
    assert_matches_sql(results_df, write_tables(tmp_path, tables), expected_sql)
