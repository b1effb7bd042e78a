"""Tests for conforming workbook sheets and report pages. All data is synthetic."""

import pytest

from paytally.conform import layouts, reports, rules, workbooks
from paytally.schemas import TOTAL_METRICS
from tests.files import FLOW_HEADER, QUALITY_HEADER, YEARLY_HEADER
from tests.support import (
    assert_rows_equal,
    create_df,
    month,
    month_range,
    collect_rows,
    sheet,
    table,
)


@pytest.fixture
def inspected(spark):
    def build_grid_and_layouts(profile, rows):
        grid_df = table(spark, "sheet_rows", rows)
        return grid_df, layouts.materialise_layouts(grid_df, [profile])

    return build_grid_and_layouts


def _make_yearly_sheet(path: str, labels: list) -> list:
    return sheet(path, [YEARLY_HEADER, *([label, "1"] for label in labels)])


def _make_month_labels(start_month: str, count: int, date_format: str) -> list[str]:
    return [period.strftime(date_format) for period in month_range(start_month, count)]


def test_parses_monthly_sheet_with_title_row_and_split_columns(inspected):
    rows = [
        ["Monthly Statistics"],
        [
            "Month",
            "No. of Banks live",
            "P2P Volume",
            "Volume (Mn)",
            "Value (Cr)",
            "Volume again",
        ],
        ["May 2023", "12.9", None, "1,200.5", "1,50,000.25", "7"],
        [None, None],
        ["Apr-23", "10", "400", "1,000", "-"],
        ["Total", None, None, "2,200.5"],
    ]
    sheet_rows = sheet("combined/a.xlsx", rows, "Cover") + sheet(
        "combined/a.xlsx", rows, "MONTHLY", 1
    )
    conformed_df = workbooks.extract_monthly_sheet_rows(
        *inspected(rules.MONTHLY_SHEET, sheet_rows)
    )
    assert_rows_equal(
        collect_rows(
            conformed_df, "row_idx", "month", *TOTAL_METRICS, "p2p_vol_mn", "p2m_vol_mn"
        ),
        [
            (2, month("2023-05"), 12, 1200.5, 150000.25, None, None),
            (4, month("2023-04"), 10, 1000.0, None, 400.0, None),
        ],
    )


def test_bank_quality_is_dated_by_file_name_and_can_drop_footers(inspected):
    rows = [
        QUALITY_HEADER,
        [" Alpha Bank\t", "1,000", "91%"],
        ["X", "5"],
        ["Total", "1,005"],
    ]
    grid_and_layouts = inspected(
        rules.BANK_QUALITY, sheet("bank/eco_feb_2026.xlsx", rows)
    )
    columns = ("report_month", "bank_name", "volume_mn", "approved_pct", "td_pct")
    alpha = (month("2026-02"), "Alpha Bank", 1000.0, 91.0, None)
    footer = (month("2026-02"), "Total", 1005.0, None, None)
    assert_rows_equal(
        collect_rows(workbooks.extract_quality_rows(*grid_and_layouts), *columns),
        [alpha, footer],
    )
    assert_rows_equal(
        collect_rows(
            workbooks.extract_quality_rows(*grid_and_layouts, not_banks=["TOTAL"]),
            *columns,
        ),
        [alpha],
    )


def test_flow_rows_require_bank_name_and_abbreviated_month(inspected):
    rows = [
        FLOW_HEADER,
        ["A", "Apr-23", "1,500.9"],
        ["B", "April 2023", "1"],
        [" ", "Apr-23", "1"],
    ]
    grid_and_layouts = inspected(
        rules.BANK_FLOWS, sheet("combined/a.xlsx", rows, "Banks")
    )
    conformed_df = workbooks.extract_flow_sheet_rows(*grid_and_layouts)
    assert_rows_equal(
        collect_rows(conformed_df, "bank_name", "remitter_vol"), [("A", 1500.9)]
    )


def test_month_format_must_parse_more_than_seventy_percent_of_labels(inspected):
    sheet_rows = [
        *_make_yearly_sheet(
            "eight.xlsx",
            _make_month_labels("2020-06", 8, "%B-%Y")
            + _make_month_labels("2021-06", 2, "%b-%y"),
        ),
        *_make_yearly_sheet(
            "seven.xlsx",
            _make_month_labels("2022-06", 7, "%B-%Y")
            + _make_month_labels("2023-06", 3, "%b-%y"),
        ),
    ]
    formats_df = workbooks.infer_month_formats(
        workbooks.extract_yearly_labels(*inspected(rules.YEARLY, sheet_rows))
    )
    assert_rows_equal(
        formats_df,
        [
            (1, "eight.xlsx", 10, "April-2023", 8, "April-2023", 8),
            (1, "seven.xlsx", 10, "any", 10, "April-2023", 7),
        ],
    )


def test_per_network_format_drops_minority_files_and_guessing_parses_free_text(
    inspected,
):
    sheet_rows = [
        *_make_yearly_sheet(
            "a.xlsx", [*_make_month_labels("2020-04", 12, "%B-%Y"), "Sept'19", None]
        ),
        *_make_yearly_sheet("b.xlsx", ["Apr-21"]),
        *_make_yearly_sheet("c.xlsx", ["Sept'22", "Total"]),
    ]
    grid_and_layouts = inspected(rules.YEARLY, sheet_rows)

    def count_months_per_file(**options):
        return dict(
            collect_rows(
                workbooks.extract_yearly_rows(*grid_and_layouts, **options)
                .groupBy("path")
                .count()
            )
        )

    assert count_months_per_file() == {"a.xlsx": 12, "b.xlsx": 1}
    assert count_months_per_file(vote_per_network=True) == {"a.xlsx": 12}
    assert count_months_per_file(guess=True) == {"a.xlsx": 12, "b.xlsx": 1, "c.xlsx": 1}


def test_multi_block_sheet_preserves_all_rows(inspected, monkeypatch):
    monkeypatch.setattr(layouts, "ROWS_PER_BLOCK", 4)
    rows = [["Title"]] * 5 + [QUALITY_HEADER] + [[f"Bank {i}"] for i in range(20)]
    conformed_df = workbooks.extract_quality_rows(
        *inspected(rules.BANK_QUALITY, sheet("bank/a.xlsx", rows))
    )
    assert_rows_equal(collect_rows(conformed_df, "row_idx"), zip(range(6, 26)))


def test_rejected_files_report_first_failed_check(inspected, caplog):
    valid_rows = [["Month", "Volume"], ["Apr-23", "1"]]
    sheets = {
        "unreadable": (valid_rows, "Monthly"),
        "no_sheet": (valid_rows, "Other"),
        "no_header": ([["Month", " "], ["Apr-23", "1"]], "Monthly"),
        "no_key_column": ([["Period", "Volume"], ["Apr-23", "1"]], "Monthly"),
        "no_rows": ([["Month", "Volume"], ["Total", "1"]], "Monthly"),
        "fine": (valid_rows, "Monthly"),
    }
    rows = [
        row
        for name, sheet_args in sheets.items()
        for row in sheet(f"combined/{name}.xls", *sheet_args)
    ]
    rows[1]["error"] = "made-up failure"
    grid_df, layouts_df = inspected(rules.MONTHLY_SHEET, rows)
    rejected_df = layouts.find_rejected_files(
        layouts_df,
        {"monthly": workbooks.extract_monthly_sheet_rows(grid_df, layouts_df)},
    )
    expected = [
        (f"combined/{reason}.xls", reason) for reason in sheets if reason != "fine"
    ]
    assert_rows_equal(collect_rows(rejected_df, "path", "reason"), expected)
    assert "'no_header': 1" in caplog.text


def test_extracts_records_from_report_text(spark):
    text = "xApr-23 10 1,000.5\n1,20,000.75x May–23 , 5. 6 Jun-2023 1 2 3"
    text += " jul-23 1 2 3 Aug-123 1 2 3"
    pages = [
        {"path": "a.pdf", "page_no": 1, "text": text},
        {"path": "a.pdf", "page_no": 2, "text": "Apr-23 99 1 1", "tables": []},
        {"path": "a.pdf", "page_no": 3, "text": "Dec-23 1 1 1", "tables": [[]]},
    ]
    pages = table(spark, "report_pages", pages)
    assert_rows_equal(
        collect_rows(reports.build_report_series(pages), "month", *TOTAL_METRICS),
        [
            (month("2023-04"), 10, 1000.5, 120000.75),
            (month("2023-05"), None, 5.0, 6.0),
            (month("2023-06"), 1, 2.0, 3.0),
        ],
    )
    assert_rows_equal(
        collect_rows(reports.report_text_rows(pages, strict=True), "banks_live"),
        [(10,), (99,)],
    )


def test_report_table_uses_full_month_names_only_if_none_are_abbreviated(spark):
    header = ["Month", "No. of payments"]
    tables = [
        [header, ["April 2023", "1"], ["Jun-23", "2"]],
        [[None], header, ["July 2023", "3"]],
    ]
    extracted_df = reports.report_table_rows(
        table(spark, "report_pages", [{"tables": tables}])
    )
    assert_rows_equal(
        collect_rows(extracted_df, "table_idx", "row_idx", "volume_mn"),
        [(0, 2, 2.0), (1, 2, 3.0)],
    )


def test_acronym_matches_bank_column_only_in_its_own_network(spark):
    rows = [["ZIP Remitter Banks", "Volume"], ["Alpha", "2"]]
    sheets = (
        sheet("bank/a.xlsx", rows, network=network_id) for network_id in (1, 2, 3)
    )
    grid_df = table(
        spark, "sheet_rows", [row for sheet_rows in sheets for row in sheet_rows]
    )
    acronyms_df = create_df(
        spark, "network_id bigint, acronym string", [(1, " Zip"), (2, ""), (2, "PIX")]
    )
    layouts_df = layouts.materialise_layouts(grid_df, [rules.BANK_QUALITY], acronyms_df)
    assert collect_rows(
        workbooks.extract_quality_rows(grid_df, layouts_df), "network_id", "bank_name"
    ) == [(1, "Alpha")]


def test_unparsed_month_labels_are_counted_and_guessed(inspected):
    rows = _make_yearly_sheet(
        "a.xlsx", ["Apr-23", "Sept'23", "Sept'23", "Total", None, "2023-06-01"]
    )
    rows += _make_yearly_sheet("b.xlsx", ["Sept'23"]) + _make_yearly_sheet(
        "bank/c.xlsx", ["Sept'23"]
    )
    assert_rows_equal(
        workbooks.guess_unparsed_months(
            workbooks.extract_yearly_labels(*inspected(rules.YEARLY, rows))
        ),
        [("Sept'23", 3, 2, month("2023-09")), ("Total", 1, 1, None)],
    )
