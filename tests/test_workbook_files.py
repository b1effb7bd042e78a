"""Tests for file ingestion and XLSX workbook decoding."""

import pyarrow.parquet as pq
import pytest

from paytally.sources.files import has_suffix, read_files, read_named_files
from paytally.sources.tables import read_table
from paytally.sources.workbooks import decode_workbooks, read_workbooks
from paytally.sources.xlsx import Workbook
from tests.files import build_raw_workbook, build_workbook, write_files
from tests.plain_decoder import reference_decode_workbooks
from tests.support import assert_rows_equal, collect_rows


def _parse_first_row(cells_xml: str, **parts) -> list:
    return next(
        Workbook(build_raw_workbook({"S": f"<row>{cells_xml}</row>"}, **parts)).rows()
    )[3]


def test_preserves_text_for_all_cell_types():
    shared_strings_xml = (
        '<si><t xml:space="preserve"> a &amp; b </t></si><si><t/></si>'
        "<si><r><t>Vol</t></r><r><rPr/><t>ume_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells_xml = (
        '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
        '<c t="e"><v>#REF!</v></c><c><f>1+1</f><v>2.50</v></c><c t="str"><v>x</v></c><c/>'
    )
    assert _parse_first_row(cells_xml, shared=shared_strings_xml) == [
        " a & b ",
        None,
        "Volume\r",
        "#REF!",
        "2.50",
        "x",
    ]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        (r"mmmm\ yyyy", "2023-04-01"),
        ("[$-409]mmm", "2023-04-01"),
        ("dd/mm/yy hh:mm", "2023-04-01"),
        ("[h]:mm", "45017.75"),
        ("0.0 &quot;days&quot;", "45017.75"),
        (r"#,##0\m;[Red]0", "45017.75"),
        ("General", "45017.75"),
    ],
)
def test_converts_numbers_to_dates_only_for_date_formats(code, expected):
    styles_xml = (
        f'<numFmts><numFmt numFmtId="164" formatCode="{code}"/></numFmts>'
        '<cellXfs><xf numFmtId="4"/><xf numFmtId="17"/><xf numFmtId="164"/></cellXfs>'
    )
    cells_xml = "".join(
        f'<c s="{style_index}"><v>45017.75</v></c>' for style_index in range(3)
    )
    assert _parse_first_row(cells_xml, styles=styles_xml) == [
        "45017.75",
        "2023-04-01",
        expected,
    ]


def test_handles_1900_and_1904_date_systems_and_out_of_range_serials():
    styles_xml = '<cellXfs><xf numFmtId="14"/></cellXfs>'
    cells_xml = "<c><v>1</v></c><c><v>61</v></c><c><v>1e12</v></c>"
    assert _parse_first_row(cells_xml, styles=styles_xml) == [
        "1900-01-01",
        "1900-03-01",
        "1e12",
    ]
    date1904_xml = '<workbookPr date1904="1"/>'
    assert (
        _parse_first_row(cells_xml, styles=styles_xml, properties=date1904_xml)[0]
        == "1904-01-02"
    )


def test_indices_follow_sheet_order_and_cell_references():
    sparse_rows_xml = (
        '<row r="2"><c r="A2"/></row><row r="5"><c r="AB5"><v>1</v></c></row>'
    )
    workbook = Workbook(build_raw_workbook({"Empty": "", "Data": sparse_rows_xml}))
    assert list(workbook.rows()) == [(1, "Data", 4, [None] * 27 + ["1"])]


def test_sample_workbooks_match_reference_decoder(spark, data_dir):
    file_records = pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()
    decoded_df = decode_workbooks(read_table(spark, data_dir, "workbook_files"))
    assert_rows_equal(decoded_df, reference_decode_workbooks(file_records))


def test_emits_one_error_row_per_corrupt_file_without_failing(spark, tmp_path):
    valid_workbook = build_workbook(Data=[["x"]])
    # These files are intentionally corrupt.
    corrupt_files = {
        "empty.xlsx": b"",
        "page.xlsx": b"<html>Not found</html>",
        "cut.xlsx": valid_workbook[:-40],
        "address.xlsx": build_raw_workbook({"S": '<row><c r="é1"><v>1</v></c></row>'}),
        "late.xlsx": build_raw_workbook(
            {"Fine": "<row><c><v>1</v></c></row>", "Broken": "<row>"}
        ),
    }
    write_files(tmp_path / "7", corrupt_files | {"good.txt": valid_workbook})
    assert_rows_equal(
        read_workbooks(spark, str(tmp_path)),
        [(7, "good.txt", 0, "Data", 0, ["x"], None)]
        + [(7, path, 0, None, 0, None, "unreadable") for path in corrupt_files],
    )


def test_reads_each_file_once_and_preserves_its_path(spark, tmp_path):
    paths = [
        *(
            "a b (1).xlsx",
            "50%25 + #1?.xlsx",
            "é[1]{x}*.XLSX",
            "bank/deep/x.xlsx",
            "k=v/x.xlsx",
        ),
        *(
            "_draft.xlsx",
            "_a=b.xlsx",
            ".old/x.xlsx",
            "_metadata.xlsx",
            "_old/_a=b.xlsx",
        ),
        *(
            "_metadata_old/x.xlsx",
            "export 10:30.xlsx",
            "2025-01-01T10:30/a.xlsx",
            "notes.txt",
        ),
    ]
    root = tmp_path / "in put [1]"
    write_files(root / "12", {path: path for path in paths})
    write_files(
        root, {"stray.xlsx": "x", "13": "x", "misc/stray.xlsx": "x", "12/_SUCCESS": ""}
    )
    actual_rows = collect_rows(
        read_files(spark, str(root)), "network_id", "path", "content"
    )
    assert_rows_equal(actual_rows, [(12, path, path.encode()) for path in paths])
    workbooks_df = read_files(spark, str(root), has_suffix([".xlsx"]))
    assert_rows_equal(collect_rows(workbooks_df, "path"), zip(paths[:-1]))


def test_read_named_files_allows_missing_files_but_requires_network_id(spark, tmp_path):
    root = write_files(tmp_path, {"1/a/b.xlsx": "x", "1/other.xlsx": "y"})
    files_df = read_named_files(spark, root, ["1/a/b.xlsx", "2/gone.pdf", "1/a/b.xlsx"])
    assert_rows_equal(
        files_df.drop("modified_at"), [(1, "a/b.xlsx", b"x"), (2, "gone.pdf", b"")]
    )
    with pytest.raises(ValueError, match="network_id"):
        read_named_files(spark, root, ["b.xlsx"])
