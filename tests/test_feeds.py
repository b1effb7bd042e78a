"""Tests for reading, selecting and normalising CSV feeds. All feeds are synthetic."""

import csv
import io
from datetime import date
from itertools import zip_longest
from random import Random

import pytest
from pyspark.sql import functions as F

from paytally.conform.feeds import extract_feed_rows
from paytally.marts.flat import FlatMart
from paytally.marts.mart import NoMonthlyData
from paytally.marts.star import StarMart
from paytally.plans.feeds import compare_marts, load_feeds, normalise_feeds, scan_feeds
from paytally.session import temporary_settings
from paytally.sources.feeds import select_feeds, explode_feed_fields, read_feeds
from paytally.storage.scratch import stage
from paytally.storage.csv import current_export, read_csv
from tests.files import write_files
from tests.support import (
    SMALL_PARTITION_CONF,
    assert_rows_equal,
    make_timestamp,
    month,
    month_range,
    get_physical_plan,
    collect_rows,
    table,
)


def feed(num_rows: int, date_format: str = "%b-%y") -> str:
    header = "Date,Number of Banks,No. of Transactions,Amount (Crore),Notes"
    months_desc = reversed(month_range("2023-04", num_rows))
    return "\r\n".join(
        [header, *(f'{period:{date_format}},7,1.5,"₹1,200",' for period in months_desc)]
    )


def _create_feed_files_df(spark, *files: dict):
    defaults = {"path": "a.csv", "is_primary": True, "fetched_at": make_timestamp(0)}
    return table(spark, "feed_files", [defaults | file for file in files])


def test_fields_match_pythons_csv_reader_on_random_text(spark):
    rng = Random(11)
    tokens = ["a", "é ", ",", ",", '"', '""', '"x,\ny"', "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(2000)]
    texts.append('h\n"' + 'long ""field"",\n' * 5000 + '"')
    expected = []
    for network_id, text in enumerate(texts):
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        if text.count('"') % 2 or records and text and _ends_inside_quotes(text):
            texts[network_id] = '"'
            continue
        for record_no, record in enumerate(records[1:], 1):
            cells = enumerate(zip_longest(records[0], record[: len(records[0])]))
            expected += [
                (network_id, record_no, col_idx, header or None, field or None)
                for col_idx, (header, field) in cells
            ]
    feeds_df = _create_feed_files_df(
        spark, *({"network_id": i, "content": text} for i, text in enumerate(texts))
    )
    assert len(expected) > 2000
    assert_rows_equal(explode_feed_fields(feeds_df).drop("path"), expected)


def _ends_inside_quotes(text: str) -> bool:
    return list(csv.reader(io.StringIO(text + "\nend", newline="")))[-1] != ["end"]


def test_selects_latest_valid_primary_feed_or_falls_back_to_any_backup(spark):
    feeds_df = _create_feed_files_df(
        spark,
        {"path": "new but short", "content": feed(9), "fetched_at": make_timestamp(5)},
        {"path": "b", "content": feed(10), "fetched_at": make_timestamp(2)},
        {"path": "Z", "content": feed(10), "fetched_at": make_timestamp(2)},
        {"path": "A", "content": feed(10), "fetched_at": make_timestamp(1)},
        {
            "path": "mirror",
            "content": feed(10),
            "fetched_at": make_timestamp(9),
            "is_primary": False,
        },
        {"network_id": 2, "content": feed(10) + '"'},
        {"network_id": 2, "path": "mirror", "content": "", "is_primary": False},
        {"network_id": 3, "content": feed(9)},
    )
    assert_rows_equal(
        collect_rows(select_feeds(feeds_df), "network_id", "path"),
        [(1, "Z"), (2, "mirror")],
    )


def test_single_format_must_parse_all_labels_and_only_day_format_keeps_day(spark):
    contents = [
        "Month\n28-4-2023\n \n2023-05-09",
        "Month\n2023-05-09",
        "Month\nApr-23\nTotal",
    ]
    files = (
        {"network_id": i, "content": content, "is_primary": False}
        for i, content in enumerate(contents)
    )
    assert_rows_equal(
        collect_rows(
            extract_feed_rows(_create_feed_files_df(spark, *files)),
            "network_id",
            "record_no",
            "month",
        ),
        [(0, 1, date(2023, 4, 28)), (0, 3, date(2023, 5, 9)), (1, 1, month("2023-05"))],
    )


def test_download_log_overrides_file_system_metadata(spark, tmp_path):
    root = write_files(
        tmp_path, {"1/a.csv": "", "1/b.csv": b"\xff", "1/backup/c.csv": "x"}
    )
    feeds_df = read_feeds(
        spark, root, _create_feed_files_df(spark, {"is_primary": False})
    )
    assert_rows_equal(
        feeds_df.select(
            "path", "is_primary", feeds_df.fetched_at == make_timestamp(0), "content"
        ),
        [
            ("a.csv", False, True, ""),
            ("b.csv", True, False, "\N{REPLACEMENT CHARACTER}"),
            ("backup/c.csv", False, False, "x"),
        ],
    )


def test_scanning_warns_of_unreadable_feeds(spark, tmp_path, caplog):
    root = write_files(
        tmp_path, {"1/9:30.csv": "\N{BYTE ORDER MARK}h\nx", "1/cut.csv": 'h\n"x'}
    )
    assert_rows_equal(scan_feeds(spark, root), [(1, "9:30.csv", 1, 0, "h", "x")])
    assert "1 unreadable feeds" in caplog.text and "cut.csv" in caplog.text


def test_normalise_replaces_previous_export_with_one_sorted_file_per_network(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    write_files(output_dir, {"readme.txt": "not ours"})
    normalise_feeds(
        spark, write_files(tmp_path / "old", {"9/a.csv": feed(12)}), str(output_dir)
    )
    files = {
        "1/a.csv": feed(9),
        "1/backup/9:30.csv": feed(2, "%m/%Y"),
        "2/a.csv": feed(3),
    }
    normalise_feeds(spark, write_files(tmp_path / "new", files), str(output_dir))

    assert (
        current_export(spark, f"{output_dir}/monthly")
        == f"{output_dir}/monthly/export=2"
    )
    (part_file,) = output_dir.glob("monthly/export=2/*/*.csv")
    assert part_file.parent.name == "network_id=1"
    assert part_file.read_text().splitlines() == [
        "banks_live,volume_mn,value_cr,month",
        "7,1.5,1200.0,2023-04-01",
        "7,1.5,1200.0,2023-05-01",
    ]
    skipped_df = read_csv(
        spark, f"{output_dir}/skipped", "network_id bigint, reason string"
    )
    assert_rows_equal(skipped_df, [(2, "no_usable_feed")])
    assert (output_dir / "readme.txt").exists()


def test_loading_feeds_into_both_marts_is_idempotent(spark, tmp_path):
    marts = FlatMart(spark, tmp_path / "flat"), StarMart(spark, tmp_path / "star")
    with pytest.raises(NoMonthlyData):
        load_feeds(_create_feed_files_df(spark, {"content": feed(9)}), *marts)
    feeds_df = _create_feed_files_df(spark, {"content": feed(10) + "\nApr-23,7,99,1,"})
    load_feeds(feeds_df, *marts)
    assert_rows_equal(
        compare_marts(load_feeds(feeds_df, *marts), *marts),
        [(1, 11, 10, 10, month("2023-04"), month("2024-01"), 15.0, 15.0)],
    )


def test_load_records_rejection_reasons_even_when_all_feeds_are_rejected(
    spark, tmp_path
):
    content_by_reason = {
        "unreadable": 'Month\n"Apr',
        "no_rows": "Month",
        "no_month_column": "Volume\n1",
        "no_labels": "Month,Volume\n ,1",
        "no_month_form": "Month\nApr-23\n2023-05",
    }
    backups = (
        {"network_id": network_id, "content": content, "is_primary": False}
        for network_id, content in enumerate(content_by_reason.values())
    )
    feeds_df = _create_feed_files_df(
        spark, *backups, {"network_id": 9, "content": feed(9)}
    )
    mart = FlatMart(spark, tmp_path)
    for _ in range(2):
        with pytest.raises(NoMonthlyData):
            load_feeds(feeds_df, mart)
    expected = [*enumerate(content_by_reason), (9, "no_source")]
    assert_rows_equal(
        collect_rows(mart.rejected_feeds.read(), "network_id", "reason"), expected
    )
    assert_rows_equal(
        collect_rows(mart.skipped.read(), "network_id", "reason"), expected
    )


def test_large_feed_is_parsed_across_partitions_without_aggregating_content(
    spark, monkeypatch
):
    feeds_df = _create_feed_files_df(
        spark, {"content": "Month\n" + "Apr-23\n" * 100_000}
    )
    staged_dfs = []
    monkeypatch.setattr(
        "paytally.sources.feeds.stage", lambda df: staged_dfs.append(df) or df
    )
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        partition_ids_df = (
            explode_feed_fields(select_feeds(stage(feeds_df)))
            .select(F.spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() > 1
    aggregates = [
        line
        for line in get_physical_plan(staged_dfs[0]).splitlines()
        if "Aggregate" in line
    ]
    assert aggregates and not any("content" in line for line in aggregates)
