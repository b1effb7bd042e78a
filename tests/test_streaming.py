"""Test that streaming jobs match the batch results across restarts and replayed micro-batches."""

import os
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paytally.queries import sql
from paytally.session import temporary_settings
from paytally.sources.tables import read_table, read_table_stream
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import Table
from paytally.streaming import matching
from paytally.streaming.arrivals import ArrivalMonitor
from paytally.streaming.ingest import BankIngest, WorkbookIngest
from paytally.streaming.matching import ReturnMatcher, union_returns, match_returns
from paytally.streaming.views import LiveFySummary, LiveGrowth, LiveMarketShare
from tests.files import YEARLY_HEADER, build_workbook, write_files
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    make_timestamp,
    month,
    collect_rows,
    table,
)

JANUARY = month("2024-01")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's source directory and returns its stream."""

    def append_rows(name: str, rows):
        rows = table(spark, name, rows) if isinstance(rows, list) else rows
        rows.write.mode("append").parquet(str(tmp_path / name))
        return read_table_stream(spark, str(tmp_path / name), name)

    return append_rows


def _fail(*_):
    raise OSError("made-up failure")


def _catch_up_with_commit_failure(job, *streams):
    original_apply = job.apply
    job.apply = lambda batch_df, batch_id: _fail(original_apply(batch_df, batch_id))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(*streams)


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (BankIngest, "bank_quality", "first_bank_deliveries"),
        (LiveFySummary, "monthly_figures", "fy_summary"),
        (LiveGrowth, "monthly_figures", "growth_momentum"),
        (LiveMarketShare, "bank_quality", "bank_market_share"),
    ],
)
def test_streaming_result_matches_batch_query(
    spark, odd_dir, tmp_path, deliver, job, name, statement
):
    df = read_table(spark, odd_dir, name)
    root = str(tmp_path / "job")
    is_early = F.col("received_at") < make_timestamp(2000)
    job(spark, root).catch_up(deliver(name, df.filter(is_early)))
    stream = deliver(name, df.filter(~is_early))
    _catch_up_with_commit_failure(job(spark, root), stream)
    job(spark, root).catch_up(stream)

    result_df = job(spark, root).result()
    result_df = result_df.drop("report_month") if job is LiveMarketShare else result_df
    expected_sql = (
        f"SELECT {', '.join(result_df.columns)} FROM ({sql.build_statement(statement)})"
    )
    assert_matches_sql(result_df, odd_dir, expected_sql)


def test_summary_recovers_from_failure_between_table_writes(
    spark, tmp_path, deliver, monkeypatch
):
    stream = deliver("monthly_figures", [{"month": JANUARY, "volume_mn": 2.0}])
    job = LiveFySummary(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "upsert", _fail)
        job.catch_up(stream)
    query = job.start(stream, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_rows_equal(job.result(), [(1, "FY2023-24", 2024, 2.0, None, None, None)])


@pytest.mark.parametrize(
    ("job", "name"),
    [(LiveFySummary, "monthly_figures"), (LiveGrowth, "monthly_figures")]
    + [(LiveMarketShare, "bank_quality"), (BankIngest, "bank_quality")],
)
def test_batch_without_valid_rows_is_noop(spark, tmp_path, job, name):
    streaming_job = job(spark, str(tmp_path))
    streaming_job.apply(table(spark, name, [{}]), 0)
    assert streaming_job.result().count() == 0


@pytest.mark.parametrize(
    ("job", "name"),
    [(LiveFySummary, "monthly_figures"), (LiveGrowth, "monthly_figures")]
    + [(LiveMarketShare, "bank_quality"), (ArrivalMonitor, "bank_quality")],
)
def test_single_row_batch_does_not_rewrite_other_networks(spark, tmp_path, job, name):
    def make_row(network_id: int, period: date, bank: str) -> dict:
        return dict(
            network_id=network_id, month=period, report_month=JANUARY, bank_name=bank
        )

    streaming_job = job(spark, str(tmp_path))
    streaming_job.apply(
        table(
            spark,
            name,
            [make_row(network_id, JANUARY, "Alpha") for network_id in range(200)],
        ),
        0,
    )
    streaming_job.apply(
        table(spark, name, [make_row(7, month("2024-02"), "Beta") | {"row_id": 999}]), 1
    )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/snapshot=2/*/part*")
    )
    assert 1 <= rows_written <= 2 and streaming_job.result().count() in (200, 201)


def test_arrival_monitor_counts_duplicates_across_batches_but_ignores_replays(
    spark, tmp_path, deliver
):
    first_of_march = 60 * 24
    on_time = {
        "row_id": 1,
        "received_at": make_timestamp(first_of_march - 1),
        "report_month": JANUARY,
    }
    late = {
        "row_id": 2,
        "received_at": make_timestamp(first_of_march),
        "report_month": date(2024, 1, 31),
    }
    undated = {"row_id": 3, "received_at": make_timestamp(first_of_march + 1)}
    root = str(tmp_path / "job")
    ArrivalMonitor(spark, root).catch_up(deliver("bank_quality", [late, late]))
    stream = deliver("bank_quality", [undated, late, on_time])
    _catch_up_with_commit_failure(ArrivalMonitor(spark, root), stream)
    ArrivalMonitor(spark, root).catch_up(stream)
    assert_rows_equal(
        ArrivalMonitor(spark, root).result(),
        [(1, date(2024, 2, 29), 1, 1, 0, 0), (1, date(2024, 3, 1), 4, 2, 1, 1)],
    )


def test_returns_match_within_inclusive_30_day_window_across_restarts(
    spark, tmp_path, deliver
):
    def make_row(row_id: int, hours: float, **overrides) -> dict:
        defaults = {
            "month": JANUARY,
            "report_month": date(2024, 1, 9),
            "bank_name": "Alpha",
        }
        return dict(
            defaults,
            row_id=row_id,
            received_at=make_timestamp(1400 + hours),
            td_pct=NAN,
            **overrides,
        )

    batches = [
        (
            [make_row(1, 0), make_row(1, 0), make_row(2, 0, bank_name="alpha")],
            [make_row(11, -720.01), make_row(12, -720)],
        ),
        (
            [make_row(1, 0)],
            [make_row(13, 720), make_row(14, 720.01), make_row(15, 721, network_id=2)],
        ),
        ([make_row(3, 1440.01)], []),
    ]
    # This time zone has a DST transition between the first and second batches.
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for quality_rows, flow_rows in batches:
            job = ReturnMatcher(spark, str(tmp_path / "job"))
            job.catch_up(
                deliver("bank_quality", quality_rows), deliver("bank_flows", flow_rows)
            )
    pairs = collect_rows(job.result(), "quality_row_id", "flow_row_id", "td_pct")
    assert Counter(pairs) == Counter([(1, 12, None), (1, 13, None), (3, 14, None)])


def test_late_out_of_order_return_is_still_matched(spark, tmp_path, deliver):
    def make_row(row_id: int, hours: float) -> dict:
        defaults = {"month": JANUARY, "report_month": JANUARY, "bank_name": "Alpha"}
        return dict(defaults, row_id=row_id, received_at=make_timestamp(hours))

    root = str(tmp_path / "job")
    quality_stream = deliver("bank_quality", [make_row(1, 0), make_row(2, 5000)])
    ReturnMatcher(spark, root).catch_up(
        quality_stream, deliver("bank_flows", [make_row(12, 5000)])
    )
    flow_stream = deliver("bank_flows", [make_row(11, 1)])
    _catch_up_with_commit_failure(
        ReturnMatcher(spark, root), quality_stream, flow_stream
    )
    ReturnMatcher(spark, root).catch_up(quality_stream, flow_stream)
    pairs = collect_rows(
        ReturnMatcher(spark, root).result(), "quality_row_id", "flow_row_id"
    )
    assert_rows_equal(pairs, [(1, 11), (2, 12)])


def _make_returns_batch(spark, quality_rows: list[tuple], flow_rows: list[tuple]):
    """Build a batch of January returns from (row ID, arrival hour, bank name) tuples."""

    def make_row(row_id: int, hours: float, bank: str) -> dict:
        defaults = {"month": JANUARY, "report_month": JANUARY}
        return dict(
            defaults, row_id=row_id, received_at=make_timestamp(hours), bank_name=bank
        )

    return union_returns(
        table(spark, "bank_quality", [make_row(*fields) for fields in quality_rows]),
        table(spark, "bank_flows", [make_row(*fields) for fields in flow_rows]),
    )


@pytest.mark.parametrize("other_banks", [0, 20])
def test_batch_joins_only_returns_in_window_and_emits_only_new_pairs(
    spark, tmp_path, monkeypatch, other_banks
):
    job = ReturnMatcher(spark, str(tmp_path))
    quality_rows = [
        (1, 279.99, "Alpha"),
        (2, 280, "Alpha"),
        (3, 1721, "Alpha"),
        (4, 1721.01, "Alpha"),
    ]
    other_bank_rows = [(100 + i, 1000, f"Bank {i}") for i in range(other_banks)]
    job.apply(
        _make_returns_batch(
            spark, quality_rows + other_bank_rows, [(11, 300, "Alpha")]
        ),
        0,
    )

    join_input_ids, emitted_pairs = [], []

    def spy_match_returns(returns_df, *args):
        pairs_df = match_returns(returns_df, *args)
        join_input_ids.extend(collect_rows(returns_df, "row_id"))
        emitted_pairs.extend(collect_rows(pairs_df, "quality_row_id", "flow_row_id"))
        return pairs_df

    monkeypatch.setattr(matching, "match_returns", spy_match_returns)
    flow_rows = [(12, 1000, "Alpha"), (13, 1001, "Alpha"), (14, 1001, "Beta")]
    job.apply(_make_returns_batch(spark, [], flow_rows), 1)
    assert_rows_equal(join_input_ids, [(2,), (3,), (11,), (12,), (13,), (14,)])
    assert_rows_equal(emitted_pairs, [(2, 12), (3, 13)])
    stored_pairs = collect_rows(job.result(), "quality_row_id", "flow_row_id")
    assert_rows_equal(stored_pairs, [(1, 11), (2, 11), (2, 12), (3, 13)])


def test_matcher_reads_each_input_row_once(spark, tmp_path, deliver):
    for row_id in range(2):
        row = {
            "month": JANUARY,
            "report_month": JANUARY,
            "bank_name": "Alpha",
            "row_id": row_id,
        }
        streams = deliver("bank_quality", [row]), deliver("bank_flows", [row])
        query = ReturnMatcher(spark, str(tmp_path / "job")).catch_up(*streams)
        assert sum(progress.numInputRows for progress in query.recentProgress) == 2


def test_stored_returns_outside_window_are_not_scanned_for_matching(
    spark, tmp_path, monkeypatch
):
    job = ReturnMatcher(spark, str(tmp_path))
    scanned_row_counts = []
    job.apply(_make_returns_batch(spark, [(i, i, "Alpha") for i in range(50)], []), 0)

    def spy_match_returns(returns_df, *args):
        execution = returns_df._jdf.queryExecution()
        execution.toRdd().count()
        scan = execution.executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return match_returns(returns_df, *args)

    monkeypatch.setattr(matching, "match_returns", spy_match_returns)
    job.apply(
        _make_returns_batch(spark, [(50, 2000, "Alpha")], [(51, 2001, "Alpha")]), 1
    )
    assert scanned_row_counts == [2]
    assert_rows_equal(
        collect_rows(job.result(), "quality_row_id", "flow_row_id"), [(50, 51)]
    )


def test_empty_batches_nulls_and_duplicate_ids_produce_no_pairs(spark, tmp_path):
    job = ReturnMatcher(spark, str(tmp_path))

    def make_batch_with_null(column: str, row_id: int):
        df = _make_returns_batch(spark, [(row_id, 0, "Alpha")], [(row_id, 0, "Alpha")])
        return matching.RETURNS.pad(df.drop(column))

    batches = [
        _make_returns_batch(spark, [], []),
        make_batch_with_null("received_at", 5),
        make_batch_with_null("network_id", 6),
        _make_returns_batch(
            spark, [(1, 0, "Alpha"), (1, 1, "Beta"), (2, 0, None)], [(11, 1, "Alpha")]
        ),
        _make_returns_batch(
            spark, [(1, 5000, "Alpha")], [(12, 5000, "Alpha"), (13, 1, "Beta")]
        ),
    ]
    for batch_id, batch_df in enumerate(batches):
        job.apply(batch_df, batch_id)
    assert_rows_equal(
        collect_rows(job.result(), "quality_row_id", "flow_row_id"), [(1, 11)]
    )


def test_returns_stored_with_default_timestamp_encoding_are_still_matched(
    spark, tmp_path
):
    Table(spark, matching.RETURNS, str(tmp_path)).append(
        _make_returns_batch(spark, [(1, 0, "Alpha")], [])
    )
    job = ReturnMatcher(spark, str(tmp_path))
    job.apply(
        _make_returns_batch(
            spark, [(1, 0, "Alpha")], [(11, 720, "Alpha"), (12, 721, "Alpha")]
        ),
        1,
    )
    assert_rows_equal(
        collect_rows(job.result(), "quality_row_id", "flow_row_id"), [(1, 11)]
    )


def test_matcher_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    job = ReturnMatcher(spark, str(tmp_path))
    job.apply(_make_returns_batch(spark, [(1, 0, "Alpha")], [(11, 1, "Alpha")]), 0)
    batch_df = _make_returns_batch(spark, [(2, 2, "Alpha")], [(12, 3, "Alpha")])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(job.pairs, "insert_absent", _fail)
        job.apply(batch_df, 1)
    job.apply(batch_df, 1)
    job.apply(_make_returns_batch(spark, [], []), 2)
    pairs = collect_rows(job.result(), "quality_row_id", "flow_row_id")
    assert_rows_equal(pairs, [(1, 11), (1, 12), (2, 11), (2, 12)])


def test_workbook_ingest_inserts_months_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "in"

    def write_workbook(name: str, day: int, *month_labels: str):
        rows = [YEARLY_HEADER, *([label, str(day)] for label in month_labels)]
        write_files(
            input_dir, {name: build_workbook(Sheet1=rows) if month_labels else b""}
        )
        mtime = (make_timestamp(0) + timedelta(day)).timestamp()
        os.utime(input_dir / name, (mtime, mtime))

    def run_ingest() -> WorkbookIngest:
        job = WorkbookIngest(spark, str(tmp_path / "job"), str(input_dir))
        job.catch_up()
        return job

    write_workbook("1/z.xlsx", 100, "Apr-23")
    write_workbook("1/y.xlsx", 101, "Apr-23", "May-23")
    write_workbook("1/x 10:30.xlsx", 101, "May-23")
    write_workbook("1/empty.xlsx", 101)
    write_workbook("1/bank/other.xlsx", 101, "Dec-23")
    run_ingest()
    write_workbook("1/a very late one.xlsx", 1, "Mar-23", "Apr-23")
    run_ingest()
    write_workbook("1/_late.xlsx", 102, "Jun-23")
    # Truncate the file but keep its mtime: decoding it again would report it as unreadable.
    write_workbook("1/z.xlsx", 100)
    job = run_ingest()
    assert_rows_equal(
        collect_rows(job.result(), "month", "banks_live", "path"),
        [
            (month("2023-03"), 1, "a very late one.xlsx"),
            (month("2023-04"), 100, "z.xlsx"),
            (month("2023-05"), 101, "x 10:30.xlsx"),
            (month("2023-06"), 102, "_late.xlsx"),
        ],
    )
    assert_rows_equal(job.skipped.read(), [(1, "empty.xlsx", None, "unreadable")])
