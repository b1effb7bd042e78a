"""Tests for table storage, snapshots, CSV exports and scratch space."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.operators.numbering import number_all
from paytally.session import temporary_settings
from paytally.storage.csv import current_export, read_csv, superseded_exports, write_csv
from paytally.storage.folders import Folder
from paytally.storage.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    stage,
    temporary_stages,
)
from paytally.storage.snapshots import SnapshotTable
from paytally.storage.tables import Table, TableSpec
from tests.files import write_files
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_final_plan,
    create_df,
    month_range,
    collect_rows,
)

MAR, APR, MAY, JUN = month_range("2024-03", 4)
VOLUMES = TableSpec(
    "volumes",
    {"month": "date", "id": "bigint", "volume": "double"},
    key=("month",),
    period="month",
    id_column="id",
)
REVISED = TableSpec(
    "revised",
    {"month": "date", "bank": "string", "volume": "double"},
    ("month", "bank"),
    "month",
)


def _insert(table, *rows):
    numbered_rows = [(*row, position) for position, row in enumerate(rows)]
    batch_df = create_df(
        table.spark, "month date, volume double, position int", numbered_rows
    )
    return table.insert_absent(batch_df, ["position"])


def test_repeated_loads_insert_late_months_and_ignore_restatements(spark, tmp_path):
    table = Table(spark, replace(VOLUMES, numbering=number_all), tmp_path)
    assert _insert(table) == 0
    assert _insert(table, (APR, 10.0), (MAY, 20.0)) == 2
    assert _insert(table, (APR, 10.0), (MAY, 20.0)) == 0
    assert _insert(table, (MAR, 5.0), (MAY, 99.0), (JUN, 30.0), (JUN, 31.0)) == 2
    assert_rows_equal(
        table.read(), [(APR, 1, 10.0), (MAY, 2, 20.0), (MAR, 3, 5.0), (JUN, 4, 30.0)]
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_null_key_is_inserted_once_and_ids_increase_monotonically(
    spark, tmp_path, partitioned
):
    table = Table(spark, replace(VOLUMES, partitioned=partitioned), tmp_path)
    assert _insert(table, (None, NAN), (None, 1.0)) == 1
    initial_rows = collect_rows(table.read())
    assert _insert(table, (None, 2.0), (APR, -INF)) == 1
    assert collect_rows(table.read([None])) == initial_rows
    assert collect_rows(table.read().orderBy("id"), "month", "volume") == [
        (None, None),
        (APR, None),
    ]


def test_insert_prunes_partitions_not_in_batch(spark, tmp_path):
    table = Table(spark, replace(VOLUMES, partitioned=True), tmp_path)
    _insert(table, (MAR, 1.0), (APR, 2.0))
    # Deliberately corrupt the March partition so that any read of it fails.
    for file in tmp_path.glob(f"*/month={MAR}/*.parquet"):
        file.write_bytes(b"not parquet")
    assert _insert(table, (APR, 3.0), (MAY, 4.0)) == 1


def test_small_batch_does_not_shuffle_unrelated_existing_keys(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, TableSpec("keys", {"key": "bigint"}, ("key",)), tmp_path)
    table.append(spark.range(200_000).select(F.xxhash64("id").alias("key")))
    plans = []
    monkeypatch.setattr(Table, "append", lambda _, df: plans.append(get_final_plan(df)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        table.insert_absent(spark.range(-1, 1).select(F.xxhash64("id").alias("key")))
    semi_join_plan = plans[0][plans[0].index("LeftSemi") :]
    assert (
        "LeftSemi, BuildRight" in semi_join_plan
        and "Exchange hashpartitioning" not in semi_join_plan
    )


def test_large_batch_with_few_existing_keys_is_not_shuffled(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, TableSpec("keys", {"key": "bigint"}, ("key",)), tmp_path)
    key = F.when(F.col("id") != 0, F.xxhash64("id")).alias("key")
    table.append(spark.range(-200_000, 5).select(key))
    plans, original_append = [], table.append
    monkeypatch.setattr(
        table,
        "append",
        lambda df: plans.append(get_final_plan(df)) or original_append(df),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert table.insert_absent(spark.range(200_000).select(key)) == 199_995
    assert "Exchange hashpartitioning" not in plans[0]
    assert table.read().count() == table.read().distinct().count() == 400_000


def test_ids_stay_unique_after_unconfirmed_write(spark, tmp_path, monkeypatch):
    table = Table(spark, VOLUMES, tmp_path)
    original_revise_note = Folder.revise_note
    _insert(table, (MAR, 1.0))
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder, "revise_note", lambda *args: args[-1] or original_revise_note(*args)
        )
        _insert(table, (APR, 2.0))
    _insert(table, (MAY, 3.0))
    ids = [row_id for (row_id,) in collect_rows(table.read().orderBy("month"), "id")]
    assert ids[0] < ids[1] < ids[2] < table.next_id()


@pytest.mark.parametrize("numbering", [None, number_all])
def test_write_task_retries_do_not_duplicate_rows_ids_or_counts(
    spark, tmp_path, numbering
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    spec = TableSpec(
        "keys", {"id": "bigint", "key": "bigint"}, ("key",), id_column="id"
    )
    table = Table(spark, replace(spec, numbering=numbering), tmp_path)
    df = (
        spark.range(60_000, numPartitions=3)
        .toDF("key")
        .mapInArrow(fail_once, "key bigint")
    )
    assert table.insert_absent(df) == 60_000
    counts_df = table.read().agg(
        F.count("*"), F.count_distinct("id"), F.count_distinct("key")
    )
    assert_rows_equal(counts_df, [(60_000,) * 3])


def _upsert_rows(table, *rows):
    table.upsert(create_df(table.spark, "month date, bank string, volume double", rows))


def test_snapshot_rewrites_only_changed_partitions(spark, tmp_path):
    table = SnapshotTable(spark, REVISED, tmp_path)
    assert table.read().count() == 0
    _upsert_rows(table, (MAR, "a", 1.0), (APR, "a", 2.0), (APR, "b", 3.0))
    previous_snapshot_df = table.read()
    _upsert_rows(table, (APR, "a", None), (MAY, "c", 4.0))
    _upsert_rows(table)
    assert_rows_equal(
        table.read(),
        [(MAR, "a", 1.0), (APR, "a", None), (APR, "b", 3.0), (MAY, "c", 4.0)],
    )
    assert f"snapshot=1/month={MAR}" in table.current_folders()
    assert previous_snapshot_df.count() == 3

    table.replace_groups(
        table.read().limit(0), create_df(spark, "month date", [(APR,)])
    )
    assert_rows_equal(table.read(), [(MAR, "a", 1.0), (MAY, "c", 4.0)])


def test_layers_are_compacted_and_superseded_snapshots_expire(spark, tmp_path):
    _upsert_rows(SnapshotTable(spark, REVISED, tmp_path), (APR, "a", 0.0))
    table = SnapshotTable(spark, REVISED, tmp_path, max_layers=2)
    march_rows = [(MAR, str(i), 0.0) for i in range(5000)]
    _upsert_rows(table, *march_rows)
    table.replace_groups(
        create_df(spark, "month date, bank string, volume double", [(APR, "b", 1.0)]),
        create_df(
            spark, "month date, bank string", [(MAR, "0"), (APR, "a"), (APR, "b")]
        ),
    )
    _upsert_rows(table, (MAR, "1", 2.0), (APR, "b", 2.0))
    # March's large base layer is not rewritten; the small April partition is fully compacted.
    assert set(table.current_folders()) == {
        f"snapshot={snapshot_id}/month={period}"
        for snapshot_id, period in [(2, MAR), (5, MAR), (5, APR)]
    }

    table.expire(versions_kept=1)
    assert table.superseded_snapshots(versions_kept=1) == ["snapshot=1"]
    assert sorted(table.folder.names()) == ["snapshot=1", "snapshot=2", "snapshot=5"]
    assert_rows_equal(table.read(), [*march_rows[2:], (MAR, "1", 2.0), (APR, "b", 2.0)])


def test_interrupted_write_leaves_snapshot_intact(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, REVISED, tmp_path)
    _upsert_rows(table, (MAR, "a", 1.0), (MAR, "b", 2.0))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("volume", F.raise_error("made-up failure"))
        )
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_note", lambda *_: None)
        _upsert_rows(table, (MAR, "a", 5.0))
    assert_rows_equal(table.read(), [(MAR, "a", 1.0), (MAR, "b", 2.0)])
    _upsert_rows(table, (MAR, "a", 5.0))
    assert_rows_equal(table.read(), [(MAR, "a", 5.0), (MAR, "b", 2.0)])


def test_csv_preserves_special_characters_and_writes_nan_as_null(spark, tmp_path):
    names = ['say "hi", ok', "two\nlines", "cr\rlf\r\nend", " pad ", "back\\"]
    names += ["#1 Bánk", "null", None]
    schema = "name string, month date, volume double"
    df = create_df(spark, schema, [(name, APR, NAN) for name in names]).coalesce(1)
    write_csv(df.union(df), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_rows_equal(
        read_csv(spark, str(tmp_path), schema), [(name, APR, None) for name in names]
    )
    (part_file,) = Path(current_export(spark, str(tmp_path))).glob("*.csv")
    assert part_file.read_text("utf-8").startswith(
        'name,month,volume\n"say ""hi"", ok",2024-04-01,\n'
    )


def test_csv_writes_large_numbers_in_decimal_notation_without_precision_loss(
    spark, tmp_path
):
    formatted_values = [
        "-0.25",
        "9999999.0",
        "10000000.0",
        "-70598684.82",
        "12345678.12345679",
        "1.0E300",
    ]
    rows = [(float(text),) for text in formatted_values]
    write_csv(create_df(spark, "value double", rows).coalesce(1), str(tmp_path))
    (part_file,) = Path(current_export(spark, str(tmp_path))).glob("*.csv")
    assert part_file.read_text().split() == ["value", *formatted_values]
    assert collect_rows(read_csv(spark, str(tmp_path), "value double")) == rows


def _parts(export_dir: Path) -> list[tuple[str, bytes]]:
    part_files = export_dir.rglob("*.csv")
    return sorted(
        (str(file.parent.relative_to(export_dir)), file.read_bytes())
        for file in part_files
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_direct_partition_writes_match_spark_writer(
    spark, tmp_path, monkeypatch, copies
):
    # Synthetic names that need quoting in CSV or escaping in partition directory names.
    names = ['say "hi", ok', "two\r\nlines", " pad ", "../a=b%\\", "#1 Bánk", "", None]
    volumes = [(MAY, 1e7), (None, NAN), (APR, None)]
    rows = [
        (network, name, name, *entry)
        for network in (-1, None)
        for name in names
        for entry in volumes
    ]
    schema = "network bigint, bank string, name string, month date, volume double"
    df = create_df(spark, schema, rows * copies).coalesce(1)

    def export(name: str) -> Path:
        write_csv(df, str(tmp_path / name), ["bank", "network"], ["month"])
        return Path(current_export(spark, str(tmp_path / name)))

    def fail_to_open(_):
        raise OSError("made-up failure")

    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        direct_dir = export("by tasks")
    monkeypatch.setattr("paytally.storage.csv.open_location", fail_to_open)
    spark_writer_dir = export("by Spark")
    assert _parts(direct_dir) == _parts(spark_writer_dir) and bool(
        _parts(direct_dir)
    ) == bool(copies)
    assert (spark_writer_dir / "_SUCCESS").exists() and not (
        direct_dir / "_SUCCESS"
    ).exists()


def test_task_retry_during_partitioned_export_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def fail_once(name: str, value: str) -> str:
        if value == "5" and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return f"{name}={value}"

    monkeypatch.setattr("paytally.storage.csv._partition_folder", fail_once)
    df = spark.range(100, numPartitions=2).withColumn("network", F.col("id") % 10)
    write_csv(df, str(tmp_path), ["network"])
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), collect_rows(df))


@pytest.mark.parametrize("foreign", ["budget.xlsx", "_notes.txt", "id=1/budget.csv"])
def test_unrelated_file_among_many_exports_blocks_next_export(spark, tmp_path, foreign):
    write_files(
        tmp_path,
        {f"export={n}/part-0-x.csv": "" for n in range(1, 3001)} | {foreign: "x"},
    )
    with pytest.raises(FileExistsError, match=Path(foreign).parts[0]):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / foreign).read_text() == "x"


def test_export_preserves_existing_files_and_failure_keeps_previous_export_current(
    spark, tmp_path
):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_export(spark, location)
    write_csv(spark.range(1), location)
    write_files(tmp_path, {"export=1/_notes.txt": "kept by hand"})
    initial_files = set(tmp_path.rglob("*"))

    with pytest.raises(PySparkException):
        write_csv(
            spark.range(1).select(F.raise_error("made-up failure").cast("long")),
            location,
        )
    assert_rows_equal(read_csv(spark, location, "id bigint"), [(0,)])
    assert superseded_exports(spark, location) == []

    write_csv(spark.range(5, 7), location)
    assert_rows_equal(read_csv(spark, location, "id bigint"), [(5,), (6,)])
    assert f"{location}/export=1" in superseded_exports(spark, location)
    assert initial_files <= set(tmp_path.rglob("*"))


def test_temporary_stages_use_checkpoint_dir_and_are_cleaned_up(spark):
    retained_df = stage(spark.range(2))
    with temporary_stages():
        (staged_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_df.count() == 3 and file.exists()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        file.is_relative_to(checkpoint_dir.removeprefix("file:"))
        and not file.parent.exists()
    )
    assert retained_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
