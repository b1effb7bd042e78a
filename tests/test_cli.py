"""End-to-end tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from paytally.cli import main
from paytally.marts.flat import FlatMart
from paytally.marts.star import StarMart
from paytally.models.store import load_holdout_metrics
from tests.files import YEARLY_HEADER, build_workbook, write_files
from tests.support import create_df, month, collect_rows, table


def test_create_load_and_export(spark, tmp_path, caplog):
    member_rows = [["ZIP Remitter Banks", "Volume"], ["Alpha", "2"], ["Total", "2"]]
    files = {
        "1/a.xlsx": build_workbook(Sheet1=[YEARLY_HEADER, ["Sept'23", "4", "2", "30"]]),
        "1/bank/a.xlsx": build_workbook(Members=member_rows),
    }
    input_dir = write_files(tmp_path / "in", files)
    mart_dir = str(tmp_path / "m")
    output_dir = tmp_path / "csv"
    export_args = [
        "export",
        "--mart",
        mart_dir,
        "--output",
        str(output_dir),
        "--relation",
        "fy_summary",
    ]
    assert main(export_args) == 1 and not output_dir.exists()
    assert main(["create", "--mart", mart_dir]) == 0
    assert FlatMart(spark, mart_dir).relation("fy_summary").count() == 0

    load_args = ["load-flat", "--input", input_dir, "--mart", mart_dir]
    assert main(load_args) == 1
    create_df(spark, "network_id bigint, acronym string", [(1, "Zip")]).write.parquet(
        f"{tmp_path}/own"
    )
    options = [
        "--guess-months",
        "--audit",
        f"--acronyms={tmp_path}/own",
        "--not-banks",
        "total",
    ]
    assert main([*load_args, *options]) == 0
    assert (
        collect_rows(FlatMart(spark, mart_dir).audit.read(), "run", "inserted")
        == [(1, 1)] * 2
    )
    assert "monthly_rows 1, bank_rows 1" in caplog.text
    assert main(export_args) == 0
    (part_file,) = output_dir.glob("*/export=1/*.csv")
    assert part_file.read_text().splitlines()[1] == "1,FY2023-24,2024,2.0,30.0,150.0,4"


def test_load_star_from_feed_source(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path / "in", {"1/backup/a.csv": "Month,Volume\nApr-23,5"}
    )
    mart_dir = str(tmp_path / "mart")
    assert (
        main(
            ["load-star", "--source", "feed", "--input", input_dir, "--mart", mart_dir]
        )
        == 0
    )
    assert collect_rows(
        StarMart(spark, mart_dir).relation("monthly_overview"), "total_vol_mn"
    ) == [(5.0,)]
    assert "fact_transactions 1" in caplog.text


def test_stream_loads_flat_mart_and_terminates(spark, tmp_path):
    table(spark, "bank_quality", [{"bank_name": "Alpha"}]).write.parquet(
        f"{tmp_path}/bank_quality"
    )
    assert (
        main(
            ["stream", "banks", "--input", str(tmp_path), "--output", f"{tmp_path}/job"]
        )
        == 0
    )
    banks_df = FlatMart(spark, f"{tmp_path}/job").create().relation("bank_performance")
    assert collect_rows(banks_df, "id", "bank_name") == [(1, "Alpha")]


def test_query_saves_its_result(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "missing_months",
                "--input",
                data_dir,
                "--save",
                f"{tmp_path}/gaps",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/gaps").count() > 0


def test_saved_models_score_in_separate_process(spark, data_dir, tmp_path):
    for name in ("learn_bank_type", "predict_decline_breach"):
        assert (
            main(["query", "--models", f"{tmp_path}/models", name, "--input", data_dir])
            == 0
        )
    model_paths = {path.parent.name: str(path) for path in tmp_path.glob("models/*/*")}
    assert load_holdout_metrics(spark, model_paths["bank-type"])["accuracy"] >= 0.8
    assert (
        load_holdout_metrics(spark, model_paths["decline-breach"])[
            "mean_squared_errors"
        ]["model"]
        < 0.2
    )

    commands = [
        ["--local-cores=2", "score", name, f"--model={path}", f"--input={data_dir}"]
        + [f"--save={tmp_path / name}"]
        for name, path in model_paths.items()
    ]
    script = f"from paytally.cli import main; assert not any(map(main, {commands}))"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    assert "model" in pq.read_table(tmp_path / "bank-type")["source"].to_pylist()
    breach_scores = pq.read_table(tmp_path / "decline-breach").to_pydict()
    assert max(breach_scores["report_month"]) == month("2025-09")
    assert (
        0
        <= min(breach_scores["probability"])
        < 0.5
        < max(breach_scores["probability"])
        <= 1
    )
