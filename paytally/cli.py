"""Load, export and query payment-network statistics on Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from paytally.conform.deliveries import bank_rows
from paytally.marts.flat import FlatMart
from paytally.marts.mart import NoMonthlyData
from paytally.marts.star import StarMart
from paytally.models.bank_type import reclassify_banks
from paytally.models.breach import score_next_month
from paytally.models.store import MODEL_DIR_SETTING
from paytally.plans import star_load
from paytally.plans.dashboard import FAILED, export_relations, refresh_dashboard
from paytally.plans.feeds import load_feeds, normalise_feeds
from paytally.plans.flat_load import load_flat, load_flat_from_folder
from paytally.plans.increments import load_flat_from_deliveries
from paytally.plans.named_files import load_named_files
from paytally.quality.audit import next_run_number
from paytally.queries import (
    banks,
    dashboard,
    increments,
    ingestion,
    loads,
    models,
    quality,
    star,
)
from paytally.session import build_session, temporary_settings
from paytally.sources.feeds import read_feeds
from paytally.sources.tables import read_table, read_table_stream
from paytally.storage.scratch import stage
from paytally.streaming.arrivals import ArrivalMonitor
from paytally.streaming.ingest import BankIngest, WorkbookIngest
from paytally.streaming.matching import ReturnMatcher
from paytally.streaming.views import LiveFySummary, LiveGrowth, LiveMarketShare

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

MARTS = {"flat": FlatMart, "star": StarMart}

ROW_STREAMS = {
    job.name: (job, tables)
    for job, *tables in (
        (BankIngest, "bank_quality"),
        (LiveFySummary, "monthly_figures"),
        (LiveGrowth, "monthly_figures"),
        (LiveMarketShare, "bank_quality"),
        (ArrivalMonitor, "bank_quality"),
        (ReturnMatcher, "bank_quality", "bank_flows"),
    )
}

QUERIES = {
    name: function
    for module in (
        ingestion,
        loads,
        increments,
        star,
        dashboard,
        banks,
        quality,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _build_sheet_options(mart: FlatMart, args: Namespace) -> dict:
    return {
        "guess_months": args.guess_months,
        "not_banks": args.not_banks,
        "acronyms": _read_optional_table(mart.spark, args.acronyms),
        "audit_run": next_run_number(mart.audit) if args.audit else None,
    }


def _stage_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    return stage(
        read_feeds(spark, args.input, _read_optional_table(spark, args.downloads))
    )


def _report_exports(statuses: Mapping[str, str]) -> int:
    for relation, status in statuses.items():
        log.info("%s: %s", relation, status)
    return int(FAILED in statuses.values())


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create a mart's tables and views without loading anything."""
    mart = MARTS[args.kind](spark, args.mart, args.database).create()
    log.info("the %s mart is published as database %s", mart.kind, mart.database)


def _load_flat(spark: SparkSession, args: Namespace) -> None:
    """Add new months and bank rows to the flat mart."""
    mart = FlatMart(spark, args.mart, args.database)
    options = _build_sheet_options(mart, args)
    if args.source == "workbooks":
        load_flat_from_folder(mart, args.input, **options)
    elif args.source == "sheet-rows":
        load_flat(mart, read_table(spark, args.input, "sheet_rows"), **options)
    elif args.source == "feed":
        load_feeds(_stage_feeds(spark, args), flat=mart)
    else:
        table_names = ("monthly_figures", "bank_quality")
        load_flat_from_deliveries(
            mart, *(read_table(spark, args.input, name) for name in table_names)
        )
    mart.log_profile()


def _load_star(spark: SparkSession, args: Namespace) -> None:
    """Add new dimension rows and facts to the star mart."""
    mart = StarMart(spark, args.mart, args.database)
    known_banks_df = _read_optional_table(spark, args.known_banks)

    def read_input(name: str) -> DataFrame:
        return read_table(spark, args.input, name)

    if args.file:
        pages_df = _read_optional_table(spark, args.report_pages)
        outcomes_df = load_named_files(
            mart, args.input, args.file, known_banks_df, pages_df
        )
        outcomes_df.show(len(args.file), truncate=False)
    elif args.source == "workbooks":
        star_load.load_star_from_folder(mart, args.input, known_banks_df)
    elif args.source == "sheet-rows":
        star_load.load_star_from_workbooks(
            mart, read_input("sheet_rows"), known_banks_df
        )
    elif args.source == "report-pages":
        star_load.load_star_from_reports(mart, read_input("report_pages"))
    elif args.source == "feed":
        load_feeds(_stage_feeds(spark, args), star=mart)
    else:
        star_load.load_star_from_deliveries(
            mart,
            read_input("monthly_figures"),
            read_input("bank_flows"),
            known_banks_df,
        )
    mart.log_profile()


def _normalise_feed(spark: SparkSession, args: Namespace) -> None:
    """Write each network's downloaded CSV feed in canonical form."""
    normalise_feeds(
        spark, args.input, args.output, _read_optional_table(spark, args.downloads)
    )


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export a mart's tables and views as CSV, in place of the last export."""
    mart = MARTS[args.kind](spark, args.mart, args.database)
    if not mart.exists():
        log.error("there is no %s mart at %s", mart.kind, mart.root)
        return 1
    return _report_exports(export_relations(mart.create(), args.output, args.relation))


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> int:
    """Load folders of workbooks into the flat mart and export it."""
    mart = FlatMart(spark, args.mart, args.database)
    options = _build_sheet_options(mart, args)
    return _report_exports(refresh_dashboard(mart, args.input, args.output, **options))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on landing workbooks, or on Parquet files in <input>/<table>/."""
    if args.job == WorkbookIngest.name:
        job = WorkbookIngest(spark, args.output, args.input)
        streams = []
    else:
        job_class, table_names = ROW_STREAMS[args.job]
        job = job_class(spark, args.output)
        streams = [
            read_table_stream(spark, f"{args.input}/{name}", name)
            for name in table_names
        ]
    if args.every:
        job.start(*streams, every=args.every).awaitTermination()
    else:
        job.catch_up(*streams)


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    with temporary_settings(
        spark, {MODEL_DIR_SETTING: args.models} if args.models else {}
    ):
        _save_or_show(QUERIES[args.name](spark, args.input), args.save)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Classify the stored banks, or predict next month's breaches, with a saved model."""
    if args.what == "bank-type":
        table_names = ("stored_banks", "known_banks", "bank_labels")
        scored_df = reclassify_banks(
            args.model, *(read_table(spark, args.input, name) for name in table_names)
        )
    else:
        rates_df = bank_rows(read_table(spark, args.input, "bank_quality"), ["td_pct"])
        scored_df = score_next_month(args.model, rates_df)
    _save_or_show(scored_df, args.save)


def _build_parser() -> ArgumentParser:
    input_opts, output_opts, mart_opts, kind_opts, feed_opts, sheet_opts = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    input_opts.add_argument(
        "--input", required=True, help="folder of networks' files or of tables"
    )
    output_opts.add_argument("--output", required=True, help="folder to write to")
    mart_opts.add_argument("--mart", required=True, help="folder that holds the mart")
    mart_opts.add_argument(
        "--database", help="SQL database name; by default derived from the folder"
    )
    kind_opts.add_argument("--kind", choices=MARTS, default="flat")
    feed_opts.add_argument(
        "--downloads", help="Parquet log of where and when feeds were fetched"
    )
    sheet_opts.add_argument(
        "--guess-months", action="store_true", help="recover free-form labels"
    )
    sheet_opts.add_argument(
        "--not-banks", nargs="+", default=(), help="footer names, such as Total"
    )
    sheet_opts.add_argument(
        "--acronyms", help="Parquet table of network_id and acronym"
    )
    sheet_opts.add_argument(
        "--audit", action="store_true", help="record what became of every row"
    )

    parser = ArgumentParser(prog="paytally", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create", _create, mart_opts, kind_opts)
    add_command("normalise-feed", _normalise_feed, input_opts, output_opts, feed_opts)
    add_command(
        "refresh-dashboard",
        _refresh_dashboard,
        input_opts,
        mart_opts,
        output_opts,
        sheet_opts,
    )

    sources = ["workbooks", "sheet-rows", "feed", "deliveries"]
    flat_parser = add_command(
        "load-flat", _load_flat, input_opts, mart_opts, feed_opts, sheet_opts
    )
    flat_parser.add_argument("--source", choices=sources, default="workbooks")

    star_parser = add_command("load-star", _load_star, input_opts, mart_opts, feed_opts)
    star_parser.add_argument(
        "--source", choices=[*sources, "report-pages"], default="workbooks"
    )
    star_parser.add_argument(
        "--file", nargs="+", help="load only these, as <network_id>/<path>"
    )
    star_parser.add_argument(
        "--report-pages", help="Parquet table of the named reports' pages"
    )
    star_parser.add_argument(
        "--known-banks", help="Parquet table of bank_name and bank_type"
    )

    export_parser = add_command("export", _export, mart_opts, kind_opts, output_opts)
    export_parser.add_argument(
        "--relation", nargs="+", default=(), help="export only these"
    )

    stream_parser = add_command("stream", _stream, input_opts, output_opts)
    stream_parser.add_argument("job", choices=[WorkbookIngest.name, *ROW_STREAMS])
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    save_opts = ArgumentParser(add_help=False)
    save_opts.add_argument(
        "--save", help="new Parquet folder for the result; else its top is shown"
    )
    score_parser = add_command("score", _score, input_opts, save_opts)
    score_parser.add_argument("what", choices=["bank-type", "decline-breach"])
    score_parser.add_argument(
        "--model", required=True, help="folder of a model that a query saved"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "--models", help="folder that keeps trained models; else the warehouse"
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in QUERIES.items():
        summary = inspect.getdoc(function).partition("\n")[0]
        query_subparsers.add_parser(
            name,
            help=summary,
            description=function.__doc__,
            parents=[input_opts, save_opts],
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paytally").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.local_cores), args) or 0
    except NoMonthlyData as error:
        log.error("%s", error)
        return 1
