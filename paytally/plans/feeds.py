"""Normalise downloaded CSV feeds and load them into the marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.conform.feeds import extract_feed_rows, build_feed_series, rejected_feeds
from paytally.functions.calendar import calendar_columns
from paytally.functions.numbers import exact_sum
from paytally.marts.flat import FlatMart
from paytally.marts.mart import require_months
from paytally.marts.star import StarMart
from paytally.operators.networks import find_missing_networks
from paytally.quality.alerts import log_findings
from paytally.schemas import TOTAL_METRICS
from paytally.sources.feeds import (
    explode_feed_fields,
    read_feeds,
    find_unreadable_feeds,
)
from paytally.storage.csv import write_csv
from paytally.storage.scratch import stage

log = logging.getLogger(__name__)


def scan_feeds(spark: SparkSession, input_root: str) -> DataFrame:
    """Read all networks' CSV files into one row per field, warning about unreadable files."""
    feeds_df = stage(read_feeds(spark, input_root))
    log_findings(find_unreadable_feeds(feeds_df), "unreadable feeds")
    return explode_feed_fields(feeds_df)


def normalise_feeds(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    downloads_df: DataFrame | None = None,
) -> DataFrame:
    """Write each network's selected feed in canonical form and return the rows.

    ``<output_root>/monthly/export=<n>/network_id=<id>/`` gets one CSV file sorted by month, and
    ``<output_root>/skipped/export=<n>/`` lists the networks without a usable feed. Both supersede
    the previous run's output. See ``read_feeds`` for the input layout and the download log.
    """
    feeds_df = stage(read_feeds(spark, input_root, downloads_df))
    records_df = stage(extract_feed_rows(feeds_df))
    skipped_df = find_missing_networks(feeds_df, records_df, "no_usable_feed")
    # Each network produces one file, no larger than its source. Write cost depends on file count
    # rather than size, so set the partition count explicitly to prevent coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    canonical_df = records_df.repartition(num_partitions, "network_id").select(
        "network_id", *TOTAL_METRICS, "month"
    )
    sort_cols = ["month", "record_no"]
    stats, *_ = run_concurrently(
        spark,
        lambda: records_df.agg(F.count("*"), F.min("month"), F.max("month")).first(),
        lambda: write_csv(
            canonical_df, f"{output_root}/monthly", ["network_id"], sort_cols
        ),
        lambda: write_csv(skipped_df, f"{output_root}/skipped"),
        lambda: log_findings(skipped_df, "networks without a usable feed"),
    )
    log.info("normalised %d rows, from %s to %s", *stats)
    return records_df


def load_feeds(
    feeds_df: DataFrame, flat: FlatMart | None = None, star: StarMart | None = None
) -> DataFrame:
    """Insert the selected feeds' new months into the given marts and return all feed rows.

    Networks without a usable feed are recorded in each mart's ``skipped`` and, in more detail, in
    ``rejected_feeds``. ``feeds_df`` is read several times, so stage it if it comes from files.

    Raises:
        NoMonthlyData: If no network has a usable feed.
    """
    records_df = stage(extract_feed_rows(feeds_df))
    series_df = build_feed_series(records_df)

    def report_rejected_feeds() -> None:
        rejected_df = stage(rejected_feeds(feeds_df, records_df))
        for mart in filter(None, (flat, star)):
            mart.rejected_feeds.insert_absent(rejected_df)
            mart.report_skipped(rejected_df)

    loaders = []
    if flat:
        monthly_df = series_df.withColumns(calendar_columns())
        loaders.append(lambda: flat.create().monthly.insert_absent(monthly_df))
    if star:
        loaders.append(lambda: star.create().load(series_df))

    def load_marts() -> None:
        require_months(records_df)
        run_concurrently(feeds_df.sparkSession, *loaders)

    run_concurrently(feeds_df.sparkSession, load_marts, report_rejected_feeds)
    return records_df


def compare_marts(records_df: DataFrame, flat: FlatMart, star: StarMart) -> DataFrame:
    """Compare the marts' month counts and total volumes for each network with feed rows."""
    feed_counts_df = records_df.groupBy("network_id").agg(
        F.count("*").alias("feed_rows")
    )
    flat_stats_df = (
        flat.monthly.read()
        .groupBy("network_id")
        .agg(
            F.count("*").alias("flat_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            exact_sum("volume_mn").alias("flat_volume_mn"),
        )
    )
    star_stats_df = (
        star.relation("monthly_overview")
        .groupBy("network_id")
        .agg(
            F.count("*").alias("star_rows"),
            exact_sum("total_vol_mn").alias("star_volume_mn"),
        )
    )
    joined_df = feed_counts_df.join(flat_stats_df, "network_id", "left").join(
        star_stats_df, "network_id", "left"
    )
    return joined_df.select(
        "network_id",
        "feed_rows",
        "flat_rows",
        "star_rows",
        "first_month",
        "last_month",
        "flat_volume_mn",
        "star_volume_mn",
    )
