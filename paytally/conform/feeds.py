"""Extract monthly rows from each network's selected CSV feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.conform.rules import FEED, FEED_FORMATS
from paytally.functions.months import DAY_FORMAT, parse_date, matches_any_format
from paytally.functions.text import first_match, strip
from paytally.operators.headers import get_cell
from paytally.operators.networks import find_missing_networks, filter_by_networks
from paytally.operators.selection import first_per_key
from paytally.operators.skew import lookup_join
from paytally.schemas import FILE_KEY, MONTH_KEY
from paytally.sources.decoding import UNREADABLE
from paytally.sources.feeds import select_feeds, parse_feed_records, validate_feeds
from paytally.storage.scratch import stage


def _parse_feed_records(selected_feeds: DataFrame) -> DataFrame:
    """Parse each record's ``date`` and metrics.

    ``forms`` is a bitmask of the formats that match the month label, or null if the label is blank.
    """
    month_label = get_cell("month")
    records_df = (
        parse_feed_records(selected_feeds, FEED.map_header)
        .withColumnRenamed("fields", "cells")
        .withColumns(FEED.positions("header"))
        .withColumn("date", parse_date(month_label, FEED_FORMATS))
    )
    format_bits = sum(
        matches_any_format(month_label, [fmt]).cast("int") * 2**n
        for n, fmt in enumerate(FEED_FORMATS)
    )
    format_mask = (
        F.when(F.isnotnull("date"), format_bits)
        .when(strip(month_label) != "", 0)
        .alias("forms")
    )
    metric_cols = FEED.parse_figures()
    return records_df.select(
        "network_id", "record_no", "month_at", "date", format_mask, *metric_cols
    )


def extract_feed_rows(feeds: DataFrame) -> DataFrame:
    """Return the selected feeds' records that have a valid date, keeping duplicate months.

    A feed is valid only if a single date format matches all of its month labels.
    """
    parsed_df = stage(_parse_feed_records(select_feeds(feeds)))
    common_mask = F.bit_and("forms")
    feed_format = first_match(
        (common_mask.bitwiseAND(2**n) > 0, fmt) for n, fmt in enumerate(FEED_FORMATS)
    )
    valid_feeds_df = (
        parsed_df.groupBy("network_id")
        .agg(feed_format.alias("form"))
        .dropna(subset="form")
    )
    records_df = lookup_join(
        parsed_df.dropna(subset="date"), valid_feeds_df, ["network_id"]
    )
    month = F.when(F.col("form") == DAY_FORMAT, F.col("date")).otherwise(
        F.trunc("date", "month")
    )
    return records_df.select(
        "network_id", "record_no", month.alias("month"), *FEED.figures
    )


def rejected_feeds(feeds: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Return file count, selected file and ``reason`` for networks missing from ``feed_rows``."""
    feeds = stage(
        filter_by_networks(
            feeds, stage(find_missing_networks(feeds, feed_rows, "no_rows"))
        )
    )
    validated_df = validate_feeds(feeds)
    networks_df = validated_df.groupBy("network_id").agg(
        F.count("*").alias("files"),
        *(
            F.max(F.when(validated_df.chosen, validated_df[name])).alias(name)
            for name in ("path", "data_rows")
        ),
    )
    selected_df = feeds.join(validated_df.filter("chosen"), list(FILE_KEY), "left_semi")
    label_stats_df = (
        _parse_feed_records(selected_df)
        .groupBy("network_id")
        .agg(F.max("month_at").alias("month_at"), F.count("forms").alias("labels"))
    )
    rejection_rules = [
        (F.isnull("path"), "no_source"),
        (F.isnull("data_rows"), UNREADABLE),
        (F.col("data_rows") == 0, "no_rows"),
        (F.col("month_at") < 0, "no_month_column"),
        (F.col("labels") == 0, "no_labels"),
    ]
    reason = first_match(rejection_rules).otherwise("no_month_form").alias("reason")
    return networks_df.join(label_stats_df, "network_id", "left").select(
        *networks_df.columns, reason
    )


def build_feed_series(feed_rows: DataFrame) -> DataFrame:
    """Keep the first :func:`extract_feed_rows` record per network and calendar month."""
    monthly_df = feed_rows.withColumn("month", F.trunc("month", "month"))
    return first_per_key(monthly_df, MONTH_KEY, ["record_no"]).drop("record_no")
