"""Compare and filter DataFrames by ``network_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join


def _distinct_networks(df: DataFrame) -> DataFrame:
    return df.select("network_id").distinct()


def filter_by_networks(df: DataFrame, networks_df: DataFrame) -> DataFrame:
    """Return the rows whose ``network_id`` appears in ``networks_df``."""
    return lookup_join(df, _distinct_networks(networks_df), ["network_id"], "left_semi")


def find_missing_networks(
    expected_df: DataFrame, df: DataFrame, reason: str
) -> DataFrame:
    """Return the networks in ``expected_df`` missing from ``df``, tagged with ``reason``."""
    missing_df = _distinct_networks(expected_df).join(
        _distinct_networks(df), "network_id", "left_anti"
    )
    return missing_df.withColumn("reason", F.lit(reason))
