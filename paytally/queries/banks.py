"""Market share, reliability and name matching queries for member banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.analytics import banks, declines, market, names, sketches
from paytally.conform import deliveries
from paytally.conform.rules import MIN_NAME_LENGTH
from paytally.marts.flat_views import MARKET_SHARE_METRICS, market_share
from paytally.sources.tables import read_table
from paytally.storage.scratch import create_scratch_folder, stage


def _read_deliveries(
    spark: SparkSession, data_dir: str, keep_undated: bool = False
) -> DataFrame:
    return deliveries.clean_quality_deliveries(
        read_table(spark, data_dir, "bank_quality"), keep_undated
    )


def _rows(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    return deliveries.bank_rows(read_table(spark, data_dir, "bank_quality"), figures)


def _read_latest_bank_rows(
    spark: SparkSession, data_dir: str, *figures: str
) -> DataFrame:
    return deliveries.build_latest_bank_rows(
        read_table(spark, data_dir, "bank_quality"), figures
    )


def tidy_bank_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with a valid month and bank name, both normalised. Duplicates are kept."""
    return _read_deliveries(spark, data_dir)


def latest_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank rows for each network's latest report month, with all metrics."""
    return deliveries.build_latest_bank_rows(
        read_table(spark, data_dir, "bank_quality")
    )


def bank_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest month's banks by volume, with their market shares and quality rates."""
    return market_share(
        stage(
            _read_latest_bank_rows(spark, data_dir, *MARKET_SHARE_METRICS).drop(
                "report_month"
            )
        )
    )


def top_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten banks in each network's latest month, with share and cumulative share."""
    return market.top_banks(_read_latest_bank_rows(spark, data_dir, "volume_mn"))


def bank_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank count, volume and share by bank type in each network's latest month."""
    known_banks = read_table(spark, data_dir, "known_banks")
    return market.type_split(
        _read_latest_bank_rows(spark, data_dir, "volume_mn"), known_banks
    )


def bank_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate banks and volume across networks by fiscal year and bank type, with all subtotals."""
    known_banks = read_table(spark, data_dir, "known_banks")
    return market.type_rollup(_rows(spark, data_dir, "volume_mn"), known_banks)


def bank_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's monthly market share, rank and rank change."""
    return market.share_history(stage(_rows(spark, data_dir, "volume_mn")))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration of volume among banks for each network and month."""
    return market.concentration(_rows(spark, data_dir, "volume_mn"))


def bank_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank entries, re-entries and exits for each network and report month."""
    return market.entries_and_exits(_read_deliveries(spark, data_dir))


def approval_vs_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's volume-weighted approval and business decline rates over all months."""
    return banks.get_approval_and_decline_rates(
        _rows(spark, data_dir, "volume_mn", "approved_pct", "bd_pct")
    )


def bank_growth_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's monthly growth, yearly growth and three-month moving average."""
    return banks.growth_momentum(_rows(spark, data_dir, "volume_mn"))


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's reliability and its value sent and received, per fiscal year."""
    bank_flows = read_table(spark, data_dir, "bank_flows")
    flows = deliveries.build_flow_rows(
        bank_flows, ["remitter_val_cr", "ben_val_cr"], MIN_NAME_LENGTH
    )
    return banks.build_bank_scorecard(
        _rows(spark, data_dir, "volume_mn", "td_pct"), flows
    )


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more months with a technical decline rate above one percent."""
    return declines.find_breach_streaks(_rows(spark, data_dir, "td_pct"))


def decline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a bank's technical decline rate is far above its own baseline."""
    return declines.find_decline_outliers(_rows(spark, data_dir, "td_pct"))


def decline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical declines split into a bank's level, the month's effect and what remains."""
    return declines.median_polish(stage(_rows(spark, data_dir, "td_pct")))


def bank_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings that differ in case, punctuation or legal suffix to a canonical name."""
    return names.find_name_variants(
        _read_deliveries(spark, data_dir, keep_undated=True)
    )


def cluster_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each network's bank names by transitively linking single-character edits."""
    return names.name_clusters(_read_deliveries(spark, data_dir, keep_undated=True))


def approx_active_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct banks per month, fiscal year and overall from stored monthly sketches."""
    root = create_scratch_folder(spark, "sketches")
    sketch_table = sketches.store_bank_sketches(_read_deliveries(spark, data_dir), root)
    return sketches.estimate_active_banks(sketch_table.read())


def approx_decline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of decline rates across all banks in each month."""
    return sketches.estimate_decline_quantiles(
        _rows(spark, data_dir, "bd_pct", "td_pct")
    )
