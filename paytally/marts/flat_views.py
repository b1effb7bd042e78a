"""The dashboard's three views of the flat mart.

Each is written once, in SQL, and serves both as a catalog view and as a DataFrame function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paytally.functions.calendar import calendar_columns
from paytally.functions.numbers import (
    to_millionths_sql,
    rounded_quotient_sql,
    rounded_total_sql,
    split_decimal_sql,
)
from paytally.operators.ranking import rank_and_total, rank_and_total_sql

_VOLUME = to_millionths_sql("volume_mn")
_SUMS = ", ".join(
    f"sum({decimal}) AS {name}, sum({rest}) AS {name}_rest"
    for name, (decimal, rest) in [
        ("vol", split_decimal_sql("volume_mn")),
        ("val", split_decimal_sql("value_cr")),
    ]
)

_FY_TOTALS = f"""
    SELECT network_id, fy, fy_num,
           {rounded_total_sql("vol", "vol_rest", 1)} AS total_vol_mn,
           {rounded_total_sql("val", "val_rest", 2)} AS total_val_cr,
           if(vol_rest = 0 AND val_rest = 0, {rounded_quotient_sql("10 * val", "vol")},
              round(10 * try_divide(val + val_rest, vol + vol_rest))) AS avg_ticket_inr,
           peak_banks_live
    FROM (
        SELECT network_id, fy, fy_num, {_SUMS}, max(banks_live) AS peak_banks_live
        FROM {{monthly}} GROUP BY ALL)
"""
FY_SUMMARY = f"{_FY_TOTALS} ORDER BY network_id, fy_num"

_GROWTH = f"""
    SELECT network_id, month, month_name, fy, fy_month, volume_mn, value_cr,
           round(try_divide(100 * (volume - previous), previous), 1) AS mom_growth_pct,
           round(try_divide(100 * (volume - year_ago), year_ago), 1) AS yoy_growth_pct,
           round(recent_mean / 1e6, 2) AS vol_3m_avg
    FROM (
        SELECT *, lag(volume) OVER series AS previous, lag(volume, 12) OVER series AS year_ago,
               avg(volume) OVER recent AS recent_mean
        FROM (SELECT *, {_VOLUME} AS volume FROM {{monthly}})
        WINDOW series AS (PARTITION BY network_id ORDER BY month),
               recent AS (PARTITION BY network_id ORDER BY month ROWS 2 PRECEDING))
"""
GROWTH_MOMENTUM = f"{_GROWTH} ORDER BY network_id, month"

MARKET_SHARE_METRICS = (
    "volume_mn",
    "approved_pct",
    "bd_pct",
    "td_pct",
    "reversal_success_pct",
)

_SHARE_COLUMNS = f"""
    * EXCEPT (rank, group_total),
    round(try_divide(100 * {_VOLUME}, {to_millionths_sql("group_total")}), 2) AS vol_share_pct,
    rank
"""

# The networks may be too many to broadcast their latest months, but a fixed number of buckets is
# not. No row before its bucket's earliest such month can count, so it goes before any shuffle.
_NETWORK_BUCKET = "(hash(network_id) & 65535)"

# DISTINCT drops nothing. It keeps the uses of ``latest`` alike, so that they share one join.
BANK_MARKET_SHARE = f"""
    WITH latest_months AS (
        SELECT network_id, max(report_month) AS report_month
        FROM {{bank_performance}} WHERE network_id IS NOT NULL GROUP BY ALL
    ), cutoffs AS (
        SELECT {_NETWORK_BUCKET} AS bucket, min(report_month) AS cutoff
        FROM latest_months GROUP BY ALL
    ), latest AS (
        SELECT /*+ BROADCAST(cutoffs) */
               DISTINCT network_id, bank_name, {", ".join(MARKET_SHARE_METRICS)}
        FROM {{bank_performance}}
        LEFT SEMI JOIN cutoffs ON {_NETWORK_BUCKET} = bucket AND report_month >= cutoff
        LEFT SEMI JOIN latest_months USING (network_id, report_month)
    )
    SELECT {_SHARE_COLUMNS} FROM ({rank_and_total_sql("latest", ["network_id"], "volume_mn")})
"""


def fy_summary(series: DataFrame, ordered: bool = True) -> DataFrame:
    """Volume, value, average ticket and peak banks live per network and fiscal year.

    The ticket comes from the unrounded totals. Partial years are kept.
    """
    query = FY_SUMMARY if ordered else _FY_TOTALS
    return series.sparkSession.sql(
        query, monthly=series.withColumns(calendar_columns())
    )


def growth_momentum(series: DataFrame, ordered: bool = True) -> DataFrame:
    """Volume growth over the previous row and the twelfth before, and a three-row average.

    Steps count rows, so they reach across gaps; ``analytics.networks`` has calendar growth.
    """
    query = GROWTH_MOMENTUM if ordered else _GROWTH
    return series.sparkSession.sql(
        query, monthly=series.withColumns(calendar_columns())
    )


def market_share(latest_banks: DataFrame) -> DataFrame:
    """Add ``vol_share_pct`` and ``rank`` to rows that hold one month of each network."""
    ranked = rank_and_total(latest_banks, ["network_id"], "volume_mn")
    return ranked.sparkSession.sql(
        f"SELECT {_SHARE_COLUMNS} FROM {{ranked}}", ranked=ranked
    )
