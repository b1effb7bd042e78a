"""The star mart's three views, each exposed as both a catalog view and a DataFrame function.

The date and payment type dimensions are bounded in size and broadcast; the bank dimension is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_LABELLED_FACTS = """
    SELECT /*+ BROADCAST(months, types) */ *
    FROM {fact_transactions}
    JOIN {dim_date} AS months USING (date_id)
    JOIN {dim_payment_type} AS types USING (ptype_id)
"""
_MONTH_COLUMNS = "network_id, month, month_name, fy, fy_num, fy_month"

MONTHLY_OVERVIEW = f"""
    SELECT {_MONTH_COLUMNS}, volume_mn AS total_vol_mn, value_cr AS total_val_cr, banks_live
    FROM ({_LABELLED_FACTS}) WHERE type_name = 'Total'
"""

_OVERVIEW_OF_ALL_TYPES = f"""
    SELECT {_MONTH_COLUMNS}, sum(volume_mn) AS total_vol_mn, sum(value_cr) AS total_val_cr,
           max(banks_live) AS banks_live
    FROM ({_LABELLED_FACTS}) GROUP BY ALL
"""

PAYMENT_TYPE_SPLIT = f"""
    SELECT network_id, month, type_name, volume_mn, value_cr FROM ({_LABELLED_FACTS})
"""

BANK_TOTALS = """
    SELECT network_id, bank_name, bank_type, remitter_total, beneficiary_total
    FROM (
        SELECT network_id, bank_id, try_sum(remitter_vol) AS remitter_total,
               try_sum(beneficiary_vol) AS beneficiary_total
        FROM {fact_bank_performance} GROUP BY ALL)
    JOIN {dim_bank} USING (bank_id)
"""


def monthly_overview(
    facts: DataFrame, dim_date: DataFrame, dim_type: DataFrame, all_types: bool = False
) -> DataFrame:
    """Return volume, value and live bank count per network and month.

    P2P and P2M are already included in Total, so ``all_types=True`` double-counts their payments.
    """
    query = _OVERVIEW_OF_ALL_TYPES if all_types else MONTHLY_OVERVIEW
    return facts.sparkSession.sql(
        query, fact_transactions=facts, dim_date=dim_date, dim_payment_type=dim_type
    )


def payment_type_split(
    facts: DataFrame, dim_date: DataFrame, dim_type: DataFrame
) -> DataFrame:
    """Return transaction facts with dimension ids resolved to month and payment type name."""
    return facts.sparkSession.sql(
        PAYMENT_TYPE_SPLIT,
        fact_transactions=facts,
        dim_date=dim_date,
        dim_payment_type=dim_type,
    )


def bank_totals(facts: DataFrame, dim_bank: DataFrame) -> DataFrame:
    """Sum all-time remitter and beneficiary volume by network and bank; null on bigint overflow."""
    return facts.sparkSession.sql(
        BANK_TOTALS, fact_bank_performance=facts, dim_bank=dim_bank
    )
