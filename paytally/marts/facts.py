"""The star schema's two fact tables: conformed rows with natural keys replaced by dimension ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.numbers import whole
from paytally.operators.skew import lookup_join
from paytally.schemas import MONTH_KEY, SPLITS, TOTAL_METRICS
from paytally.storage.tables import TableSpec

FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    {
        "txn_id": "bigint",
        "network_id": "bigint",
        "date_id": "bigint",
        "ptype_id": "bigint",
        **TOTAL_METRICS,
    },
    key=("network_id", "date_id", "ptype_id"),
    period="date_id",
    id_column="txn_id",
)

FACT_BANK_PERFORMANCE = TableSpec(
    "fact_bank_performance",
    {
        "perf_id": "bigint",
        "network_id": "bigint",
        "date_id": "bigint",
        "bank_id": "bigint",
        "remitter_vol": "bigint",
        "beneficiary_vol": "bigint",
        "remitter_val_cr": "double",
        "ben_val_cr": "double",
    },
    key=("network_id", "date_id", "bank_id"),
    period="date_id",
    partitioned=True,
    id_column="perf_id",
)


def unpivot_by_payment_type(series: DataFrame) -> DataFrame:
    """Unpivot each month into a Total row plus one row per split with a non-null volume.

    ``banks_live`` is only populated for Total rows. The split columns are optional in the input.
    """

    def build_struct(
        type_name: str, banks_live: Column, volume_col: str, value_col: str
    ) -> Column:
        return F.struct(
            F.lit(type_name).alias("type_name"),
            banks_live.alias("banks_live"),
            F.col(volume_col).alias("volume_mn"),
            F.col(value_col).alias("value_cr"),
        )

    structs = [build_struct("Total", F.col("banks_live"), "volume_mn", "value_cr")]
    for type_name, (volume_col, value_col) in SPLITS.items():
        if volume_col in series.columns:
            structs.append(
                build_struct(type_name, F.lit(None).cast("int"), volume_col, value_col)
            )
    unpivoted = series.select(*MONTH_KEY, F.inline(F.array(*structs)))
    return unpivoted.filter(
        (F.col("type_name") == "Total") | F.col("volume_mn").isNotNull()
    )


def _with_date_id(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    # dim_date has at most one row per calendar month, so it is always small enough to broadcast.
    return df.join(F.broadcast(dim_date.select("month", "date_id")), "month").drop(
        "month"
    )


def transaction_facts(
    series: DataFrame, dim_date: DataFrame, dim_type: DataFrame
) -> DataFrame:
    """Build one fact row per network, month and payment type. ``txn_id`` is assigned later."""
    type_ids = F.broadcast(dim_type.select("type_name", "ptype_id"))
    with_type_id = (
        unpivot_by_payment_type(series).join(type_ids, "type_name").drop("type_name")
    )
    return _with_date_id(with_type_id, dim_date)


def filter_valid_flows(flows: DataFrame, months: DataFrame) -> DataFrame:
    """Keep flows whose network and month appear in ``months``, and convert volumes to integers."""
    matched = lookup_join(flows, months.select(*MONTH_KEY), MONTH_KEY, "left_semi")
    volume_cols = ("remitter_vol", "beneficiary_vol")
    return matched.withColumns({name: whole(F.col(name)) for name in volume_cols})


def bank_facts(
    flows: DataFrame, months: DataFrame, dim_date: DataFrame, dim_bank: DataFrame
) -> DataFrame:
    """Build a fact row per flow from :func:`filter_valid_flows`. ``perf_id`` is assigned later."""
    with_date_id = _with_date_id(filter_valid_flows(flows, months), dim_date)
    bank_ids = dim_bank.select("bank_name", "bank_id")
    return lookup_join(with_date_id, bank_ids, ["bank_name"]).drop("bank_name")
