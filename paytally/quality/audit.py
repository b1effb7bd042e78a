"""Audit counts of the rows that a load inserted or skipped in each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join
from paytally.storage.tables import Table, TableSpec

_COUNTS = ("offered", "inserted", "already_stored", "restated", "repeated")

LOAD_AUDIT = TableSpec(
    "load_audit",
    {"run": "int", "network_id": "bigint", "table_name": "string"}
    | dict.fromkeys(_COUNTS, "bigint"),
    key=("run", "network_id", "table_name"),
    period="run",
)


def next_run_number(audit: Table) -> int:
    """Return the next audit run number, starting at 1."""
    return (audit.read().agg(F.max("run")).first()[0] or 0) + 1


def account_for(offered: DataFrame, table: Table, first_new_id: int) -> DataFrame:
    """Count the inserted, already stored and duplicate input rows per network after a load.

    ``restated`` counts the already stored rows whose input volume differs from the stored one.
    """
    spec = table.spec
    stored = table.matching(offered.select(*spec.key), spec.periods_of(offered)).select(
        *spec.key,
        (F.col(spec.id_column) >= first_new_id).alias("is_new"),
        F.col("volume_mn").alias("stored_volume"),
    )
    volume_differs = ~F.col("volume_mn").eqNullSafe(F.col("stored_volume"))
    key_counts = (
        lookup_join(offered, stored, spec.key)
        .groupBy(*spec.key, "is_new")
        .agg(F.count("*").alias("rows"), F.count_if(volume_differs).alias("differing"))
    )
    new_flag = F.col("is_new").cast("int")
    return key_counts.groupBy("network_id", F.lit(spec.name).alias("table_name")).agg(
        F.sum("rows").alias("offered"),
        F.sum(new_flag).alias("inserted"),
        F.sum((1 - new_flag) * F.col("rows")).alias("already_stored"),
        F.sum((1 - new_flag) * F.col("differing")).alias("restated"),
        F.sum(new_flag * (F.col("rows") - 1)).alias("repeated"),
    )
