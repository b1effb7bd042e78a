"""Export a mart as CSV for the dashboard."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.functions.numbers import exact_sum
from paytally.marts.flat import FlatMart
from paytally.marts.mart import Mart
from paytally.operators.selection import union_by_name
from paytally.plans.flat_load import load_flat_from_folder
from paytally.storage.csv import read_csv, write_csv
from paytally.storage.tables import no_rows

log = logging.getLogger(__name__)

EXPORTED, FAILED = "exported", "failed"

_AUDIT_COLUMNS = {
    "relation": "string",
    "status": "string",
    "row_count": "bigint",
    "null_volumes": "bigint",
    "volume_sum": "double",
}
_VOLUME_COLUMNS = ("volume_mn", "total_vol_mn")


def _export_relation(mart: Mart, relation: str, output_root: str) -> str:
    # Validate the relation name first to prevent path traversal.
    if relation not in (*mart.tables, *mart.views):
        log.error("the %s mart has no relation %r", mart.kind, relation)
        return FAILED
    try:
        write_csv(mart.relation(relation), f"{output_root}/{relation}")
    except (PySparkException, Py4JJavaError, FileExistsError):
        log.exception("could not export %s", relation)
        return FAILED
    return EXPORTED


def export_relations(
    mart: Mart, output_root: str, relations: Sequence[str] = ()
) -> dict[str, str]:
    """Export relations (all by default) to ``<output_root>/<relation>`` and return their statuses.

    Each export supersedes the previous one, as described in ``storage.csv``. If a relation fails,
    its previous export is retained and the other exports continue.
    """
    names = list(dict.fromkeys(relations or [*mart.views, *mart.tables]))
    exports = (partial(_export_relation, mart, name, output_root) for name in names)
    return dict(zip(names, run_concurrently(mart.spark, *exports)))


def read_export(mart: Mart, output_root: str, relation: str) -> DataFrame:
    """Read an exported relation using its schema from the mart."""
    return read_csv(
        mart.spark, f"{output_root}/{relation}", mart.relation(relation).schema
    )


def audit_exports(
    mart: Mart, output_root: str, statuses: Mapping[str, str]
) -> DataFrame:
    """Return each relation's status and, if exported, its files' row count and volume metrics."""
    audit_dfs = [no_rows(mart.spark, _AUDIT_COLUMNS)]
    for relation, status in statuses.items():
        df, exprs = mart.spark.range(1), [F.lit(relation), F.lit(status)]
        if status == EXPORTED:
            df = read_export(mart, output_root, relation)
            exprs.append(F.count("*"))
            for volume_col in set(_VOLUME_COLUMNS) & set(df.columns):
                exprs += [F.count_if(F.isnull(volume_col)), exact_sum(volume_col)]
        aliased_exprs = (
            expr.alias(column) for expr, column in zip(exprs, _AUDIT_COLUMNS)
        )
        audit_dfs.append(df.select(*aliased_exprs))
    return union_by_name(audit_dfs)


def refresh_dashboard(
    mart: FlatMart, input_root: str, output_root: str, **load_options
) -> dict[str, str]:
    """Load the workbook directories into the flat mart, profile it, and export all relations."""
    load_flat_from_folder(mart, input_root, **load_options)
    statuses, _ = run_concurrently(
        mart.spark, lambda: export_relations(mart, output_root), mart.log_profile
    )
    return statuses


def summarize_exports(mart: FlatMart, output_root: str) -> DataFrame:
    """Return the fiscal summary with each network's bank count and top bank, read from exports."""
    bank_stats_df = (
        read_export(mart, output_root, "bank_market_share")
        .groupBy("network_id")
        .agg(
            F.count("*").alias("latest_banks"),
            F.min(F.when(F.col("rank") == 1, F.col("bank_name"))).alias("top_bank"),
        )
    )
    summary_df = read_export(mart, output_root, "fy_summary")
    return summary_df.join(bank_stats_df, "network_id", "left").fillna(
        {"latest_banks": 0}
    )
