"""The flat mart: a monthly table, a bank table and the views used by the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.numbers import exact_sum
from paytally.marts import flat_views
from paytally.marts.mart import Mart
from paytally.quality.audit import LOAD_AUDIT
from paytally.schemas import (
    REPORT_KEY,
    MONTH_KEY,
    QUALITY_METRICS,
    QUALITY_KEY,
    TOTAL_METRICS,
)
from paytally.storage.tables import Table, TableSpec

log = logging.getLogger(__name__)

MONTHLY = TableSpec(
    "monthly",
    {
        "id": "bigint",
        "network_id": "bigint",
        "month": "date",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "fy": "string",
        "fy_num": "int",
        "fy_month": "int",
        **TOTAL_METRICS,
    },
    key=MONTH_KEY,
    period="fy_num",
    partitioned=True,
    id_column="id",
)

BANK_PERFORMANCE = TableSpec(
    "bank_performance",
    {
        "id": "bigint",
        "network_id": "bigint",
        "report_month": "date",
        "bank_name": "string",
        **QUALITY_METRICS,
    },
    key=QUALITY_KEY,
    period="report_month",
    partitioned=True,
    id_column="id",
)


class FlatMart(Mart):
    """Flat mart with two tables and three views, loaded by ``paytally.plans``."""

    kind = "flat"
    specs = (MONTHLY, BANK_PERFORMANCE)
    views = {
        "fy_summary": flat_views.FY_SUMMARY,
        "growth_momentum": flat_views.GROWTH_MOMENTUM,
        "bank_market_share": flat_views.BANK_MARKET_SHARE,
    }

    @property
    def monthly(self) -> Table:
        return self.tables[MONTHLY.name]

    @property
    def banks(self) -> Table:
        return self.tables[BANK_PERFORMANCE.name]

    @property
    def audit(self) -> Table:
        """The audit table, which records row outcomes for each audited load."""
        return Table(self.spark, LOAD_AUDIT, self.root)

    def profile(self) -> DataFrame:
        """Return row counts, month range and total volumes of the stored data per network."""
        monthly_stats = (
            self.monthly.read()
            .groupBy("network_id")
            .agg(
                F.count("*").alias("monthly_rows"),
                F.min("month").alias("first_month"),
                F.max("month").alias("last_month"),
                F.count_distinct("fy_num").alias("fiscal_years"),
                exact_sum("volume_mn").alias("volume_mn"),
            )
        )
        report_stats = (
            self.banks.read()
            .groupBy(*REPORT_KEY)
            .agg(F.count("*").alias("banks"), exact_sum("volume_mn").alias("volume_mn"))
        )
        bank_stats = report_stats.groupBy("network_id").agg(
            F.sum("banks").alias("bank_rows"),
            F.max_by("banks", "report_month").alias("latest_banks"),
            exact_sum("volume_mn").alias("bank_volume_mn"),
        )
        joined = monthly_stats.join(bank_stats, "network_id", "left").fillna(
            0, ["bank_rows", "latest_banks"]
        )
        return joined.select(
            "network_id",
            "monthly_rows",
            "first_month",
            "last_month",
            "fiscal_years",
            "bank_rows",
            "latest_banks",
            "volume_mn",
            "bank_volume_mn",
        )

    def log_profile(self) -> None:
        """Log the :meth:`profile` aggregated across all networks."""
        totals = self.profile().agg(
            F.count("*").alias("networks"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
            F.max("fiscal_years").alias("most_fiscal_years"),
            *(
                F.sum(name).alias(name)
                for name in ("monthly_rows", "bank_rows", "latest_banks")
            ),
        )
        metrics = (f"{name} {value}" for name, value in totals.first().asDict().items())
        log.info("flat mart: %s", ", ".join(metrics))
