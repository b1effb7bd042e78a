"""The star-schema mart: two fact tables with date, bank and payment type dimensions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.concurrency import run_concurrently
from paytally.functions.numbers import exact_sum
from paytally.marts import dimensions, facts, star_views
from paytally.marts.mart import Mart
from paytally.operators.selection import union_by_name
from paytally.quality.constraints import Constraints, count_violations
from paytally.storage.tables import no_rows

log = logging.getLogger(__name__)

_CONTROL_TOTAL_COLUMNS = {
    facts.FACT_TRANSACTIONS.name: ("volume_mn", "value_cr"),
    facts.FACT_BANK_PERFORMANCE.name: ("remitter_vol", "remitter_val_cr"),
}


class MartIntegrityError(RuntimeError):
    """Raised when stored rows violate a unique key or foreign key constraint."""


class StarMart(Mart):
    """Star-schema mart with five tables and three views.

    Load methods take ``series`` with one row per network and month, and optionally ``flows`` with
    one row per network, month and bank. They return the number of rows inserted into each table.
    """

    kind = "star"
    specs = (
        dimensions.DIM_DATE,
        dimensions.DIM_BANK,
        dimensions.DIM_PAYMENT_TYPE,
        facts.FACT_TRANSACTIONS,
        facts.FACT_BANK_PERFORMANCE,
    )
    views = {
        "monthly_overview": star_views.MONTHLY_OVERVIEW,
        "bank_totals": star_views.BANK_TOTALS,
        "payment_type_split": star_views.PAYMENT_TYPE_SPLIT,
    }

    def load(
        self,
        series: DataFrame,
        flows: DataFrame | None = None,
        known_banks: DataFrame | None = None,
    ) -> dict[str, int]:
        """Insert missing rows, dimensions first, so an interrupted load is safe to rerun."""
        return self.load_dimensions(series, flows, known_banks) | self.load_facts(
            series, flows
        )

    def load_dimensions(
        self,
        series: DataFrame,
        flows: DataFrame | None = None,
        known_banks: DataFrame | None = None,
    ) -> dict[str, int]:
        members = {
            "dim_date": dimensions.build_date_members(series),
            "dim_payment_type": dimensions.build_dim_payment_type(self.spark),
        }
        if flows is not None:
            members["dim_bank"] = dimensions.build_bank_members(flows, known_banks)
        return self._insert(members)

    def load_facts(
        self, series: DataFrame, flows: DataFrame | None = None
    ) -> dict[str, int]:
        dim_date = self.read("dim_date")
        dim_type = self.read("dim_payment_type")
        fact_dfs = {
            "fact_transactions": facts.transaction_facts(series, dim_date, dim_type)
        }
        if flows is not None:
            dim_bank = self.read("dim_bank")
            fact_dfs["fact_bank_performance"] = facts.bank_facts(
                flows, series, dim_date, dim_bank
            )
        return self._insert(fact_dfs)

    def read(self, table: str) -> DataFrame:
        return self.tables[table].read()

    def control_totals(self) -> DataFrame:
        """Return each stored table's row count, plus total volume and value for fact tables."""
        columns = {
            "table_name": "string",
            "row_count": "bigint",
            "volume_sum": "double",
            "value_sum": "double",
        }
        totals = [no_rows(self.spark, columns)]
        for name, df in self.existing(self.tables).items():
            measures = [
                F.lit(name),
                F.count("*"),
                *map(exact_sum, _CONTROL_TOTAL_COLUMNS.get(name, ())),
            ]
            aliased = (
                measure.alias(column) for measure, column in zip(measures, columns)
            )
            totals.append(df.select(*aliased))
        return union_by_name(totals)

    def log_profile(self) -> None:
        """Log the row count of each of the five tables."""
        counts = self.control_totals().select("table_name", "row_count").collect()
        log.info(
            "star mart: %s",
            ", ".join(f"{name} {row_count}" for name, row_count in counts),
        )

    def fiscal_totals(self) -> DataFrame:
        """Aggregate the stored monthly data by network and fiscal year, without rounding."""
        by_fiscal_year = self.relation("monthly_overview").groupBy(
            "network_id", "fy", "fy_num"
        )
        return by_fiscal_year.agg(
            F.count("*").alias("months"),
            exact_sum("total_vol_mn").alias("total_vol_mn"),
            exact_sum("total_val_cr").alias("total_val_cr"),
            F.max("banks_live").alias("peak_banks_live"),
        )

    def verify(self) -> None:
        """Check key uniqueness and referential integrity, raising on any violation."""
        table_dfs = {name: self.read(name) for name in self.tables}
        foreign_keys = {
            "date_id": "dim_date",
            "bank_id": "dim_bank",
            "ptype_id": "dim_payment_type",
        }
        reports = []
        for spec in self.specs:
            parents = {
                f"{column}_known": table_dfs[dimension].select(column)
                for column, dimension in foreign_keys.items()
                if column in spec.key
            }
            constraints = Constraints(spec.name, unique=spec.key, parents=parents)
            reports.append(count_violations(table_dfs[spec.name], constraints))
        if failures := union_by_name(reports).filter(F.col("violations") > 0).collect():
            raise MartIntegrityError(
                ", ".join(f"{row.table_name}: {row.rule}" for row in failures)
            )

    def _insert(self, table_dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        inserts = (
            partial(self.tables[name].insert_absent, df)
            for name, df in table_dfs.items()
        )
        return dict(zip(table_dfs, run_concurrently(self.spark, *inserts)))
