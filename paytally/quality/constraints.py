"""Report not-null, unique and foreign key violations, since Parquet enforces no constraints."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.conform.deliveries import get_published_months, clean_deliveries
from paytally.operators.selection import union_by_name
from paytally.operators.skew import lookup_join
from paytally.schemas import FLOW_KEY, MONTH_KEY


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. As in SQL, a key containing a null violates only not-null rules.

    Attributes:
        unique: The key checked by the ``unique_key`` rule. Must include all other checked columns.
        not_null: The column of each not-null rule, by rule name.
        parents: The distinct allowed values of each foreign key, by rule name.
    """

    table_name: str
    unique: Sequence[str]
    not_null: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, DataFrame] = field(default_factory=dict)


def _all_not_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, columns))


def count_violations(df: DataFrame, rules: Constraints) -> DataFrame:
    """Return the number of violating rows and affected networks for each rule, 0 if none.

    Rows are pre-aggregated to a count per key, and all rules are checked on those counts.
    """
    key_counts = df.groupBy(*rules.unique).agg(F.count("*").alias("_rows"))
    row_count = F.col("_rows")
    violations = {
        rule: F.when(F.isnull(column), row_count)
        for rule, column in rules.not_null.items()
    }
    violations["unique_key"] = F.when(_all_not_null(rules.unique), row_count - 1)
    for rule, parent in rules.parents.items():
        key_counts = lookup_join(
            key_counts, parent.withColumn(rule, F.lit(True)), parent.columns, "left"
        )
        violations[rule] = F.when(
            _all_not_null(parent.columns) & F.isnull(rule), row_count
        )

    group_keys = ["network_id"] if "network_id" in rules.unique else []
    network_totals = key_counts.groupBy(*group_keys).agg(
        *(F.sum(n).alias(rule) for rule, n in violations.items())
    )
    findings = (
        F.struct(
            F.lit(rules.table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(rule), F.lit(0)).alias("violations"),
            F.count_if((F.col(rule) > 0) & F.lit(bool(group_keys))).alias("networks"),
        )
        for rule in violations
    )
    return network_totals.agg(F.array(*findings).alias("findings")).select(
        F.inline_outer("findings")
    )


def _normalise_delivery_keys(deliveries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``row_id`` and the normalised key columns, with blank names replaced by null."""
    return clean_deliveries(deliveries.select("row_id", *key)).replace("", None)


def count_delivery_violations(
    monthly_figures: DataFrame,
    bank_quality: DataFrame,
    bank_flows: DataFrame,
    stored_banks: DataFrame,
) -> DataFrame:
    """Check pending deliveries against the mart constraints, counting each row_id once."""
    month_not_null = {"month_not_null": "month"}
    monthly_rules = Constraints("monthly_figures", MONTH_KEY, month_not_null)
    reports = [
        count_violations(
            _normalise_delivery_keys(monthly_figures, MONTH_KEY).distinct(),
            monthly_rules,
        )
    ]

    parents = {
        "month_known": get_published_months(monthly_figures),
        "bank_known": stored_banks.select("bank_name").distinct(),
    }
    bank_tables = {
        "bank_quality": bank_quality.withColumnRenamed("report_month", "month"),
        "bank_flows": bank_flows,
    }
    for name, df in bank_tables.items():
        rules = Constraints(
            name, FLOW_KEY, {**month_not_null, "name_not_null": "bank_name"}, parents
        )
        reports.append(
            count_violations(_normalise_delivery_keys(df, FLOW_KEY).distinct(), rules)
        )
    return union_by_name(reports)


def find_unmatched_rows(monthly_figures: DataFrame, bank_flows: DataFrame) -> DataFrame:
    """Return rows that cannot be loaded into a fact table, each with its first rejection reason."""
    undated_rows = monthly_figures.filter(F.isnull("month")).select(
        F.lit("monthly_figures").alias("table_name"),
        "row_id",
        *MONTH_KEY,
        F.lit("no_month").alias("reason"),
    )
    months = get_published_months(monthly_figures).withColumn("published", F.lit(True))
    flows = lookup_join(
        _normalise_delivery_keys(bank_flows, FLOW_KEY), months, MONTH_KEY, "left"
    )
    reason = (
        F.when(F.isnull("month"), "no_month")
        .when(F.isnull("bank_name"), "no_bank")
        .when(F.isnull("published"), "unknown_month")
    )
    unmatched_flows = flows.select(
        F.lit("bank_flows").alias("table_name"),
        "row_id",
        *FLOW_KEY,
        reason.alias("reason"),
    ).dropna(subset="reason")
    return union_by_name([unmatched_flows, undated_rows]).distinct()
