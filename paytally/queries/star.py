"""Star schema dimensions, facts and views, built from the typed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.conform import deliveries
from paytally.marts import dimensions, facts, star_views
from paytally.operators.numbering import number_all
from paytally.sources.tables import read_table
from paytally.storage.scratch import create_scratch_folder
from paytally.storage.tables import Table


def _read_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.build_monthly_series(
        read_table(spark, data_dir, "monthly_figures")
    )


def _read_published_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.get_published_months(
        read_table(spark, data_dir, "monthly_figures")
    )


def _build_transaction_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the transaction facts and their date and payment type dimensions without storing them."""
    months = dim_date(spark, data_dir)
    payment_types = dimensions.build_dim_payment_type(spark)
    return (
        facts.transaction_facts(
            _read_monthly_series(spark, data_dir), months, payment_types
        ),
        months,
        payment_types,
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-grain date dimension with surrogate keys and calendar and fiscal attributes."""
    months = deliveries.clean_monthly_deliveries(
        read_table(spark, data_dir, "monthly_figures")
    )
    return dimensions.with_initial_ids(
        dimensions.build_date_members(months), dimensions.DIM_DATE
    )


def dim_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bank dimension, classifying each name by the ``known_banks`` lookup or by keywords."""
    flows = deliveries.clean_flow_deliveries(read_table(spark, data_dir, "bank_flows"))
    members = dimensions.build_bank_members(
        flows, read_table(spark, data_dir, "known_banks")
    )
    return dimensions.with_initial_ids(members, dimensions.DIM_BANK)


def payment_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type dimension with fact and network counts for each type."""
    usage = facts.unpivot_by_payment_type(
        _read_monthly_series(spark, data_dir)
    ).groupBy("type_name")
    usage = usage.agg(
        F.count("*").alias("facts"), F.count_distinct("network_id").alias("networks")
    )
    payment_types = dimensions.build_dim_payment_type(spark)
    types_with_usage = payment_types.join(usage, "type_name", "left").fillna(0)
    return types_with_usage.select(*payment_types.columns, "facts", "networks")


def unpivot_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide monthly rows into one row per payment type."""
    return facts.unpivot_by_payment_type(_read_monthly_series(spark, data_dir))


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table with one row per network, month and payment type."""
    root = create_scratch_folder(spark, "star")
    payment_type_table = Table(spark, dimensions.DIM_PAYMENT_TYPE, root)
    payment_type_table.insert_absent(dimensions.build_dim_payment_type(spark))
    series = _read_monthly_series(spark, data_dir)
    months = dim_date(spark, data_dir)
    fact_table = Table(spark, facts.FACT_TRANSACTIONS, root)
    fact_table.insert_absent(
        facts.transaction_facts(series, months, payment_type_table.read())
    )
    return fact_table.read()


def fact_bank_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table with one row per network, month and bank."""
    bank_flows = read_table(spark, data_dir, "bank_flows")
    bank_names = (
        deliveries.clean_flow_deliveries(bank_flows).select("bank_name").distinct()
    )
    fact_rows = facts.bank_facts(
        deliveries.build_flow_rows(bank_flows),
        _read_published_months(spark, data_dir),
        dim_date(spark, data_dir),
        number_all(bank_names, ["bank_name"], "bank_id"),
    )
    fact_table = Table(
        spark, facts.FACT_BANK_PERFORMANCE, create_scratch_folder(spark, "star")
    )
    fact_table.insert_absent(fact_rows)
    return fact_table.read()


def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, value and live bank count without double-counting payment type splits."""
    return star_views.monthly_overview(*_build_transaction_tables(spark, data_dir))


def payment_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and value by month and payment type."""
    return star_views.payment_type_split(*_build_transaction_tables(spark, data_dir))


def bank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time remitter and beneficiary volume by network and bank."""
    bank_flows = read_table(spark, data_dir, "bank_flows")
    flows = deliveries.build_flow_rows(bank_flows, ["remitter_vol", "beneficiary_vol"])
    valid_flows = facts.filter_valid_flows(
        flows, _read_published_months(spark, data_dir)
    )
    known_banks = read_table(spark, data_dir, "known_banks")
    banks = dimensions.build_bank_members(
        deliveries.clean_flow_deliveries(bank_flows), known_banks
    )
    # The view does not expose bank_id, so use the name as the join key and skip generating surrogate keys.
    name_as_id = {"bank_id": F.col("bank_name")}
    return star_views.bank_totals(
        valid_flows.withColumns(name_as_id), banks.withColumns(name_as_id)
    )
