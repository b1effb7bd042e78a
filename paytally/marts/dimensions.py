"""The star schema's three dimension tables, shared by all networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.banks import LARGE_BANKS, type_by_keywords
from paytally.functions.calendar import calendar_columns
from paytally.operators.numbering import number_all, number_few
from paytally.operators.skew import lookup_join
from paytally.schemas import INPUT_SCHEMAS
from paytally.sources.tables import literal_table
from paytally.storage.tables import TableSpec

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_id": "bigint",
        "month": "date",
        "month_name": "string",
        "month_num": "int",
        "quarter": "int",
        "year": "int",
        "fy": "string",
        "fy_num": "int",
        "fy_month": "int",
    },
    key=("month",),
    id_column="date_id",
    numbering=number_few,
)

DIM_BANK = TableSpec(
    "dim_bank",
    {
        "bank_id": "bigint",
        "bank_name": "string",
        "bank_type": "string",
        "is_active": "boolean",
    },
    key=("bank_name",),
    id_column="bank_id",
    numbering=number_all,
)

DIM_PAYMENT_TYPE = TableSpec(
    "dim_payment_type",
    {"ptype_id": "bigint", "type_name": "string", "category": "string"},
    key=("type_name",),
)

# Id, name and category of the payment types.
PAYMENT_TYPES = (
    (1, "P2P", "retail"),
    (2, "P2M", "merchant"),
    (3, "Lite", "merchant"),
    (4, "123PAY", "retail"),
    (5, "Total", "others"),
)


def build_dim_payment_type(spark: SparkSession) -> DataFrame:
    """Build the complete payment type dimension."""
    return literal_table(spark, PAYMENT_TYPES, DIM_PAYMENT_TYPE.columns)


def build_date_members(df: DataFrame) -> DataFrame:
    """Return the distinct months with their calendar attributes. Gaps are not filled."""
    return df.select("month").distinct().withColumns(calendar_columns())


def classify_banks(df: DataFrame, known_banks: DataFrame | None = None) -> DataFrame:
    """Add ``bank_type`` by exact name match in ``known_banks``, falling back to keyword rules."""
    if known_banks is None:
        large_banks = [
            (name, kind) for kind, names in LARGE_BANKS.items() for name in names
        ]
        known_banks = literal_table(
            df.sparkSession, large_banks, INPUT_SCHEMAS["known_banks"]
        )
    joined = lookup_join(df, known_banks, ["bank_name"], "left")
    return joined.withColumn(
        "bank_type", F.coalesce("bank_type", type_by_keywords("bank_name"))
    )


def build_bank_members(
    df: DataFrame, known_banks: DataFrame | None = None
) -> DataFrame:
    """Deduplicate bank names, then classify each bank once."""
    bank_names = df.select("bank_name").distinct()
    return classify_banks(bank_names, known_banks).withColumn("is_active", F.lit(True))


def with_initial_ids(members: DataFrame, dimension: TableSpec) -> DataFrame:
    """Assign surrogate keys and apply the dimension's schema, as an initial load would."""
    return dimension.fit(
        dimension.numbering(members, dimension.key, dimension.id_column, 1)
    )
