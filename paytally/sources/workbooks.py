"""Read workbooks into a single DataFrame of text cells and classify each file by load type."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions.months import month_in_file_name
from paytally.functions.text import contains_any, first_match
from paytally.operators.numbering import transform_ordered_groups
from paytally.schemas import FILE_KEY, INPUT_SCHEMAS
from paytally.sources.decoding import UNREADABLE, decode_files
from paytally.sources.files import read_files
from paytally.sources.xlsx import Workbook

WORKBOOK_SUFFIXES = (".xlsx", ".xls")

# Folder prefix and file extension regex for each workbook role.
_ROLES = {
    "yearly": ("", "xlsx"),
    "bank": ("bank/", "xlsx?"),
    "combined": ("combined/", "(?i:xlsx?)"),
}

# File name keywords that exclude a top-level workbook from the yearly load.
_NOT_YEARLY = ("ecosystem", "bank")


def has_role(role: str) -> Column:
    """Check whether ``path``, relative to a network's folder, matches the given role."""
    path = F.col("path")
    folder, suffix = _ROLES[role]
    is_match = path.startswith(folder) & path.rlike(rf"^{folder}[^/]*\.{suffix}\z")
    return (
        is_match & ~contains_any(F.lower(path), _NOT_YEARLY)
        if role == "yearly"
        else is_match
    )


def file_role() -> Column:
    """Classify ``path`` as ``yearly``, ``bank``, ``combined`` or ``ignored``."""
    return first_match((has_role(role), role) for role in _ROLES).otherwise("ignored")


def _read_sheet_rows(content: bytes) -> Iterator[tuple]:
    return ((*row, None) for row in Workbook(content).rows())


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, or a single ``error`` row for a corrupt file."""
    columns = {
        name: dtype
        for name, dtype in INPUT_SCHEMAS["sheet_rows"].items()
        if name not in FILE_KEY
    }
    error_row = (0, None, 0, None, UNREADABLE)
    return decode_files(
        files_df.select(*FILE_KEY, "content"), _read_sheet_rows, columns, error_row
    )


def read_workbooks(
    spark: SparkSession, root: str, roles: Sequence[str] = ()
) -> DataFrame:
    """Decode the network files matching ``roles``, or by default all files of any extension."""
    return decode_workbooks(
        read_files(spark, root, file_role().isin(*roles) if roles else None)
    )


def describe_input_files(grid_df: DataFrame) -> DataFrame:
    """Return each file's role, sequence number within its network and role, and report month."""
    files_df = grid_df.select(*FILE_KEY).distinct().withColumn("role", file_role())
    numbered_df = transform_ordered_groups(
        files_df,
        ["network_id", "role"],
        ["path"],
        lambda df, ops: ops.number(df, "file_no"),
    )
    report_month = F.when(F.col("role") == "bank", month_in_file_name("path"))
    return numbered_df.select(
        *FILE_KEY, "role", "file_no", report_month.alias("report_month")
    )
