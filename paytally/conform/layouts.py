"""Detect the table layout of each workbook: its sheet, header row and column mapping.

Layouts have one row per file and profile. They are detected in a single pass over the grid,
pre-aggregated per sheet before the shuffle, and then joined back to the rows below each header.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paytally.conform.rules import BANK_QUALITY, SheetProfile
from paytally.functions.text import first_match, strip, strip_to_null
from paytally.operators.headers import holds_a_cell
from paytally.operators.selection import union_by_name
from paytally.operators.skew import lookup_join
from paytally.schemas import FILE_KEY
from paytally.sources.decoding import UNREADABLE
from paytally.sources.workbooks import has_role
from paytally.storage.scratch import stage

log = logging.getLogger(__name__)

LAYOUT_ERRORS = (UNREADABLE, "no_sheet", "no_header", "no_key_column")

# The layout join key includes a row block number, which spreads large sheets across tasks.
ROWS_PER_BLOCK = 50_000


def _case_by_profile(
    profiles: Sequence[SheetProfile], build_expr: Callable[[SheetProfile], Column]
) -> Column:
    return first_match((F.col("profile") == p.name, build_expr(p)) for p in profiles)


def _match_file_role(profile: SheetProfile) -> Column:
    return (
        F.when(has_role(profile.role), profile.name)
        if profile.role
        else F.lit(profile.name)
    )


def _matches_sheet_name(profile: SheetProfile) -> Column:
    return profile.sheet.found_in(F.col("tab")) if profile.sheet else F.lit(False)


def _is_header(profiles: Sequence[SheetProfile]) -> Column:
    def has_keywords(profile: SheetProfile) -> Column:
        return (
            profile.header.found_in(F.col("line")) if profile.header else F.lit(False)
        )

    has_no_header_rule = F.col("profile").isin(
        [p.name for p in profiles if not p.header]
    )
    # A separator remains after stripping only if it is between two non-blank cells. Unlike an
    # array filter over the cells, this check supports codegen.
    has_two_cells = strip(F.concat_ws(" ", "cells")) != strip(F.concat_ws("", "cells"))
    return has_no_header_rule | F.when(
        _case_by_profile(profiles, has_keywords), has_two_cells
    )


def _with_acronym_bank_columns(files: DataFrame, acronyms: DataFrame) -> DataFrame:
    """In bank files, map headers containing "bank" and the network's acronym to ``bank_name``."""

    def resolve_column(header: Column, mapped: Column) -> Column:
        has_acronym = F.exists(
            "acronyms", lambda acronym: F.lower(header).contains(acronym)
        )
        is_bank_header = (F.col("profile") == BANK_QUALITY.name) & F.lower(
            header
        ).contains("bank")
        return F.when(is_bank_header & has_acronym, "bank_name").otherwise(mapped)

    acronym_set = F.collect_set(F.lower(strip_to_null("acronym"))).alias("acronyms")
    files = lookup_join(
        files, acronyms.groupBy("network_id").agg(acronym_set), ["network_id"], "left"
    )
    return files.withColumn(
        "columns", F.zip_with("sheet.header.cells", "columns", resolve_column)
    )


def detect_layouts(
    grid: DataFrame, profiles: Sequence[SheetProfile], acronyms: DataFrame | None = None
) -> DataFrame:
    """Return one layout row for each profile and each file that matches its role.

    ``sheet_idx``, ``header_row``, ``last_row`` and ``header`` locate the table, ``columns`` maps
    each header cell to a column name, and ``problem`` holds the error code for unusable files.
    ``acronyms`` optionally maps ``network_id`` to ``acronym``, for headers like "ZIP Remitter Banks".
    """
    matched_profile = F.explode(F.array(*map(_match_file_role, profiles)))
    rows = grid.withColumn("profile", matched_profile).filter(
        F.col("profile").isNotNull()
    )
    lowercase_cols = {
        "tab": F.lower("sheet_name"),
        "line": F.lower(F.concat_ws(" ", "cells")),
    }
    rows = rows.withColumns(lowercase_cols).withColumns(
        {
            "named": _case_by_profile(profiles, _matches_sheet_name),
            "header": F.when(_is_header(profiles), F.struct("row_idx", "cells")),
        }
    )
    sheets = rows.groupBy(*FILE_KEY, "profile", "sheet_idx").agg(
        (F.count_if("named") == 0).alias("unnamed"),
        F.min("header").alias("header"),
        F.max("row_idx").alias("last_row"),
        F.count("*").alias("input_rows"),
        F.count("error").alias("errors"),
    )

    fallback_profiles = [
        profile.name for profile in profiles if profile.else_first_sheet
    ]
    is_eligible = ~F.col("unnamed") | F.col("profile").isin(fallback_profiles)
    candidate = F.when(
        is_eligible, F.struct("unnamed", "sheet_idx", "last_row", "header")
    )
    files = sheets.groupBy(*FILE_KEY, "profile").agg(
        F.min(candidate).alias("sheet"),
        F.sum("input_rows").alias("input_rows"),
        F.sum("errors").alias("errors"),
    )

    mapped = _case_by_profile(
        profiles, lambda p: p.columns.map_header("sheet.header.cells")
    )
    has_key = _case_by_profile(
        profiles, lambda p: F.array_contains("columns", p.key_column)
    )
    error_conditions = (
        F.col("errors") > 0,
        F.col("sheet").isNull(),
        F.col("sheet.header").isNull(),
        ~has_key.eqNullSafe(True),
    )
    files = files.withColumn("columns", mapped)
    if acronyms is not None:
        files = _with_acronym_bank_columns(files, acronyms)
    return files.select(
        "profile",
        *FILE_KEY,
        "input_rows",
        "sheet.sheet_idx",
        F.col("sheet.header.row_idx").alias("header_row"),
        "sheet.last_row",
        F.col("sheet.header.cells").alias("header"),
        "columns",
        first_match(zip(error_conditions, LAYOUT_ERRORS)).alias("problem"),
    )


def materialise_layouts(
    grid: DataFrame, profiles: Sequence[SheetProfile], acronyms: DataFrame | None = None
) -> DataFrame:
    """Detect and materialise layouts for reuse, logging a warning if files will be skipped."""
    observation = Observation()
    counts = [
        F.count_if(F.col("problem") == error).alias(error) for error in LAYOUT_ERRORS
    ]
    layouts = stage(
        detect_layouts(grid, profiles, acronyms).observe(observation, *counts)
    )
    if error_counts := {
        error: count for error, count in observation.get.items() if count
    }:
        log.warning(
            "skipping %s tables: %s", ", ".join(p.name for p in profiles), error_counts
        )
    return layouts


def get_rows_below_headers(
    grid: DataFrame, layouts: DataFrame, *layout_cols: Column | str
) -> DataFrame:
    """Return the grid rows below each layout's header, joined with its ``layout_cols``."""

    def block_id(row_col: str) -> Column:
        return F.floor(F.col(row_col) / ROWS_PER_BLOCK)

    sheet_key = [*FILE_KEY, "sheet_idx"]
    blocks = F.explode(F.sequence(block_id("header_row"), block_id("last_row"))).alias(
        "block"
    )
    layout_blocks = layouts.select(*sheet_key, "header_row", *layout_cols, blocks)
    rows = grid.withColumn("block", block_id("row_idx")).join(
        layout_blocks, [*sheet_key, "block"]
    )
    return rows.filter(F.col("row_idx") > F.col("header_row")).drop(
        "block", "header_row"
    )


def extract_table_rows(
    grid: DataFrame, layouts: DataFrame, profile: SheetProfile, **per_file_cols: Column
) -> DataFrame:
    """Extract the data rows of a profile's valid tables, for ``operators.headers.get_cell``.

    ``per_file_cols`` are computed once per file and added to each row.
    """
    valid_layouts = layouts.filter(
        (F.col("profile") == profile.name) & F.col("problem").isNull()
    )
    layout_cols = {**profile.columns.positions("columns"), **per_file_cols}
    grid = grid.filter(has_role(profile.role)) if profile.role else grid
    return get_rows_below_headers(
        grid, valid_layouts.withColumns(layout_cols), *layout_cols
    )


def find_rejected_files(
    layouts: DataFrame, profile_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Return layouts that produced no rows for a profile in ``profile_rows``, with a ``reason``."""
    accepted_files = union_by_name(
        df.select(*FILE_KEY, F.lit(profile).alias("profile"))
        for profile, df in profile_rows.items()
    ).distinct()
    candidates = layouts.filter(F.col("profile").isin(*profile_rows))
    rejected_files = candidates.join(
        accepted_files, [*FILE_KEY, "profile"], "left_anti"
    )
    return rejected_files.withColumn("reason", F.coalesce("problem", F.lit("no_rows")))


def filter_layouts_with_header(layouts: DataFrame) -> DataFrame:
    """Keep layouts of readable files with a detected header, even if it lacks the key column."""
    return layouts.filter(
        F.col("problem").isNull() | (F.col("problem") == "no_key_column")
    )


def _normalise_header_cell(header_cell: Column) -> Column:
    return F.coalesce(F.lower(strip(header_cell)), F.lit(""))


def summarise_layouts(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count files, networks and non-blank data rows per profile and normalised header."""
    header_layouts = filter_layouts_with_header(layouts)
    table_key = ["profile", *FILE_KEY]
    data_rows = get_rows_below_headers(
        grid.filter(holds_a_cell("cells")), header_layouts, "profile"
    )
    with_counts = header_layouts.join(
        data_rows.groupBy(*table_key).count(), table_key, "left"
    )
    signature = F.concat_ws("|", F.transform("header", _normalise_header_cell)).alias(
        "layout"
    )
    return with_counts.groupBy("profile", signature).agg(
        F.count("*").alias("files"),
        F.count_distinct("network_id").alias("networks"),
        F.sum(F.coalesce("count", F.lit(0))).alias("data_rows"),
    )


def summarise_column_mappings(layouts: DataFrame) -> DataFrame:
    """Count each header-to-column mapping and how often an earlier header cell shadows it."""
    cells = filter_layouts_with_header(layouts).select(
        "profile", "columns", F.posexplode("header").alias("position", "text")
    )
    column = F.get("columns", F.col("position"))
    is_shadowed = F.array_position("columns", column) <= F.col("position")
    return cells.groupBy(
        "profile",
        _normalise_header_cell(F.col("text")).alias("header"),
        column.alias("column_name"),
    ).agg(F.count("*").alias("cells"), F.count_if(is_shadowed).alias("shadowed_cells"))
