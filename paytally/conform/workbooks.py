"""Extract typed rows from the four types of workbook table.

Each extractor takes the grid of all files and its layouts (see ``conform.layouts``). Rows retain
their path and row_idx, which define the ordering used for deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytally.conform import rules
from paytally.conform.layouts import extract_table_rows
from paytally.functions import months
from paytally.functions.calendar import calendar_columns
from paytally.functions.guessing import guess_month
from paytally.functions.text import first_match, strip_to_null
from paytally.operators.headers import get_cell
from paytally.operators.selection import first_per_key, with_non_null_keys
from paytally.operators.skew import lookup_join
from paytally.schemas import FILE_KEY, MONTH_KEY, SHEET_ORDER, TOTAL_METRICS

_PARSED_MONTH_COLUMNS = ("month", "form", "second_form")
_CANDIDATE_FORMATS = (*rules.YEARLY_FORMATS, months.ANY_FORMAT)


def _with_parsed_month(df: DataFrame, label: Column) -> DataFrame:
    """Add the parsed month and its matching formats, all null if no yearly format matches."""
    return (
        df.withColumn("month", months.parse_month(label, rules.YEARLY_FORMATS))
        .withColumn("form", F.when(F.isnotnull("month"), months.first_form(label)))
        .withColumn("second_form", months.alternate_format("form", "month"))
    )


def _matches_format(fmt: Column | str) -> Column:
    """Return whether a row's month label can be parsed with the given format."""
    matches = F.lit(fmt).isin(months.ANY_FORMAT, F.col("form"), F.col("second_form"))
    return F.isnotnull("month") & (matches | (F.col("form") == months.DATE_CELL_FORMAT))


def _filter_by_inferred_format(labels: DataFrame, per_network: bool) -> DataFrame:
    """Keep the aggregated labels that match the format inferred for their file or network."""
    label_count = F.col("uses")

    def infer_format(sum_fn: Callable[[Column], Column]) -> Column:
        counts = {
            fmt: sum_fn(F.when(_matches_format(fmt), label_count))
            for fmt in rules.YEARLY_FORMATS
        }
        return months.select_dominant_format(
            counts, sum_fn(label_count), rules.FORMAT_MATCH_THRESHOLD_PCT
        ).alias("vote")

    if per_network:
        with_format = lookup_join(
            labels,
            labels.groupBy("network_id").agg(infer_format(F.sum)),
            ["network_id"],
        )
    else:
        file_window = Window.partitionBy(*FILE_KEY)
        with_format = labels.select(
            "*", infer_format(lambda count: F.sum(count).over(file_window))
        )
    return with_format.filter(_matches_format(F.col("vote")))


def extract_yearly_rows(
    grid: DataFrame,
    layouts: DataFrame,
    guess: bool = False,
    vote_per_network: bool = False,
) -> DataFrame:
    """Extract the rows of yearly files whose month label matches the file's dominant format.

    Rows are deduplicated by file, month and format, keeping the first. This bounds the format
    inference window by the number of distinct months and formats, regardless of sheet size.

    Args:
        guess: If no format is dominant, also keep labels that can only be parsed heuristically.
        vote_per_network: Infer one format across all of a network's files, which drops files
            that use a minority format.
    """
    label = get_cell("month")
    rows = _with_parsed_month(
        extract_table_rows(grid, layouts, rules.YEARLY).filter(label.isNotNull()), label
    )
    if guess:
        rows = rows.withColumn("month", F.coalesce("month", guess_month(label)))
    parsed = rows.withColumn(
        "row", F.struct("row_idx", *rules.YEARLY.columns.parse_figures())
    )
    labels = parsed.groupBy(*FILE_KEY, *_PARSED_MONTH_COLUMNS).agg(
        F.count("*").alias("uses"), F.min("row").alias("row")
    )
    return _filter_by_inferred_format(labels, vote_per_network).select(
        *FILE_KEY, "month", "row.*"
    )


def build_yearly_series(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_yearly_rows` by network and month; add calendar/fiscal columns."""
    calendar_cols = calendar_columns()
    del calendar_cols["month_num"]
    series = first_per_key(rows, MONTH_KEY, SHEET_ORDER).withColumns(calendar_cols)
    return series.select(*MONTH_KEY, *calendar_cols, *TOTAL_METRICS, "path")


def extract_yearly_labels(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return every non-null ``cell`` in the month column of the yearly files."""
    cells = extract_table_rows(grid, layouts, rules.YEARLY).select(
        *FILE_KEY, get_cell("month").alias("cell")
    )
    return cells.filter(F.col("cell").isNotNull())


def infer_month_formats(labels: DataFrame) -> DataFrame:
    """Infer file- and network-level month formats, and count the labels each parses per file."""
    count_cols = {fmt: f"read_{i}" for i, fmt in enumerate(_CANDIDATE_FORMATS)}
    file_counts = (
        _with_parsed_month(labels, F.col("cell"))
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("labels"),
            *(
                F.count_if(_matches_format(fmt)).alias(name)
                for fmt, name in count_cols.items()
            ),
        )
    )
    match_counts = {fmt: F.col(name) for fmt, name in count_cols.items()}
    dominant_fmt = months.select_dominant_format(
        match_counts, F.col("labels"), rules.FORMAT_MATCH_THRESHOLD_PCT
    )
    network_counts = file_counts.groupBy("network_id").agg(
        *(F.sum(name).alias(name) for name in ("labels", *count_cols.values()))
    )
    with_formats = lookup_join(
        file_counts.withColumn("file_form", dominant_fmt),
        network_counts.select("network_id", dominant_fmt.alias("network_form")),
        ["network_id"],
    )

    def count_parsed(scope: str) -> Column:
        cases = (
            (F.col(f"{scope}_form") == fmt, count)
            for fmt, count in match_counts.items()
        )
        return first_match(cases).alias(f"{scope}_parsed")

    return with_formats.select(
        *FILE_KEY,
        "labels",
        "file_form",
        count_parsed("file"),
        "network_form",
        count_parsed("network"),
    )


def guess_unparsed_months(labels: DataFrame) -> DataFrame:
    """Return each distinct label that no yearly format parses, with its guessed month or null."""
    label_counts = labels.groupBy("cell").agg(
        F.count("*").alias("occurrences"), F.count_distinct(*FILE_KEY).alias("files")
    )
    unparsed = label_counts.filter(
        months.parse_date("cell", rules.YEARLY_FORMATS).isNull()
    )
    return unparsed.withColumn("month", guess_month("cell"))


def extract_quality_rows(
    grid: DataFrame,
    layouts: DataFrame,
    profile: rules.SheetProfile = rules.BANK_QUALITY,
    not_banks: Sequence[str] = (),
) -> DataFrame:
    """Extract per-bank volumes and rates from monthly bank files, dated by file name if possible.

    A footer such as ``Total`` is treated as a bank unless listed in ``not_banks`` (ignoring case).
    """
    report_month = months.month_in_file_name("path")
    rows = with_non_null_keys(
        extract_table_rows(grid, layouts, profile, report_month=report_month),
        bank_name=strip_to_null(get_cell("bank_name"), rules.MIN_NAME_LENGTH),
    )
    bank_rows = rows.filter(
        ~F.lower("bank_name").isin([name.lower() for name in not_banks])
    )
    metrics = profile.columns.parse_figures()
    return bank_rows.select(*FILE_KEY, "row_idx", "report_month", "bank_name", *metrics)


def extract_monthly_sheet_rows(
    grid: DataFrame,
    layouts: DataFrame,
    profile: rules.SheetProfile = rules.MONTHLY_SHEET,
) -> DataFrame:
    """Extract dated rows from combined workbooks' monthly sheets, with any P2P and P2M metrics."""
    month = months.parse_month(get_cell("month"), rules.MONTHLY_SHEET_FORMATS)
    rows = with_non_null_keys(extract_table_rows(grid, layouts, profile), month=month)
    return rows.select(*FILE_KEY, "row_idx", "month", *profile.columns.parse_figures())


def extract_flow_sheet_rows(
    grid: DataFrame, layouts: DataFrame, profile: rules.SheetProfile = rules.BANK_FLOWS
) -> DataFrame:
    """Extract per-bank remitter and beneficiary metrics from combined workbooks' bank sheets."""
    rows = with_non_null_keys(
        extract_table_rows(grid, layouts, profile),
        month=months.parse_month(get_cell("month"), rules.FLOW_SHEET_FORMATS),
        bank_name=strip_to_null(get_cell("bank_name")),
    )
    return rows.select(
        *FILE_KEY, "row_idx", "month", "bank_name", *profile.columns.parse_figures()
    )
