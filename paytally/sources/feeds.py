"""Read and parse downloaded CSV feeds, each with its own header.

Spark's CSV source applies one schema to all files and does not number records, so feeds are read
as whole text files and parsed with regular expressions in the JVM. One task splits a file into
records, which are then repartitioned so that their fields are parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.selection import first_per_key
from paytally.schemas import FILE_KEY
from paytally.sources.files import read_files
from paytally.storage.scratch import stage

MIN_FEED_ROWS = 10
BACKUP_FOLDER = "backup/"
RECORDS_PER_BLOCK = 10_000

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_feeds(
    spark: SparkSession, root: str, download_log: DataFrame | None = None
) -> DataFrame:
    """Read each network's feed files with is_primary, fetched_at and their text as content.

    The optional download log (network_id, path, is_primary, fetched_at) records where and when
    each file was fetched. A file missing from the log uses its modification time as fetched_at
    and is treated as a backup if it is in its network's ``backup/`` folder.
    """
    files = read_files(spark, root)
    is_primary = ~F.col("path").startswith(BACKUP_FOLDER)
    fetched_at = F.col("modified_at")
    if download_log is not None:
        download_metadata = download_log.select(*FILE_KEY, "is_primary", "fetched_at")
        files = files.join(download_metadata, list(FILE_KEY), "left")
        is_primary = F.coalesce("is_primary", is_primary)
        fetched_at = F.coalesce("fetched_at", fetched_at)
    return files.select(
        *FILE_KEY,
        is_primary.alias("is_primary"),
        fetched_at.alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _is_readable() -> Column:
    """Check that quotes are balanced. An odd count means the download was truncated mid-field."""
    without_quotes = F.replace("content", F.lit('"'))
    return (F.octet_length("content") - F.octet_length(without_quotes)) % 2 == 0


def _split_records() -> Column:
    text = F.regexp_replace("content", "^\N{BYTE ORDER MARK}", "")
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    text = F.when(field.startswith('"'), unquoted).otherwise(field)
    return F.when(~field.isin("", '""'), text)


def _split_fields(record: Column) -> Column:
    terminated = F.concat(record, F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1), _unquote
    )


def parse_feed_records(
    feeds: DataFrame, transform_header: Callable[[Column], Column]
) -> DataFrame:
    """Parse each readable file's data records into ``fields``, with a 1-based ``record_no``.

    ``header`` is the result of applying ``transform_header`` once per file to the first record's fields.
    """
    files = feeds.filter(_is_readable()).select(
        *FILE_KEY, _split_records().alias("records")
    )
    files_with_header = files.withColumn(
        "header", transform_header(_split_fields(F.get("records", 0)))
    )
    records = files_with_header.select(
        *FILE_KEY, "header", F.posexplode_outer("records").alias("record_no", "record")
    ).filter(F.col("record_no") > 0)
    repartitioned = records.repartition(
        *FILE_KEY, F.floor(F.col("record_no") / RECORDS_PER_BLOCK)
    )
    return repartitioned.withColumn("fields", _split_fields(F.col("record"))).drop(
        "record"
    )


def explode_feed_fields(feeds: DataFrame) -> DataFrame:
    """Return one row per record and header position, with the raw header and field values."""
    records = parse_feed_records(feeds, lambda fields: fields).withColumnRenamed(
        "header", "headers"
    )
    exploded = records.select(
        "*", F.posexplode_outer("headers").alias("col_idx", "header")
    )
    field = F.get("fields", F.col("col_idx"))
    return exploded.select(
        *FILE_KEY, "record_no", "col_idx", "header", field.alias("field")
    )


def find_unreadable_feeds(feeds: DataFrame) -> DataFrame:
    """Return the unreadable files that :func:`explode_feed_fields` skips."""
    return feeds.filter(~_is_readable()).select(
        *FILE_KEY, F.lit("unreadable").alias("reason")
    )


def _with_row_count_check(feeds: DataFrame, min_rows: int) -> DataFrame:
    row_count = F.when(
        _is_readable(), F.greatest(F.size(_split_records()) - 1, F.lit(0))
    )
    feeds_with_counts = feeds.withColumn("data_rows", row_count.cast("bigint")).drop(
        "content"
    )
    return feeds_with_counts.withColumn(
        "passed", F.coalesce(F.col("data_rows") >= min_rows, F.lit(False))
    )


def _select_preferred_per_network(validated: DataFrame) -> DataFrame:
    is_backup = ~F.col("is_primary")
    priority_order = [is_backup, -F.unix_micros("fetched_at"), "path"]
    candidates = validated.filter(is_backup | F.col("passed")).drop(
        "data_rows", "passed"
    )
    return first_per_key(candidates, ["network_id"], priority_order)


def select_feeds(feeds: DataFrame, min_rows: int = MIN_FEED_ROWS) -> DataFrame:
    """Select each network's latest primary file with at least ``min_rows`` rows, or else its latest backup.

    Selection uses only file metadata and row counts. The feeds are scanned twice.
    """
    selected = stage(
        _select_preferred_per_network(_with_row_count_check(feeds, min_rows)).select(
            *FILE_KEY
        )
    )
    return feeds.join(selected, list(FILE_KEY), "left_semi")


def validate_feeds(feeds: DataFrame, min_rows: int = MIN_FEED_ROWS) -> DataFrame:
    """Return each file's row count, whether it meets ``min_rows``, and whether it was selected."""
    validated = stage(_with_row_count_check(feeds, min_rows))
    selected = _select_preferred_per_network(validated).select(
        *FILE_KEY, F.lit(True).alias("chosen")
    )
    flagged = validated.join(selected, list(FILE_KEY), "left").fillna({"chosen": False})
    return flagged.select(*FILE_KEY, "is_primary", "data_rows", "passed", "chosen")
