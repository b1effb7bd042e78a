"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.tables import SCHEMAS
from tests.support import assert_rows_equal, create_df, get_physical_plan

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "id row key key_id key_text data terms words spans score predicted fingerprint component "
    "turn item shingle queries language kept host path rule verdict payload content name result"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo ber dan gil hom jur pex wol zin ñu é".split()


def generate_text(rng: Random, num_words: int) -> str:
    syllable_counts = (rng.randint(2, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and long texts, null and repeated IDs, and a duplicate."""
    rng = Random(first_id)
    duplicate_text = generate_text(rng, 60)
    texts = [None, "", " \t\r\n\x0b\x0c", "one", "A\u00a0b\u2003c\x85d \x00 😀 İ ß"]
    texts.append(generate_text(rng, 30_000))
    return [
        *enumerate(texts, first_id),
        (None, generate_text(rng, 50)),
        (None, None),
        (first_id + 10, duplicate_text),
        (first_id + 10, duplicate_text),
        (first_id + 10, generate_text(rng, 40)),
        (-5, generate_text(rng, 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SCHEMAS["documents"]
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows`` with ``CONFLICTING_COLUMNS`` added."""
    conflicting_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, schema, rows).repartition(3).withColumns(conflicting_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|MapInArrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )


def assert_matches_statement(
    actual_df: DataFrame, data_dir: str, statement: str
) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    actual = actual_df.toArrow()
    expected = pa.table(connection.sql(statement))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
