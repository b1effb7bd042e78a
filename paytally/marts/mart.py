"""Base class for both marts: tables under one root, registered with views in a SQL database."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import ClassVar, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.selection import union_by_name
from paytally.schemas import to_ddl
from paytally.storage.folders import Folder
from paytally.storage.tables import Table, TableSpec, no_rows

log = logging.getLogger(__name__)

# A null path means the entire network was skipped; a null row_idx means the entire file was.
SKIPPED = TableSpec(
    "skipped_input",
    {"network_id": "bigint", "path": "string", "row_idx": "int", "reason": "string"},
    key=("network_id", "path", "row_idx", "reason"),
)

_FEED_COLUMNS = {
    "network_id": "bigint",
    "files": "bigint",
    "path": "string",
    "data_rows": "bigint",
    "reason": "string",
}
REJECTED_FEEDS = TableSpec("rejected_feeds", _FEED_COLUMNS, key=tuple(_FEED_COLUMNS))


class NoMonthlyData(ValueError):
    """Raised when the input has no monthly rows to load."""


def require_months(df: DataFrame) -> None:
    """Raise if there are no monthly rows, so the load fails before writing any data."""
    if df.isEmpty():
        raise NoMonthlyData("no monthly rows were found in the input")


def _quote_location(location: Folder | str) -> str:
    return "'" + str(location).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Mart:
    """A data mart stored under ``root``. The default database name is derived from that path.

    Subclasses define ``specs`` and ``views``. Views are SQL with ``{name}`` table placeholders.
    """

    kind: ClassVar[str]
    specs: ClassVar[Sequence[TableSpec]]
    views: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(Folder(spark, root))
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"{self.kind}_{digest[:12]}"
        self.tables = {spec.name: Table(spark, spec, self.root) for spec in self.specs}
        self.skipped = Table(spark, SKIPPED, self.root)
        self.rejected_feeds = Table(spark, REJECTED_FEEDS, self.root)

    def sql_name(self, relation: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.`{relation}`"

    def exists(self) -> bool:
        """Return whether any of this mart's table folders exists under the root."""
        return any(table.folder.exists() for table in self.tables.values())

    def create(self) -> Self:
        """Create any missing tables and replace the views. Existing data is preserved."""
        # Use a subfolder: dropping a database deletes its location, and the tables must survive.
        database_location = _quote_location(f"{self.root}/_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}"
        )
        for table in self.tables.values():
            self._publish(table)
        qualified_names = {name: self.sql_name(name) for name in self.tables}
        for name, query in self.views.items():
            definition = query.format(**qualified_names)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {definition}"
            )
        return self

    def relation(self, name: str) -> DataFrame:
        """Read a table or view from the catalog, with columns in their declared order."""
        df = self.spark.table(self.sql_name(name))
        return df.select(*self.tables[name].spec.columns) if name in self.tables else df

    def row_counts(self) -> DataFrame:
        """Count the rows of each catalog table and view, skipping missing ones with a warning."""
        columns = {
            "mart": "string",
            "relation": "string",
            "kind": "string",
            "row_count": "bigint",
        }
        counts = [no_rows(self.spark, columns)]
        for name, df in self.existing([*self.tables, *self.views]).items():
            labels = map(
                F.lit, (self.kind, name, "table" if name in self.tables else "view")
            )
            counts.append(df.select(*labels, F.count("*")).toDF(*columns))
        return union_by_name(counts)

    def existing(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the readable relations by name, logging a warning for each unreadable one."""
        relations = {}
        for name in names:
            try:
                relations[name] = self.relation(name)
            except AnalysisException as error:
                log.warning(
                    "%s is missing from %s: %s", name, self.root, error.getCondition()
                )
        return relations

    def report_skipped(self, *skipped_dfs: DataFrame) -> int:
        """Record skipped input with its ``reason`` and return the number of new entries."""
        inserted = self.skipped.insert_absent(
            union_by_name(map(SKIPPED.pad, skipped_dfs)).distinct()
        )
        if inserted:
            log.warning(
                "%d networks, files or rows skipped; see %s",
                inserted,
                self.skipped.folder,
            )
        return inserted

    def _publish(self, table: Table) -> None:
        spec = table.spec
        name = self.sql_name(table.spec.name)
        table.folder.create()
        if self.spark.catalog.tableExists(name):
            self._check_location(name, table.folder)
        else:
            partition_clause = (
                f"PARTITIONED BY ({spec.period})" if spec.partitioned else ""
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(spec.columns)}) USING parquet {partition_clause}"
                f" LOCATION {_quote_location(table.folder)}"
            )
        table.sql_name = name
        if table.folder.has_data():
            table.refresh()

    def _check_location(self, name: str, folder: Folder) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        location = details.filter("col_name = 'Location'").first()["data_type"]
        if str(Folder(self.spark, location)) != str(folder):
            raise ValueError(
                f"{name} is stored at {location}; choose another database name"
            )
