"""Versioned merge-on-read Parquet tables that support upserts and deletes.

Overwriting a folder in place loses data if the job fails midway. Instead, each commit writes only
its changed rows to a new ``snapshot=N`` folder, followed by a manifest listing the table's current
folders. Snapshots without a manifest are ignored, so a failed write can safely be retried. Each
period partition consists of a base layer plus delta layers, and reads return the latest row per
key. Layers are compacted as they accumulate. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.selection import last_per_key, union_by_name
from paytally.operators.skew import lookup_join
from paytally.schemas import to_ddl
from paytally.storage.folders import Folder
from paytally.storage.tables import TableSpec, no_rows

MAX_LAYERS = 8
RETAINED_VERSIONS = 20

_MANIFEST_FILE = "_current_folders"


class SnapshotTable:
    """A versioned table under ``root``, partitioned by ``spec.period``, which must be non-null."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        max_layers: int = MAX_LAYERS,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, f"{root}/{spec.name}")
        self.max_layers = max_layers
        self._layer = spec.with_columns(is_deleted="boolean")
        self._identity = list(dict.fromkeys([spec.period, *spec.key]))
        self._made: dict[str, Folder] = {}

    def current_folders(self) -> list[str]:
        """Return the partition folders in the current manifest, oldest first."""
        return next((folders for _, folders in self._versions()), [])

    def read(self, periods: Sequence | None = None) -> DataFrame:
        """Read the current snapshot for all or the given periods, isolated from later writes."""
        partitions = self._stacks()
        if periods is not None:
            requested = set(map(self.spec.period_folder, periods))
            partitions = {
                period: layers
                for period, layers in partitions.items()
                if period in requested
            }
        latest_df = self._newest(list(partitions.values()))
        return latest_df.filter(F.isnull("is_deleted")).select(*self.spec.columns)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any with the same key. Keys in ``df`` must be unique."""
        self._add_layer(self.spec.fit(df))

    def replace_groups(self, df: DataFrame, groups_df: DataFrame) -> None:
        """Replace the existing rows that match ``groups_df`` with ``df``.

        ``groups_df`` must include the period column and cover every row in ``df``.
        """
        existing_df = self.read(self.spec.periods_of(groups_df))
        old_keys_df = lookup_join(
            existing_df, groups_df, groups_df.columns, "left_semi"
        ).select(*self._identity)
        changes_df = union_by_name(
            [self.spec.fit(df), old_keys_df.withColumn("is_deleted", F.lit(True))]
        )
        self._add_layer(
            last_per_key(changes_df, self._identity, [F.isnull("is_deleted")])
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self.spec.fit(df), beside=[])

    def superseded_snapshots(self, versions_kept: int = RETAINED_VERSIONS) -> list[str]:
        """Return the older snapshot folders that no retained version references."""
        retained = dict(islice(self._versions(), versions_kept))
        referenced = {
            folder.partition("/")[0]
            for folders in retained.values()
            for folder in folders
        }
        candidates = (
            f"snapshot={n}" for n in self._snapshots() if n < min(retained, default=0)
        )
        return [name for name in candidates if name not in referenced]

    def expire(self, versions_kept: int = RETAINED_VERSIONS) -> None:
        """Delete the :meth:`superseded_snapshots` written by this instance.

        Snapshots from earlier runs are left to the folder owner's retention policy.
        """
        if len(self._made) > versions_kept:
            for name in self._made.keys() & set(
                self.superseded_snapshots(versions_kept)
            ):
                folder = self._made.pop(name)
                folder.file_system.delete(folder.path, True)

    def _add_layer(self, df: DataFrame) -> None:
        self._publish(df, beside=self.current_folders())
        to_compact = [
            layers
            for layers in self._stacks().values()
            if len(layers) > self.max_layers
        ]
        if to_compact:
            self._merge(to_compact)
            self.expire()

    def _merge(self, partitions: list[list[str]]) -> None:
        """Compact each partition's deltas, including the base once they add up to its size."""
        full_merges, delta_merges = [], []
        for base, *deltas in partitions:
            if (
                sum(self._subfolder(name).size() for name in deltas)
                >= self._subfolder(base).size()
            ):
                full_merges.append([base, *deltas])
            else:
                delta_merges.append(deltas)
        df = (
            self._newest(full_merges)
            .filter(F.isnull("is_deleted"))
            .unionByName(self._newest(delta_merges))
        )
        compacted = {
            folder for layers in (*full_merges, *delta_merges) for folder in layers
        }
        self._publish(
            df,
            beside=[name for name in self.current_folders() if name not in compacted],
        )

    def _publish(self, df: DataFrame, beside: list[str]) -> None:
        snapshot = f"snapshot={max(self._snapshots(), default=0) + 1}"
        period_col = self.spec.period
        target = self._subfolder(snapshot)
        # Sort by key so that queries filtering on a few networks can skip most row groups.
        layer_df = (
            self._layer.pad(df)
            .hint("rebalance", period_col)
            .sortWithinPartitions(self._identity)
        )
        layer_df.write.partitionBy(period_col).parquet(str(target))
        self._made[snapshot] = target
        new_folders = [
            f"{snapshot}/{name}"
            for name in target.names()
            if name.startswith(f"{period_col}=")
        ]
        target.write_note(_MANIFEST_FILE, "\n".join(beside + new_folders))

    def _newest(self, partitions: list[list[str]]) -> DataFrame:
        """Return the latest row per key, including tombstones.

        Only deltas are deduplicated. Base layers, which hold most rows, need just an anti join.
        """
        base_df = self._scan([layers[0] for layers in partitions]).drop("snapshot")
        if not (deltas := [folder for layers in partitions for folder in layers[1:]]):
            return base_df
        changes_df = self._scan(deltas)
        unchanged_df = lookup_join(
            base_df, changes_df.select(self._identity), self._identity, "left_anti"
        )
        latest_df = last_per_key(changes_df, self._identity, ["snapshot"]).drop(
            "snapshot"
        )
        return unchanged_df.unionByName(latest_df)

    def _scan(self, folders: list[str]) -> DataFrame:
        columns = {**self._layer.columns, "snapshot": "int"}
        root = str(self.folder)
        if not folders:
            return no_rows(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in folders))

    def _stacks(self) -> dict[str, list[str]]:
        layers_by_partition = defaultdict(list)
        for folder in self.current_folders():
            layers_by_partition[folder.partition("/")[2]].append(folder)
        return layers_by_partition

    def _snapshots(self) -> list[int]:
        """Return the IDs of all snapshot folders, newest first."""
        parts = (name.partition("=") for name in self.folder.names())
        return sorted(
            (int(n) for prefix, _, n in parts if prefix == "snapshot"), reverse=True
        )

    def _versions(self) -> Iterator[tuple[int, list[str]]]:
        """Yield each committed snapshot's ID and the folders in its manifest, newest first."""
        for snapshot_id in self._snapshots():
            if (
                manifest := self.folder.read_note(
                    f"snapshot={snapshot_id}/{_MANIFEST_FILE}"
                )
            ) is not None:
                yield snapshot_id, manifest.split()

    def _subfolder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}")
