"""List and read published files stored as ``<root>/<network_id>/<path>``.

Tasks list the folders once, the listing is filtered as a DataFrame, and tasks then read only the
matching files. Spark's built-in file source skips empty files and names like ``_draft``, and fails
on names containing a colon. Every reader here returns network_id, path, modified_at and content.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paytally.schemas import FILE_KEY, INPUT_SCHEMAS, to_ddl
from paytally.sources.tables import literal_table
from paytally.storage.folders import Folder

_LISTING_SCHEMA = pa.schema(
    {
        "network_id": pa.int64(),
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_NETWORK_FOLDER = re.compile(r"-?[0-9]+")
_IGNORED_SUFFIXES = (".crc", "._COPYING_", "_SUCCESS")
_BYTES_PER_BATCH = 16 << 20


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI with a scheme to an Arrow file system and path for use in a task."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def has_suffix(suffixes: Sequence[str]) -> Column:
    """Check whether ``path`` ends with one of the suffixes, ignoring case."""
    return F.col("path").rlike(rf"(?i:{'|'.join(map(re.escape, suffixes))})\z")


def _is_network_id(name: str) -> bool:
    """Check whether a folder name is a signed 64-bit integer in canonical decimal form."""
    is_canonical_int = _NETWORK_FOLDER.fullmatch(name) and str(int(name)) == name
    return bool(is_canonical_int) and -(2**63) <= int(name) < 2**63


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the network_id, path and modified_at of every network's files without opening them."""
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"there is no input folder {folder}")
    root_uri = str(folder)

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_location(root_uri)
        for network_id in (
            value for batch in batches for value in batch["network_id"].to_pylist()
        ):
            network_dir = f"{base_path}/{network_id}"
            if file_system.get_file_info(network_dir).is_file:
                continue
            entries = file_system.get_file_info(
                fs.FileSelector(network_dir, recursive=True)
            )
            files = [
                f
                for f in entries
                if f.is_file and not f.path.endswith(_IGNORED_SUFFIXES)
            ]
            paths = [f.path[len(network_dir) + 1 :] for f in files]
            modified_times = [f.mtime for f in files]
            yield pa.record_batch(
                [[network_id] * len(files), paths, modified_times],
                schema=_LISTING_SCHEMA,
            )

    networks = [(int(name),) for name in folder.names() if _is_network_id(name)]
    return literal_table(spark, networks, {"network_id": "bigint"}).mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def _read_content(file_system: fs.FileSystem, path: str) -> bytes:
    try:
        with file_system.open_input_file(path) as source:
            return source.read()
    except FileNotFoundError:
        return b""


def with_file_content(listing: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column to rows from :func:`list_files`. Missing files get empty content."""
    spark = listing.sparkSession
    root_uri = str(Folder(spark, root))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_location(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file in enumerate(batch.select(FILE_KEY).to_pylist(), 1):
                contents.append(
                    _read_content(
                        file_system, f"{base_path}/{file['network_id']}/{file['path']}"
                    )
                )
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    metadata = batch[end - len(contents) : end]
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    # The listing is tiny, so Spark would coalesce it into one partition without an explicit count.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = listing.select(*_LISTING_SCHEMA.names).repartition(
        num_partitions, *FILE_KEY
    )
    return repartitioned.mapInArrow(
        read_partition, to_ddl(INPUT_SCHEMAS["workbook_files"])
    )


def read_files(
    spark: SparkSession, root: str, condition: Column | None = None
) -> DataFrame:
    """Read every network's files, optionally filtering the listing by ``condition`` first."""
    listing = list_files(spark, root)
    return with_file_content(
        listing if condition is None else listing.where(condition), root
    )


def read_named_files(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Read files given as ``<network_id>/<path>``, with null modified_at. Missing files get empty content."""
    file_keys = []
    for name in dict.fromkeys(names):
        network_id, _, path = name.partition("/")
        if not (_is_network_id(network_id) and path):
            raise ValueError(f"expected <network_id>/<path>, got {name!r}")
        file_keys.append((int(network_id), path))
    listing = literal_table(
        spark, file_keys, {"network_id": "bigint", "path": "string"}
    )
    return with_file_content(
        listing.withColumn("modified_at", F.lit(None).cast("timestamp")), root
    )
