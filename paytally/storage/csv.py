"""CSV exports for dashboards: UTF-8, a header, ISO dates, doubled quotes and nulls as empty fields.

Each export is written to a new ``export=N`` folder and becomes current once its ``_complete``
marker exists. A failed export therefore leaves the previous one current, readers never see a
partial export, and nothing under a user's folder is ever deleted.
"""

from __future__ import annotations

import io
import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.functions.numbers import finite
from paytally.sources.files import open_location
from paytally.storage.folders import Folder

log = logging.getLogger(__name__)

_EXPORT = re.compile(r"export=([1-9][0-9]*)")
_COMPLETION_MARKER = "_complete"

# Match Spark's encoding of values in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _list_export_numbers(folder: Folder) -> list[int]:
    """Return the numbers of all exports, including incomplete ones, newest first."""
    matches = map(_EXPORT.fullmatch, folder.entries())
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def current_export(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete export.

    Raises:
        FileNotFoundError: If the location has no complete export.
    """
    for number in _list_export_numbers(Folder(spark, location)):
        export_path = f"{location}/export={number}"
        if Folder(spark, export_path).read_note(_COMPLETION_MARKER) is not None:
            return export_path
    raise FileNotFoundError(f"{location} holds no complete export")


def superseded_exports(spark: SparkSession, location: str) -> list[str]:
    """List exports older than the :func:`current_export`, which a retention policy may remove."""
    export_paths = [
        f"{location}/export={number}"
        for number in _list_export_numbers(Folder(spark, location))
    ]
    return export_paths[export_paths.index(current_export(spark, location)) + 1 :]


def _format_plain_decimal(name: str) -> Column:
    """Format a number as a string, avoiding Spark's scientific notation from 1.0E7 upward."""
    value = finite(name)
    decimal_str = F.regexp_replace(
        value.try_cast("decimal(38, 12)").cast("string"), r"(?<=\d)0+$", ""
    )
    return F.coalesce(F.when(F.abs(value) >= 1e7, decimal_str), value.cast("string"))


def _encode_csv_line(fields: Iterable[Column]) -> Column:
    return F.concat(F.to_csv(F.struct(*fields), _CSV_OPTIONS), F.lit("\n")).cast(
        "binary"
    )


def _partition_value(value: Column) -> Column:
    return F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit(_NULL_PARTITION))


def _partition_folder(name: str, value: str) -> str:
    escape = partial(
        _PARTITION_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}"
    )
    return f"{escape(name)}={escape(value)}"


def _is_arrow_accessible(folder: Folder) -> bool:
    """Check whether Arrow can access a folder created by Spark.

    Arrow does not use the Hadoop configuration and does not support every file system.
    """
    try:
        file_system, path = open_location(str(folder))
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _write_partitions(
    df: DataFrame, export_path: str, partition_by: Sequence[str]
) -> None:
    """Write each task's rows, already sorted by partition, directly to the partition folders.

    Spark's writer has a high per-file overhead for small files, and its driver then moves the
    folders into place sequentially. That commit step is unnecessary because an export is only
    visible once marked complete. Each finished part file is renamed using its task's partition
    ID, so a retry overwrites it.
    """
    data_cols = [name for name in df.columns if name not in partition_by]
    (header,) = (
        df.sparkSession.sql("VALUES (0)")
        .select(_encode_csv_line(map(F.lit, data_cols)))
        .first()
    )

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), task = open_location(export_path), TaskContext.get()
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for partition_values, group in groupby(records, key=lambda record: record[:-1]):
            folder = "/".join(
                [base_path, *map(_partition_folder, partition_by, partition_values)]
            )
            temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
            file_system.create_dir(folder)
            with file_system.open_output_stream(
                temp_path, buffer_size=io.DEFAULT_BUFFER_SIZE
            ) as stream:
                stream.write(header)
                stream.writelines(record[-1] for record in group)
            file_system.move(temp_path, f"{folder}/part-{task.partitionId():05}.csv")
        yield from ()

    lines_df = df.select(
        *partition_by,
        _encode_csv_line(F.col(f"`{name}`") for name in data_cols).alias("_line"),
    )
    lines_df.mapInArrow(write_batches, "unused int").write.format("noop").mode(
        "append"
    ).save()


def write_csv(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as CSV part files that become the :func:`current_export`. NaN becomes null.

    Each task writes one file per ``partition_by`` value in its data, sorted by ``order_by``.
    As in any Spark sort, ``order_by`` may reference columns dropped by the last ``select``.

    Raises:
        FileExistsError: If the location contains non-export data, such as a table or user files.
    """
    spark = df.sparkSession
    folder = Folder(spark, location)
    for name in folder.entries():
        if not _EXPORT.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not an earlier export"
            )
    export_folder = Folder(
        spark, f"{location}/export={max(_list_export_numbers(folder), default=0) + 1}"
    )
    decimal_exprs = {
        name: _format_plain_decimal(name)
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    for name in partition_by:
        # Values that map to the same partition, such as null and "", must sort together.
        df = df.withColumn(name, _partition_value(decimal_exprs.pop(name, F.col(name))))
    if partition_by or order_by:
        df = df.sortWithinPartitions(*partition_by, *order_by)
    formatted_df = df.withColumns(decimal_exprs)
    folder.create()
    if partition_by and _is_arrow_accessible(folder):
        _write_partitions(formatted_df, str(export_folder), partition_by)
    else:
        formatted_df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(
            str(export_folder)
        )
    export_folder.write_note(_COMPLETION_MARKER, "")
    log.info("exported %s", export_folder)


def read_csv(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Read the latest export written by :func:`write_csv`, failing on any malformed record."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.schema(schema).csv(current_export(spark, location))
