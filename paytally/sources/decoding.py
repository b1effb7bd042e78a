"""Apply a per-file decoder in parallel Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.schemas import Columns, to_ddl

UNREADABLE = "unreadable"

_ROWS_PER_BATCH = 10_000


def decode_files(
    files: DataFrame,
    decoder: Callable[[bytes], Iterable[tuple]],
    columns: Columns,
    error_row: tuple,
) -> DataFrame:
    """Replace each file's ``content`` with the rows from ``decoder``, using ``columns`` as their schema.

    If decoding fails, the file produces only ``error_row``. Filter the files first, because
    Spark cannot push predicates down through the decoder.
    """
    decoded_schema = StructType.fromDDL(to_ddl(columns))
    output_schema = StructType([*files.drop("content").schema, *decoded_schema])
    decoded_arrow_schema = to_arrow_schema(decoded_schema)
    output_arrow_schema = to_arrow_schema(output_schema)

    def to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), schema=decoded_arrow_schema
            )

    def try_decode_file(content: bytes) -> list[pa.RecordBatch]:
        try:
            return list(to_record_batches(iter(decoder(content))))
        except MemoryError:
            raise
        except Exception:
            # Corrupt files can raise archive, syntax, lookup or numeric errors, even on the last row.
            return list(to_record_batches(iter([error_row])))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for file_idx, content in enumerate(batch["content"]):
                for decoded_batch in try_decode_file(content.as_py()):
                    file_metadata = metadata.take([file_idx] * len(decoded_batch))
                    yield pa.record_batch(
                        [*file_metadata.columns, *decoded_batch.columns],
                        schema=output_arrow_schema,
                    )

    return files.mapInArrow(decode_partition, output_schema)
