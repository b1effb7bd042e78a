"""Read and write WARC 1.1 archives as a table of chunks, so no payload has to fit in memory.

Reads and writes are both streamed. Spark splits payloads into chunk rows before they reach the
writer, and the reader splits a record of any size into rows with a ``record_id``, a ``chunk_no``
and a running payload digest. Tasks access the archives through ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paytally.llm.columns import let
from paytally.llm.staging import settle
from paytally.sources.files import open_location
from paytally.storage.folders import Folder

CHUNK_BYTES = 64 << 10

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 2000


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    return open_location(f"file:{location}" if location.startswith("/") else location)


def _format_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _RECORD_END


def _build_record_headers(record: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede the payload."""
    is_revisit = record["refers_to"] is not None
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": record["size"]},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.UUID(record['name'], version=3).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{_base32(record['sha1'])}",
        "Page-ID": record["id"] and quote(record["id"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if is_revisit else record["size"]),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{uuid.UUID(record['refers_to'], version=3).urn}>"
    return _format_header("WARC/1.1", fields) + http_header


def _compress_records(
    chunks: Iterable[tuple], archive: BinaryIO, date: str, level: int
) -> int:
    """Write each record as a separate gzip member, chunk by chunk, and return the record count."""
    record_count = 0
    for record, data, is_last in chunks:
        if record:
            compressor = zlib.compressobj(level, wbits=31)
            record_count = record_count + 1
            archive.write(compressor.compress(_build_record_headers(record, date)))
        archive.write(compressor.compress(data.as_py()))
        if is_last:
            archive.write(compressor.compress(_RECORD_END) + compressor.flush())
    return record_count


def _write_archive(
    batches: Iterable[pa.RecordBatch], prefix: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's chunks into one archive.

    Writes to a temporary file and renames it on completion. Task retries use the same final name.
    """
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(
            batch["record"].to_pylist(), batch["data"], batch["is_last"].to_pylist()
        )
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    location = f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
    filesystem, path = _resolve_location(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        record_count = _compress_records(
            chain([first_chunk], chunks), archive, date, level
        )
    filesystem.move(temp_path, path)
    yield pa.record_batch({"archive": [location], "records": [record_count]})


def _chunk_payload(payload: Column, chunk_bytes: int) -> Column:
    """Split a payload into an array of ``(data, is_last)``. Empty payloads get one empty chunk."""

    def split_into_chunks(data: Column) -> Column:
        return F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
            ),
            lambda start: F.struct(
                data.substr(start, F.lit(chunk_bytes)).alias("data"),
                (start > F.length(data) - chunk_bytes).alias("is_last"),
            ),
        )

    return let(payload, split_into_chunks)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    compression_level: int = 1,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write a WARC record per row to a shared folder; return the ``records`` count per ``archive``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    id becomes a response record and the others become revisit records that refer to it. Null ids
    sort last, null payloads are treated as empty, and null URLs are written as ``about:blank``.
    Ties are broken by record id, which is derived from the id, URL and payload, so exact duplicate
    rows produce duplicate records. Empty input writes no files, and existing files in the folder
    are not modified.
    """
    payload = F.col("payload")
    df = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # SHA-1 is vulnerable to collision attacks, so detect duplicate payloads with SHA-256.
    df = df.withColumn("content", F.unhex(F.sha2(payload, 256)))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("id", "url", "content"))))
    original_name = F.min_by("name", F.struct(F.col("id").isNull(), "id", "name"))
    originals = settle(
        df.where(F.length(payload) >= min_revisit_bytes)
        .groupBy("content")
        .agg(original_name.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )

    refers_to = F.nullif("original", "name")
    record = F.struct(
        F.col("id").cast("string").alias("id"),
        "url",
        "name",
        refers_to.alias("refers_to"),
        F.length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    stored_payload = F.when(refers_to.isNull(), payload).otherwise(F.lit(b""))
    chunks = (
        df.join(originals, "content", "left")
        .select(record.alias("record"), stored_payload.alias("stored"))
        .select(
            "record",
            F.posexplode(_chunk_payload(F.col("stored"), chunk_bytes)).alias(
                "no", "chunk"
            ),
        )
        .select(F.when(F.col("no") == 0, F.col("record")).alias("record"), "chunk.*")
    )
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    write_partition = partial(
        _write_archive,
        prefix=f"{output_folder}/pages-{uuid.uuid4().hex}",
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        level=compression_level,
    )
    return settle(chunks.mapInArrow(write_partition, "archive string, records long"))


def _read_headers(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(min(limit, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            return fields, bytes_read
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    if bytes_read < limit:
        raise ValueError("a header is cut off or has no end")
    return fields, bytes_read


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one record's chunks. The stream must be positioned just after its version line."""
    headers, _ = _read_headers(stream, _MAX_HEADER_BYTES + 1)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record states no length")
    payload_bytes = int(headers["content-length"])
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload_bytes -= _read_headers(stream, payload_bytes)[1]

    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        if len(data := stream.read(end - start)) < end - start:
            raise ValueError("a payload is cut off")
        digest.update(data)
        yield {
            "record_id": headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": end == payload_bytes,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": _base32(digest.digest()),
            "headers": headers if end == payload_bytes else None,
        }


def iter_archive_chunks(location: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream one archive as rows matching ``CHUNK_SCHEMA``."""
    filesystem, path = _resolve_location(location)
    position = {"archive": location, "record_no": 0}
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        position | chunk for chunk in _read_record(stream, chunk_bytes)
                    )
                    position["record_no"] += 1
                elif line.strip():
                    raise ValueError("no record starts where one should")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield position | {"is_last": True, "error": str(error)}


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files listed in the ``archive`` column as ``CHUNK_SCHEMA`` rows.

    Each payload (the content after any HTTP header) is split into rows with at most ``chunk_bytes``
    of ``data``; an empty payload produces one row. ``digest_so_far`` is the running base32 SHA-1
    through the end of the chunk, so the ``is_last`` row has the full payload digest. That row also
    has the WARC ``headers``. A corrupt archive produces the rows read before the failure, followed
    by an ``error`` row. Null and duplicate paths are dropped; empty input gives an empty result.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for location in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for row in iter_archive_chunks(location, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row.get("data", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    paths = archives.select("archive").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "archive")
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record or error from :func:`read_chunks`, without shuffling payloads.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. A revisit takes both
    from the record it refers to, along with that record's headers as ``original_headers``; all are
    null if that record is missing. ``intact`` indicates whether the header's SHA-1 matches.
    """
    records = settle(chunks.where("is_last").drop("data"))
    headers = F.col("headers")
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    payload = F.struct("bytes_so_far", "digest_so_far")
    revisits = records.where(is_revisit).withColumn("target", headers["warc-refers-to"])
    originals = (
        records.where(~is_revisit)
        .select(
            F.col("record_id").alias("target"),
            payload.alias("payload"),
            headers.alias("of"),
        )
        .join(revisits.select("target").distinct(), "target")
        .dropDuplicates(["target"])
    )
    resolved = (
        records.where(~is_revisit)
        .withColumn("payload", payload)
        .unionByName(
            revisits.join(settle(originals), "target", "left"), allowMissingColumns=True
        )
    )
    expected_digest = F.nullif(
        F.regexp_extract(headers["warc-payload-digest"], "^sha1:(.*)", 1), F.lit("")
    )
    return resolved.select(
        "archive",
        "record_no",
        "record_id",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        (F.col("payload.digest_so_far") == expected_digest).alias("intact"),
        "headers",
        F.col("of").alias("original_headers"),
        "error",
    )
