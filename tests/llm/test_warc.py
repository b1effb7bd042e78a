import base64
import gzip
import hashlib
import tracemalloc
from random import Random

from pyspark import TaskContext

from paytally.llm import queries, sql, warc
from paytally.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_matches_statement,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warc_record(block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    long_text = generate_text(Random(1), 20_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"
    pages = [
        (7, "http://a.example/ü b\r\nWARC-Type: forged", long_text),
        (3, None, long_text),
        (None, "http://b.example/", long_text),
        (4, "http://c.example/", None),
        (5, "http://d.example/", ""),
        (6, "http://e.example/", warc_like_text),
        (6, "http://e.example/", warc_like_text),
        (0, "http://f.example/", "x" * 2000),
    ]
    output_dir = tmp_path / "crawl 1"
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("kept")
    archives_df = warc.write_archives(
        create_documents_df(spark, pages, SCHEMAS["pages"]),
        str(output_dir),
        chunk_bytes=777,
    )
    assert sum(record_count for _, record_count in collect_rows(archives_df)) == len(
        pages
    )
    assert {path.suffix for path in output_dir.iterdir()} == {".txt", ".gz"}

    chunks_df = warc.read_chunks(archives_df, chunk_bytes=1000)
    payloads, buffer = [], b""
    for chunk in chunks_df.orderBy("archive", "record_no", "chunk_no").collect():
        assert len(chunk.data) <= 1000 and chunk.chunk_no == len(buffer) // 1000
        buffer += chunk.data
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(buffer),
            digest(buffer),
        )
        if chunk.is_last:
            payloads.append(buffer.decode())
            buffer = b""
    assert sorted(filter(None, payloads)) == sorted(
        [long_text, warc_like_text, warc_like_text, "x" * 2000]
    )

    summary_df = warc.summarize_records(chunks_df).selectExpr(
        "bigint(headers['page-id'])",
        "record_type",
        "bigint(original_headers['page-id'])",
        "payload_bytes",
        "payload_digest",
        "intact",
    )
    original_ids = {7: 3, None: 3, 5: 4}

    def build_expected_row(page_id, payload):
        record_type = "revisit" if page_id in original_ids else "response"
        return (
            page_id,
            record_type,
            original_ids.get(page_id),
            len(payload),
            digest(payload),
            True,
        )

    assert_rows_equal(
        summary_df,
        [
            build_expected_row(page_id, (html or "").encode())
            for page_id, _, html in pages
        ],
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "v", "ab"), (3, "w", "abc"), (4, "x", "abc")]
    pages_df = create_documents_df(spark, rows, SCHEMAS["pages"])
    archives_df = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    record_types = dict(
        collect_rows(
            warc.summarize_records(warc.read_chunks(archives_df)), "url", "record_type"
        )
    )
    assert record_types == {
        "u": "response",
        "v": "response",
        "w": "response",
        "x": "revisit",
    }


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_write = warc._write_archive

    def fail_once(batches, **options):
        yield from original_write(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    monkeypatch.setattr(warc, "_write_archive", fail_once)
    pages_df = create_documents_df(
        spark, [(n, "u", f"page {n}") for n in range(30)], SCHEMAS["pages"]
    )
    archives = collect_rows(warc.write_archives(pages_df, str(tmp_path)))
    chunks_per_file = [
        list(warc.iter_archive_chunks(str(file), 100)) for file in tmp_path.iterdir()
    ]
    assert sorted(map(len, chunks_per_file)) == sorted(
        record_count for _, record_count in archives
    )
    assert sum(map(len, chunks_per_file)) == 30


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    # Synthetic archives, some deliberately corrupted.
    resource_record = build_warc_record(
        b"plain\r\n\r\ntext", "warc-type: resource", "WARC-Target-URI: file:a", "\tb"
    )
    response_record = build_warc_record(
        b"HTTP/1.1 200 OK\nServer: x\n\nbody",
        "WARC-Type: response",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(b'other')}",
    )
    orphan_revisit = build_warc_record(
        b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:gone>"
    )
    files = {
        "plain.warc": resource_record + response_record + orphan_revisit,
        "one-member.warc.gz": gzip.compress(resource_record + resource_record),
        "cut.warc": resource_record + response_record[:-7],
        "cut.warc.gz": gzip.compress(resource_record)
        + gzip.compress(response_record)[:30],
        "page.warc": b"<html>",
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    archives_df = create_df(
        spark, "archive string", [(None,), *[(str(tmp_path / n),) for n in files] * 2]
    )
    summary_df = warc.summarize_records(warc.read_chunks(archives_df)).selectExpr(
        "substring_index(archive, '/', -1)",
        "url",
        "payload_bytes",
        "intact",
        "error IS NOT NULL",
    )
    resource_row = ("file:a b", 13, None, False)
    error_row = (None, None, None, True)
    assert_rows_equal(
        summary_df,
        [
            ("plain.warc", *resource_row),
            ("plain.warc", None, 4, False, False),
            ("plain.warc", None, None, None, False),
            *[("one-member.warc.gz", *resource_row)] * 2,
            *(
                (name, *row)
                for name in ("cut.warc", "cut.warc.gz")
                for row in (resource_row, error_row)
            ),
            ("page.warc", *error_row),
        ],
    )


def test_reading_large_record_uses_bounded_memory(tmp_path):
    size = 64 << 20
    archive = tmp_path / "huge.warc.gz"
    archive.write_bytes(gzip.compress(build_warc_record(bytes(size)), 1))
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"])
        for chunk in warc.iter_archive_chunks(str(archive), warc.CHUNK_BYTES)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 10


def test_empty_table_writes_no_archive(spark, tmp_path):
    archives_df = warc.write_archives(
        create_documents_df(spark, [], SCHEMAS["pages"]), str(tmp_path)
    )
    assert collect_rows(warc.summarize_records(warc.read_chunks(archives_df))) == []
    assert not any(tmp_path.iterdir())


def test_query_matches_reference_sql(spark, data_dir):
    records_df = queries.warc_round_trip(spark, data_dir)
    assert_matches_statement(records_df, data_dir, sql.WARC_ROUND_TRIP)
