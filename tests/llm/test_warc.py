"""Test WARC derivative records with an independent parser. All archives are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import time
import tracemalloc
import zlib
from email.parser import BytesHeaderParser
from pathlib import Path

import pyarrow as pa
import pytest

from cutover.llm.html_text import ParsedPage, parse_html
from cutover.llm.warc import (
    build_derivatives,
    read_archives,
    stream_derivatives,
    write_archives,
)
from cutover.llm.warc_records import read_records, decompress_body
from tests.llm.corpus import create_df, get_physical_plan
from tests.support import assert_tables_equal, tuples

ARCHIVE_SCHEMA = "path string, content binary"
HTML_PAGE = (
    "<title>Caf&eacute;</title><p>Un <b>caf</b>é<br>noir <a href='/x?a=1&amp;b'>ici</a>"
)


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block: bytes, kind: str = "response", **fields: str) -> bytes:
    fields = {
        "Type": kind,
        "Date": "2025-01-01T00:00:00Z",
        "Target_URI": "http://a.test/",
    } | fields
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def build_http_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def parse_records(stream: bytes) -> list[tuple]:
    records = []
    while stream:
        raw_headers, rest = stream.removeprefix(b"WARC/1.1\r\n").split(b"\r\n\r\n", 1)
        headers = BytesHeaderParser().parsebytes(raw_headers)
        length = int(headers["Content-Length"])
        assert rest[length : length + 4] == b"\r\n\r\n"
        assert headers["WARC-Block-Digest"] == sha1_digest(rest[:length])
        records.append((headers, rest[:length]))
        stream = rest[length + 4 :]
    return records


def test_response_yields_linked_conversion_and_metadata_records(spark):
    payload = gzip.compress(HTML_PAGE.encode("latin-1"))
    chunks = (payload[:9], payload[9:], b"")
    chunked_body = b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
    headers = [
        "Content-Type: text/html;\r\n charset=iso-8859-1",
        "Content-Encoding: gzip",
    ]
    block = build_http_response(
        chunked_body, *headers, "Transfer-Encoding: chunked", "Vary: a", "Vary: b"
    )
    digests = {
        "Block_Digest": sha1_digest(block),
        "Payload_Digest": sha1_digest(payload),
    }
    members = [
        record(b"GET /", "request"),
        record(block, Record_ID="<urn:one>", **digests),
    ]
    archives_df = create_df(
        spark, ARCHIVE_SCHEMA, [("a.warc.gz", b"".join(map(gzip.compress, members)))]
    )
    rows = build_derivatives(archives_df).orderBy("record_type").collect()

    (conversion, text), (metadata, content) = parse_records(
        b"".join(row.record for row in rows)
    )
    assert text.decode() == "Un café\nnoir ici"
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for row, fields in zip(rows, (conversion, metadata)):
        assert (row.position, row.problem) == (1, None)
        assert row.record_type == fields["WARC-Type"]
        assert row.refers_to == fields["WARC-Refers-To"] == "<urn:one>"
        assert row.target_uri == fields["WARC-Target-URI"] == "http://a.test/"
        assert (
            row.source_payload_digest
            == fields["WARC-Source-Payload-Digest"]
            == sha1_digest(payload)
        )
    envelope = json.loads(content)
    assert envelope["block"] == {
        "length": len(block),
        "digest": sha1_digest(block),
        "verified": True,
    }
    assert envelope["payload"]["verified"] is True
    assert ["WARC-Record-ID", "<urn:one>"] in envelope["warc"]["headers"]
    assert envelope["http"]["headers"][-2:] == [["Vary", "a"], ["Vary", "b"]]
    assert envelope["page"] == {"title": "Café", "links": ["/x?a=1&b"]}


def test_reports_corrupt_records_and_converts_valid_ones(spark):
    html_header = "Content-Type: text/html"
    valid_record = record(build_http_response(b"<p>fine", html_header))
    compressed = gzip.compress(valid_record)
    valid_output = [("conversion", None), ("metadata", None)]
    cases = {
        "null": (None, [(None, "empty archive")]),
        "empty": (b"", [(None, "empty archive")]),
        "junk": (
            b"junk\nmore\n" + valid_record,
            [(None, "bytes outside any record"), *valid_output],
        ),
        "cut": (
            valid_record + valid_record[:-9],
            [*valid_output, (None, "record cut off")],
        ),
        "gzip": (
            compressed + compressed[:15],
            [*valid_output, (None, "broken gzip stream")],
        ),
        "length": (
            b"WARC/1.0\r\n\r\nx\n" + valid_record,
            [(None, "record without a valid Content-Length"), *valid_output],
        ),
        "image": (
            record(build_http_response(b"\x89", "Content-Type: image/png")),
            valid_output[1:],
        ),
        "not http": (record(b"\x00\x01"), valid_output[1:]),
        "no body": (
            record(build_http_response(b"", html_header + "; charset=nonsense")),
            valid_output,
        ),
        "long": (
            record(build_http_response(b"<p>many words" * 500_000, html_header)),
            valid_output,
        ),
        "coding": (
            record(
                build_http_response(b"x", html_header, "Content-Encoding: compress")
            ),
            [("metadata", "unsupported content coding compress")],
        ),
        "packed body": (
            record(build_http_response(b"x", html_header, "Content-Encoding: br")),
            [("metadata", "broken br body")],
        ),
        "short": (
            record(build_http_response(b"<p>half", html_header, "Content-Length: 14")),
            [(record_type, "body cut off") for record_type, _ in valid_output],
        ),
        "last chunk": (
            record(
                build_http_response(
                    b"e\r\n<p>half", html_header, "Transfer-Encoding: chunked"
                )
            ),
            [(record_type, "body cut off") for record_type, _ in valid_output],
        ),
        "digest": (
            record(
                build_http_response(b"x", html_header),
                Block_Digest=sha1_digest(b"other"),
            ),
            [(record_type, "wrong block digest") for record_type, _ in valid_output],
        ),
    }
    rows = [(path, content) for path, (content, _) in cases.items()] + [
        (None, valid_record)
    ] * 2
    derivatives_df = build_derivatives(create_df(spark, ARCHIVE_SCHEMA, rows)).drop(
        "record"
    )
    actual = tuples(
        derivatives_df, "path", "position", "record_type", "problem", "record_id"
    )
    for path, (_, expected) in cases.items():
        assert [row[2:4] for row in actual if row[0] == path] == expected, path
    duplicate_ids = [row[4] for row in actual if row[0] is None]
    assert (len(duplicate_ids), len(set(duplicate_ids))) == (4, 2)


@pytest.mark.parametrize("n_bytes", [200, 300_000])
@pytest.mark.parametrize("damage", ["header", "middle", "checksum", "cut"])
def test_corrupt_gzip_member_does_not_affect_other_records(n_bytes, damage):
    blocks = [
        random.Random(seed).randbytes(n_bytes).hex().encode() for seed in range(5)
    ]
    members = [gzip.compress(record(block)) for block in blocks]
    original = members[1]
    midpoint = len(members[1]) // 2
    members[1] = {
        "header": b"??" + original[2:],
        "middle": original[:midpoint] + b"\x1f\x8b\x08" * 9 + original[midpoint + 27 :],
        "checksum": original[:-8] + b"????" + original[-4:],
        "cut": original[:midpoint],
    }[damage]
    results = list(read_records(io.BytesIO(b"".join(members) + bytes(100_000))))
    assert [result for result in results if isinstance(result, str)][
        -1
    ] == "broken gzip stream"
    assert [result.body for result in (results[0], *results[-3:])] == [
        blocks[0],
        *blocks[2:],
    ]


@pytest.mark.parametrize("max_bytes", [10**9, 100_000])
@pytest.mark.parametrize("packing", ["plain", "one member", "a member each"])
def test_incorrect_content_length_does_not_affect_other_records(packing, max_bytes):
    rng = random.Random(0)
    records = []
    expected_bodies = []
    for _ in range(300):
        block = rng.randbytes(rng.choice([20, 500, 40_000])).hex().encode()
        length_error = rng.choice([0] * 12 + [-30, -1, 7, 2_000, 500_000, 10**15])
        length_headers = (
            b"Length: %d" % length for length in (len(block), len(block) + length_error)
        )
        records.append(record(block).replace(*length_headers))
        expected_bodies.append(None if length_error else block)
    archive = b"".join(
        map(gzip.compress, records) if packing == "a member each" else records
    )
    archive = gzip.compress(archive, 1) if packing == "one member" else archive
    results = read_records(io.BytesIO(archive), max_bytes)
    assert [getattr(result, "body", None) for result in results] == expected_bodies


def test_rejects_content_length_extending_to_end_of_later_gzip_member():
    valid_record = record(b"x" * 100)
    invalid_record = valid_record.replace(
        b"Length: 100", b"Length: %d" % (100 + len(valid_record))
    )
    results = read_records(
        io.BytesIO(
            b"".join(
                map(
                    gzip.compress,
                    [invalid_record, valid_record[:-2], valid_record[:-4]],
                )
            )
        )
    )
    assert [getattr(result, "body", None) for result in results] == [
        None,
        b"x" * 100,
        b"x" * 100,
    ]


def test_oversized_block_yields_metadata_without_parsing_nested_records(spark):
    inner_record = record(build_http_response(b"<p>inside", "Content-Type: text/html"))
    block = build_http_response(inner_record * 2_000, "Content-Type: application/warc")
    archives_df = create_df(
        spark,
        ARCHIVE_SCHEMA,
        [("a", record(block, Block_Digest=sha1_digest(block)) + inner_record)],
    )
    oversized_row, *other_rows = build_derivatives(
        archives_df, max_bytes=1_000
    ).collect()
    assert (oversized_row.record_type, oversized_row.problem, len(other_rows)) == (
        "metadata",
        "record too large",
        2,
    )
    envelope = json.loads(parse_records(oversized_row.record)[0][1])
    assert envelope["block"] == {
        "length": len(block),
        "digest": sha1_digest(block),
        "verified": True,
    }
    assert envelope["http"]["headers"] == [["Content-Type", "application/warc"]]


def test_io_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size):
            if self.tell():
                raise OSError("connection lost")
            return super().read(size)

    archive = gzip.compress(record(random.Random(0).randbytes(200_000)))
    with pytest.raises(OSError, match="connection lost"):
        list(read_records(FailingStream(archive)))


def test_memory_usage_is_bounded_for_large_archives():
    archive = io.BytesIO(gzip.compress(record(bytes(100_000)) * 10) * 200)
    tracemalloc.start()
    n_bytes = sum(len(warc_record.body) for warc_record in read_records(archive))
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 200_000_000 > 100 * peak_memory


@pytest.mark.parametrize(
    ("coding", "codec"), [("gzip",) * 2, ("br", "brotli"), ("zstd",) * 2]
)
def test_decompresses_body_within_size_limit(coding, codec):
    content = HTML_PAGE.encode() * 5_000
    body = pa.compress(content, codec, asbytes=True)
    assert decompress_body(body, coding) == content
    with pytest.raises(ValueError, match="too large"):
        decompress_body(body, coding, max_bytes=1_000)
    with pytest.raises(ValueError, match="broken"):
        decompress_body(body[: len(body) // 2], coding)


@pytest.mark.parametrize("derive", [build_derivatives, stream_derivatives])
def test_empty_input_yields_no_rows_and_null_archive_is_reported(spark, derive):
    assert derive(create_df(spark, ARCHIVE_SCHEMA, [])).collect() == []
    assert tuples(
        derive(create_df(spark, ARCHIVE_SCHEMA, [(None, None)])), "problem"
    ) == [("empty archive",)]


def test_stream_derivatives_matches_build_derivatives(spark, tmp_path):
    records = [
        record(build_http_response(b"<p>page %d" % i, "Content-Type: text/html"))
        for i in range(9)
    ]
    (tmp_path / "plain 100% #1?.warc").write_bytes(b"".join(records[:4]))
    (tmp_path / "größe.warc.gz").write_bytes(
        b"junk".join(map(gzip.compress, records[4:]))
    )
    (tmp_path / "empty.warc").touch()
    archives_df = read_archives(spark, str(tmp_path))
    streamed_df = stream_derivatives(archives_df)
    assert "content:binary" not in get_physical_plan(streamed_df)
    assert_tables_equal(streamed_df, build_derivatives(archives_df))
    expected_counts = [(None, 18), ("broken gzip stream", 4), ("empty archive", 1)]
    assert tuples(streamed_df.groupBy("problem").count()) == expected_counts


def test_archive_files_round_trip(spark, tmp_path):
    texts = [f"text {i}\r\n\r\nWARC/1.1 größe".encode() for i in range(6)]
    texts.append(b"x" * 2**24)
    records = [
        record(build_http_response(text, "Content-Type: text/plain")) for text in texts
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[2:])))
    write_archives(
        build_derivatives(read_archives(spark, str(tmp_path))), str(tmp_path / "out")
    )
    files = Path(tmp_path, "out", "record_type=conversion").glob("*.gz")
    written_blocks = [
        block
        for file in files
        for _, block in parse_records(gzip.decompress(file.read_bytes()))
    ]
    assert sorted(written_blocks) == texts
    reloaded_archives = [
        row.content for row in read_archives(spark, str(tmp_path / "out")).collect()
    ]
    assert (
        sum(
            len(list(read_records(io.BytesIO(content))))
            for content in reloaded_archives
        )
        == 14
    )
    assert all(
        len(parse_records(zlib.decompressobj(31).decompress(content))) == 1
        for content in reloaded_archives
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        (
            '<!DOCTYPE html><script>a = "</p>"</SCRIPT >b<style>p{}</style><!-- <p>c -->d',
            "bd",
        ),
        ('<img alt="a > b" src=it\'s>1 < 2 &lt;p&gt;\n&nbsp; 3', "1 < 2 <p> 3"),
        ("<ul><li>a<li>b</ul>c<script>never closed", "a\nb\nc"),
        ("<scripted>shown</scripted>", "shown"),
    ],
)
def test_parse_html_extracts_visible_text(markup, text):
    assert parse_html(markup) == ParsedPage(text, None, [])


@pytest.mark.parametrize(
    "broken", ["<", "<a ", "<!--", "<script>", '<a b="', "<a b= ", "&#9"]
)
def test_parses_malformed_html_in_linear_time(broken):
    start_time = time.process_time()
    parse_html(broken * 100_000 + "&#" + "9" * 9_000)
    assert time.process_time() - start_time < 3
