from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from strongroom.llm.queries import warc_round_trip
from strongroom.llm.warc import read_warc, write_warc
from strongroom.llm.warc_records import build_compressed_record, read_records
from tests.llm.samples import make_text, stored, values, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 1, 2, 3, 4, 5)

# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (
        1,
        "http://example.com/a b/ü\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\nстраница",
    ),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/twice", "twice"),
    (4, "http://example.com/twice", "twice"),
    (4, "http://example.com/other", "other"),
    (None, "http://example.com/nameless", "other"),
    (5, "http://example.com/long", make_text(0, 100_000)),
]


def sha1(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def test_edge_case_pages_round_trip(cluster, tmp_path):
    pages = with_conflicting_columns(
        cluster.createDataFrame(EDGE_CASE_PAGES, SCHEMA), "page", "payload"
    )
    write_warc(pages, str(tmp_path), CAPTURE_TIME, shards=3)
    rows = read_warc(cluster, str(tmp_path)).collect()

    assert values(rows, "page_id", "payload_bytes", "payload_digest") == Counter(
        (i, len((html or "").encode()), f"sha1:{sha1(html)}")
        for i, _, html in EDGE_CASE_PAGES
    )
    revisits = [row for row in rows if row.record_type == "revisit"]
    assert values(revisits, "page_id", "refers_to") == Counter(
        [(2, 3), (4, 4), (None, 4)]
    )
    responses = [row.payload.decode() for row in rows if row.record_type == "response"]
    assert sorted(responses) == sorted({html or "" for *_, html in EDGE_CASE_PAGES})
    assert "http://example.com/a%20b/%C3%BC%0D%0AWARC-Type:%20forged" in {
        row.url for row in rows
    }


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(EDGE_CASE_PAGES, SCHEMA)
    write_warc(pages, str(tmp_path), CAPTURE_TIME, min_revisit_bytes=6)
    assert {row.record_type for row in read_warc(spark, str(tmp_path)).collect()} == {
        "response"
    }


def test_file_rollover_is_ordered_and_independent_of_partitioning(cluster, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", make_text(n * (n % 3 > 0), 150))
        for n in range(300)
    ]
    pages = cluster.createDataFrame(rows, SCHEMA)
    runs = []
    for name, df in ("one", pages), ("other", pages.repartition(5)):
        manifest = write_warc(
            df, f"{tmp_path}/{name}", CAPTURE_TIME, 20_000, shards=4
        ).collect()
        runs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).glob("part-*")}
        )
    assert runs[0] == runs[1]
    assert (
        len({name.split("-")[1] for name in runs[0]})
        == 4
        < len(manifest)
        == len(runs[0])
    )

    headers = []
    for entry in sorted(manifest):
        data = runs[0][entry.file]
        assert len(data) == entry.n_bytes <= 20_000
        assert hashlib.sha256(data).hexdigest() == entry.sha256
        (first_record,), *members = [
            list(read_records(io.BytesIO(member)))
            for member in split_gzip_members(data)
        ]
        assert (
            first_record[0]["warc-type"] == "warcinfo"
            and len(members) == entry.n_records
        )
        headers += [fields for ((fields, _),) in members]
    assert [int(header["warc-page-id"]) for header in headers] == list(range(300))
    assert len({header["warc-record-id"] for header in headers}) == 300
    assert {header["warc-date"] for header in headers} == {"2024-01-02T03:04:05Z"}
    assert {header["warc-refers-to"] for header in headers[:297:3]} == {
        headers[297]["warc-record-id"]
    }


def test_skewed_duplicate_rows_are_distributed_across_shards(cluster, tmp_path):
    pages = cluster.range(4000, numPartitions=4).selectExpr(
        "least(id, 1000) as page_id"
    )
    pages = pages.selectExpr(
        "*", "'http://example.com' as url", "string(page_id) as html"
    )
    manifest = write_warc(pages, str(tmp_path), CAPTURE_TIME, shards=8).collect()
    assert max(entry.n_records for entry in manifest) < 1000

    rows = read_warc(cluster, str(tmp_path)).collect()
    responses = {(page_id, "response", None): 1 for page_id in range(1001)}
    revisits = {(1000, "revisit", 1000): 2999}
    assert values(rows, "page_id", "record_type", "refers_to") == responses | revisits

    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    headers = {
        header["warc-record-id"]: header for header, _ in read_records(io.BytesIO(data))
    }
    assert len(headers) == len(rows) + len(manifest)
    (original_id,) = {
        header["warc-refers-to"]
        for header in headers.values()
        if "warc-refers-to" in header
    }
    assert headers[original_id]["warc-type"] == "response"


def test_detects_corrupt_record_and_truncated_archive(spark, tmp_path):
    # A record and an archive are corrupted on purpose.
    record = gzip.decompress(
        build_compressed_record({"WARC-Record-ID": "<id>"}, b"payload")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(record.replace(b"payload", b"paylord"))))

    write_warc(
        spark.createDataFrame(EDGE_CASE_PAGES[:3], SCHEMA), str(tmp_path), CAPTURE_TIME
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    archive.write_bytes(
        b"".join(map(gzip.compress, split_gzip_members(archive.read_bytes())[:-1]))
    )
    with pytest.raises(PythonException, match="manifest lists 3"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(
        spark.createDataFrame([], SCHEMA).limit(0), str(tmp_path), CAPTURE_TIME
    ).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_query_lists_every_page(spark, data_dir):
    pages = sorted(stored(data_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = []
    for page_id, html in pages:
        record = (
            ("response", None)
            if page_id == max_id_by_html[html]
            else ("revisit", max_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), sha1(html), *record))
    assert sorted(warc_round_trip(spark, data_dir).collect()) == expected
