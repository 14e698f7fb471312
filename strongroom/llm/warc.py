"""Write web pages to reproducible, sharded WARC archives and read them back.

Pages are range-partitioned by id and sorted. Each partition rolls over to a new file based on
compressed size. Range bounds, record ids and dates depend only on the pages and the arguments, so
reruns produce byte-identical output regardless of input partitioning.

Duplicate payloads are detected from digests alone. The result reaches the writer as a revisit
marker row that sorts just before its page, so payloads are shuffled only once.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import outputs
from strongroom.llm import warc_records as records
from strongroom.llm.frames import null_to_min_long, passes, to_utf8_bytes
from strongroom.llm.tasks import Batches, Columns, rebatch_by_bytes, map_batches
from strongroom.operators.rows import union_all
from strongroom.operators.sizes import get_shuffle_partitions
from strongroom.operators.skew import HotKeys, salted_join

_KEY = ["page", "variant"]

_FILE_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_page long, last_page long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string"
)

_MIN_SHARD_BYTES = 8 * 2**20
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_BYTES_PER_BATCH = 4 * 2**20

# Maximum number of exact duplicates of a row that can stay in one task without salting.
_REPEATS_PER_TASK = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Write one WARC record per row, with the UTF-8 encoded HTML as its payload.

    Among pages with identical payloads, the largest ``page_id`` is written as a response and the
    rest as revisits. Null HTML is treated as empty, a null URL becomes ``about:blank`` and null ids
    sort first. Rows with the same id are ordered by hash, and all but one of a set of exact
    duplicates are revisits. Empty input produces an empty manifest.

    Args:
        captured_at: Timestamp for all records. A naive datetime is treated as UTC.
        max_file_bytes: Maximum file size. Only a file with a single page can exceed it.
        min_revisit_bytes: Payloads below this size are always stored in full.
        shards: Number of range partitions. Defaults to the shuffle partition count, or fewer for
            small inputs.

    Returns:
        The manifest: each ``file`` with its ``n_records``, ``n_bytes``, ``sha256``, ``first_page``
        and ``last_page``. File names sort in page order.
    """
    spark = pages.sparkSession
    folder = outputs.create_output_folder(spark, folder)
    captured_at = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    df = pages.select(
        null_to_min_long("page_id").alias("page"),
        F.xxhash64(to_utf8_bytes("url"), to_utf8_bytes("html")).alias("variant"),
        F.col("page_id").cast("long"),
        "url",
        to_utf8_bytes("html").alias("payload"),
    )
    write = partial(
        _write_shard,
        folder=folder,
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        max_file_bytes=max_file_bytes,
        min_revisit_bytes=min_revisit_bytes,
    )

    with passes(spark) as scratch:
        # WARC readers expect SHA-1 in records, but collisions make it unsafe for deduplication.
        payload_stats = {
            "digest": F.unhex(F.sha2("payload", 256)),
            "size": F.length("payload"),
        }
        digests = scratch.keep(df.withColumns(payload_stats).drop("payload"))
        key_counts = digests.groupBy(*_KEY).agg(F.count("*").alias("repeats"))
        hot_key_counts = scratch.keep(
            key_counts.filter(F.col("repeats") > _REPEATS_PER_TASK)
        )
        if not hot_key_counts.isEmpty():
            hot_keys = HotKeys(digests.select(*_KEY))
            df = _salt_hot_duplicates(df, hot_key_counts, hot_keys)
            digests = scratch.keep(
                _salt_hot_duplicates(digests, hot_key_counts, hot_keys)
            )

        revisits = _find_revisits(digests.filter(F.col("size") >= min_revisit_bytes))
        bounds = _compute_range_bounds(digests, shards)
        partitioned = union_all([df, revisits]).repartitionById(
            len(bounds) + 1, _shard_id(bounds)
        )
        ordered = partitioned.sortWithinPartitions(*_KEY, F.col("original").isNull())
        return outputs.commit_manifest(
            map_batches(ordered, write, _FILE_SCHEMA), folder
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from archives committed by ``write_warc``. Corrupt files raise an error.

    Returns:
        ``page_id``, ``url``, ``record_type``, the page that a revisit ``refers_to``, the full
        payload's ``payload_bytes`` and ``payload_digest``, a response's ``payload``, and ``file``.
    """
    archives = outputs.repartition_by_file(outputs.read_manifest(spark, folder))
    read = partial(_read_archives, folder=outputs.full_uri(spark, folder))
    return map_batches(archives, read, _RECORD_SCHEMA)


def _salt_hot_duplicates(
    df: DataFrame, hot_key_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Give each duplicate of a hot key its own key so that range partitioning can split them.

    The duplicates are identical, so one row is exploded back out instead of numbering them all.
    """
    joined = salted_join(
        df, hot_key_counts, _KEY, "left", hot_keys, salt=F.spark_partition_id()
    )
    chunk_starts = F.sequence(F.lit(0), F.col("repeats") - 1, F.lit(_REPEATS_PER_TASK))
    chunk_end = F.least(F.col("first") + _REPEATS_PER_TASK, F.col("repeats")) - 1
    salted = (
        joined.filter("repeats is not null")
        .dropDuplicates(_KEY)
        .withColumn("first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *_KEY, "first")
        .withColumn("number", F.explode(F.sequence("first", chunk_end)))
        .withColumn("variant", F.xxhash64("variant", "number"))
    )
    return union_all([joined.filter("repeats is null"), salted]).select(*df.columns)


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the key of each page with a duplicate payload and the ``original`` it refers to."""
    originals = digests.groupBy("digest").agg(
        F.max(F.struct(*_KEY, "page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        digests.select("digest", *_KEY), originals.filter("copies > 1"), "digest"
    )
    revisits = duplicates.filter("page != original.page or variant != original.variant")
    return revisits.select(*_KEY, "original")


def _compute_range_bounds(digests: DataFrame, shards: int | None) -> list[dict]:
    """Return the boundary keys that split the pages into ranges of roughly equal byte size.

    Spark's own range bounds vary between runs. These come from a deterministic hash-based sample,
    weighted by page size and capped in proportion to the number of shards.
    """
    size = F.col("size") + _HEADER_BYTES
    if shards is None:
        shards_by_size = (
            digests.agg(F.sum(size)).first()[0] or 0
        ) // _MIN_SHARD_BYTES + 1
        shards = min(shards_by_size, get_shuffle_partitions(digests.sparkSession))
    uniform = (F.shiftrightunsigned(F.xxhash64(*_KEY), 12) + 0.5) / 2**52
    ranked_keys = digests.orderBy(-F.log(uniform) / size, *_KEY).select(*_KEY)
    sample = sorted(set(ranked_keys.take(shards * _SAMPLES_PER_SHARD)))
    split_indices = sorted(
        {len(sample) * shard // shards for shard in range(shards)} - {0}
    )
    return [sample[index].asDict() for index in split_indices]


def _shard_id(range_bounds: list[dict]) -> Column:
    """Count the range bounds less than or equal to a row's key, using binary search."""
    bounds = F.from_json(
        F.lit(json.dumps(range_bounds)), "array<struct<page: long, variant: long>>"
    )
    strides = [
        2**power for power in reversed(range(len(range_bounds).bit_length() + 1))
    ]

    def advance(position: Column, stride: Column) -> Column:
        can_advance = F.get(bounds, position + stride - 1) <= F.struct(*_KEY)
        return F.when(can_advance, position + stride).otherwise(position)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _write_shard(
    batches: Batches,
    folder: str,
    date: str,
    max_file_bytes: int,
    min_revisit_bytes: int,
) -> Columns:
    page_records = _iter_page_records(batches, date, min_revisit_bytes)
    page_id, record = next(page_records, (None, None))
    file_counter = count()
    while record:
        name = f"part-{TaskContext.get().partitionId():06d}-{next(file_counter):06d}.warc.gz"
        warcinfo = _build_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        first_page = page_id
        with outputs.new_file(f"{folder}/{name}") as archive:
            archive.write(warcinfo)
            while record and (not n_records or size + len(record) <= max_file_bytes):
                archive.write(record)
                checksum.update(record)
                size, n_records, last_page = size + len(record), n_records + 1, page_id
                page_id, record = next(page_records, (None, None))
        yield [name], [n_records], [size], [checksum.hexdigest()], [first_page], [
            last_page
        ]


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    metadata = {"software": "strongroom", "format": "WARC File Format 1.1"}
    return records.build_compressed_record(fields, records.format_fields(metadata))


def _iter_page_records(
    batches: Batches, date: str, min_revisit_bytes: int
) -> Iterator[tuple[int | None, bytes]]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in rebatch_by_bytes(batches, "payload")
    )
    for _, group in groupby(rows, itemgetter(*_KEY)):
        original, copy_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            yield row["page_id"], _build_page_record(
                row, next(copy_counter), original, date
            )
            if original is None and len(row["payload"]) >= min_revisit_bytes:
                original = row


def _build_page_record(
    page: dict, copy_index: int, original: dict | None, date: str
) -> bytes:
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(
            date, page["page"], page["variant"], copy_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": records.target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": records.digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return records.build_compressed_record(
            fields, records.build_http_header(len(payload)) + payload
        )
    fields |= {
        "WARC-Profile": records.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": records.record_id(
            date, original["page"], original["variant"], 0
        ),
        "WARC-Refers-To-Target-URI": records.target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return records.build_compressed_record(
        fields, records.build_http_header(len(payload))
    )


def _read_archives(batches: Batches, folder: str) -> Columns:
    rows, size = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row, record_bytes in _read_archive(
            folder, entry["file"], entry["n_records"]
        ):
            rows.append(row)
            size += record_bytes + _HEADER_BYTES
            if size >= _BYTES_PER_BATCH:
                yield list(zip(*rows))
                rows, size = [], 0
    if rows:
        yield list(zip(*rows))


def _read_archive(
    folder: str, name: str, expected_count: int
) -> Iterator[tuple[tuple, int]]:
    file_system, path = outputs.resolve_filesystem(f"{folder}/{name}")
    actual_count = 0
    with file_system.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as archive:
        for fields, block in records.read_records(gzip.GzipFile(fileobj=archive)):
            if fields["warc-type"] != "warcinfo":
                actual_count += 1
                yield (*_parse_page_record(fields, block), name), len(block)
    if actual_count != expected_count:
        raise ValueError(
            f"{name} holds {actual_count} pages but its manifest lists {expected_count}."
        )


def _parse_page_record(fields: dict[str, str], block: bytes) -> tuple:
    http_header, _, payload = block.partition(records.BLANK_LINE)
    record_type = fields["warc-type"]
    if record_type == "response":
        payload_fields = len(payload), records.digest(payload), payload
    else:
        length = records.parse_fields(http_header)["content-length"]
        payload_fields = int(length), fields["warc-payload-digest"], None
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return page_id, fields["warc-target-uri"], record_type, refers_to, *payload_fields
