"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``. Results contain
digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.mixing import MixConfig, mix_sources
from strongroom.llm.multiprobe import find_nearest_neighbours
from strongroom.llm.packing import SequenceLimits, pack_sequences
from strongroom.llm.pigeonhole import find_near_duplicate_vectors
from strongroom.llm.recompression import remove_repeated_words
from strongroom.llm.simhash import find_near_duplicate_groups
from strongroom.llm.suffix_array import remove_repeated_bytes
from strongroom.llm.token_files import read_token_files, write_token_files
from strongroom.llm.toxicity import ToxicityModel, fit_toxicity
from strongroom.llm.warc import read_warc, write_warc
from strongroom.sources.scratch import new_scratch_path

REPEATED_WORDS = 35
REPEATED_BYTES = 100
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MIN_COSINE = 0.98
TOXIC_SCORE = 0.5
SOURCE_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=256, loss_tokens=2048)
MAX_PADDING = 16

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURE_TIME = datetime(2024, 7, 1)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the holdout set."""
    labels = table(documents.sparkSession, sf_dir, "labels")
    return fit_toxicity(documents, labels.filter(~is_held_out()))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and summarise each document."""
    deduped = remove_repeated_words(table(spark, sf_dir, "documents"), REPEATED_WORDS)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = table(spark, sf_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity of 0.98."""
    grouped = find_near_duplicate_vectors(
        table(spark, sf_dir, "embeddings"), MIN_COSINE, "label"
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = table(spark, sf_dir, "documents")
    grouped = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise each document."""
    return remove_repeated_bytes(
        table(spark, sf_dir, "documents"), REPEATED_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as token files, then read them back and summarise the contents."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, sf_dir, "documents"), output_dir, tokenizer_path(), END_ID
    )
    records = read_token_files(spark, output_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled example."""
    documents = table(spark, sf_dir, "documents")
    scored = train_toxicity_model(documents, sf_dir).score(documents)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.get("evidence", 0)["doc_id"].alias("nearest_example"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 5, 2 and 1."""
    mixed = mix_sources(table(spark, sf_dir, "documents"), SOURCE_MIX)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back and summarise the records."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(table(spark, sf_dir, "pages"), output_dir, CAPTURE_TIME)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each segment's position."""
    docs = table(spark, sf_dir, "documents")
    segments = pack_sequences(
        docs, tokenizer_path(), END_ID, SEQUENCE_LIMITS, None, MAX_PADDING
    )
    digest = F.crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset", "padded_length"]
    return segments.select(
        "doc_id", "start", "length", digest, "doc_tokens", *position_cols
    )
