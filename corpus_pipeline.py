"""Pipeline from raw documents to packed training sequences, materializing each stage.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return the document columns and pass any other columns through unchanged. Texts are
processed in full regardless of length, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import queries as standard
from strongroom.llm.mixing import resample_documents
from strongroom.llm.packing import pack_sequences
from strongroom.llm.simhash import drop_near_duplicates
from strongroom.llm.suffix_array import deduplicate_substrings
from strongroom.sources.scratch import ScratchSpace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and keep the documents more likely clean than toxic.

    Only the text is scored, so duplicate rows get the same result. Null text is treated as empty.
    """
    return standard.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, standard.TOXIC_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id (nulls first) in each SimHash cluster.

    Duplicate rows fall into the same cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, standard.SHINGLE_WORDS, standard.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence, and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty. Null text stays null, and rows with
    the same id and text get the same result.
    """
    deduped_df = deduplicate_substrings(docs, standard.REPEATED_BYTES)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source has its target share of the word count.

    A null source sorts last and null text has zero words. Duplicate rows are counted separately.
    """
    return resample_documents(docs, standard.SOURCE_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each sequence's segments with their token ids.

    Each copy of a document is a separate example. Null text yields only the end token id.
    """
    segments_df = pack_sequences(
        docs,
        standard.tokenizer_path(),
        standard.END_ID,
        standard.SEQUENCE_LIMITS,
        max_padding=standard.MAX_PADDING,
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = standard.table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
