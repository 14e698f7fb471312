"""Score toxicity with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

A few words can make a long text toxic, while similarity over all words mostly reflects its topic.
The vocabulary is therefore restricted to terms associated with toxicity in the examples, and the
search in that space is exact. Votes are weighted by similarity and converted to probabilities by a
logistic regression fitted on leave-one-out votes (Platt, 1999).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strongroom.llm.block_max import BlockMaxIndex, SparseVector
from strongroom.llm.frames import pack_row_struct, passes, to_utf8_bytes
from strongroom.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_values,
)
from strongroom.llm.terms import PREFIX_LENGTHS, Vocabulary, distinct_terms
from strongroom.operators.rows import top_per_key
from strongroom.operators.sizes import choose_num_partitions

_ADDED_COLUMNS = {
    "score": "double",
    "evidence": "array<struct<doc_id: long, toxic: boolean, cosine: double>>",
}

# A term's toxic rate is estimated this many standard errors below the observed rate.
_WILSON_Z_SCORE = 3

_MINHASH_SHINGLE_WORDS = 5

_NO_VOTES = np.array([0.0, 0.0, 1.0])
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A TF-IDF index of labelled examples, with coefficients that map votes to a probability."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    curve: np.ndarray | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity ``score`` to each row, with the nearest examples as ``evidence``.

        The score depends only on the row's full text. Texts with no vocabulary terms, including
        null and empty ones, have no evidence and get the same score as examples with no terms.
        Ties in similarity are broken by example id.
        """
        return self._scored(documents, list(_ADDED_COLUMNS)).select("row.*", "result.*")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows whose ``score`` is below the threshold, unchanged."""
        scored = self._scored(documents, [])
        return scored.filter(F.col("result.score") < threshold).select("row.*")

    def _scored(self, documents: DataFrame, replaced_cols: list[str]) -> DataFrame:
        spark = documents.sparkSession
        # The broadcast size is bounded by ``max_examples`` and ``max_terms``.
        model = spark.sparkContext.broadcast(self)
        result = map_values(
            spark, lambda texts: model.value.judge(texts), _ADDED_COLUMNS
        )(to_utf8_bytes("text"))
        return documents.select(
            pack_row_struct(documents, replaced_cols), result.alias("result")
        )

    def judge(self, texts: pa.Array) -> Iterator[tuple[float, list]]:
        """Yield the score and evidence for each UTF-8 text."""
        default_result = float(_logistic(_NO_VOTES @ self.curve)), []
        for text in texts:
            term_ids, counts = self.vocabulary.count(text.as_py())
            if not term_ids:
                yield default_result
                continue
            top_k, cosines = self.index.nearest(
                _tf_idf(term_ids, counts, self.idf), self.neighbours
            )
            score = _logistic(
                _compute_weighted_votes(self.toxic[top_k], cosines) @ self.curve
            )
            evidence = (
                self.doc_ids[top_k].tolist(),
                self.toxic[top_k].tolist(),
                cosines.tolist(),
            )
            yield float(score), list(zip(*evidence))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 25,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    min_lift: float = 0.2,
    beginning_letters: Sequence[int] = PREFIX_LENGTHS,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored, and an id with conflicting labels is toxic. Examples are
    deduplicated by id, then exact duplicates and most near-duplicates are removed within each
    label. With no toxic examples, every score is below 0.5. Document frequencies are computed over
    all documents.

    Args:
        max_examples: Maximum number of labelled ids, sampled by hash.
        max_terms: Maximum vocabulary size.
        min_lift: Minimum rise in a term's toxic rate, as a fraction of the gap from base rate to 1.
        beginning_letters: Lengths of the word prefixes used as terms in addition to whole words.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    with passes(documents.sparkSession) as scratch:
        examples = scratch.keep(_select_training_examples(texts, labels, max_examples))
        vocabulary = _select_predictive_terms(
            examples, max_terms, min_lift, beginning_letters
        )
        term_counts = (
            _with_term_counts(examples, vocabulary).toArrow().sort_by("doc_id")
        )
    idf = _compute_idf(texts, vocabulary)

    pairs = zip(term_counts["terms"].to_pylist(), term_counts["counts"].to_pylist())
    vectors = [_tf_idf(term_ids, counts, idf) for term_ids, counts in pairs]
    index = BlockMaxIndex(vectors, len(vocabulary))
    doc_ids = term_counts["doc_id"].to_numpy()
    toxic = term_counts["toxic"].to_numpy()
    return _calibrate_model(
        ToxicityModel(vocabulary, idf, index, doc_ids, toxic, n_neighbours), vectors
    )


def _select_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = texts.join(F.broadcast(sample), "doc_id")
    labelled = top_per_key(labelled, ["doc_id"], [F.xxhash64("text")], 1, "rank")

    # Deduplicate by MinHash: many copies of a toxic text would make all its words look predictive.
    minhash = map_values(texts.sparkSession, _compute_minhashes, {"family": "long"})(
        "text"
    )["family"]
    labelled = labelled.withColumn("family", minhash)
    return top_per_key(labelled, ["family", "toxic"], ["doc_id"], 1, "rank").drop(
        "family", "rank"
    )


def _select_predictive_terms(
    examples: DataFrame,
    max_terms: int,
    min_lift: float,
    beginning_letters: Sequence[int],
) -> Vocabulary:
    """Select the terms whose toxic rate is significantly above the base rate."""
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    partitioned = examples.repartition(choose_num_partitions(examples), "doc_id")
    count_examples = partial(
        _count_examples_per_term, beginning_letters=beginning_letters
    )
    counts = map_batches(
        partitioned, count_examples, "term string, seen long, toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    toxic_rate = _wilson_lower_bound(F.col("toxic"), F.col("seen"))
    predictive = counts.filter(
        (F.col("toxic") > 0) & (toxic_rate >= base_rate + min_lift * (1 - base_rate))
    )
    top_terms = (
        predictive.orderBy(F.desc(F.col("toxic") * toxic_rate), "term")
        .select("term")
        .take(max_terms)
    )
    return Vocabulary([row.term for row in top_terms])


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + z_squared / 4
    )
    return (successes + z_squared / 2 - margin) / (trials + z_squared)


def _with_term_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``text`` column with its term ids (``terms``) and their ``counts``."""
    count_udf = map_values(
        texts.sparkSession,
        lambda batch: (vocabulary.count(text.as_py()) for text in batch),
        {"terms": "array<int>", "counts": "array<int>"},
    )
    return texts.withColumn("text", count_udf("text")).select(
        *texts.drop("text").columns, "text.*"
    )


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    # Append a sentinel term to every document to get the document count in the same pass.
    terms = F.explode(F.array_append("terms", len(vocabulary))).alias("term")
    doc_counts = (
        _with_term_counts(texts, vocabulary).select(terms).groupBy("term").count()
    )
    frequencies = np.zeros(len(vocabulary) + 1)
    for term_id, count in doc_counts.collect():
        frequencies[term_id] = count
    return np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1


def _calibrate_model(
    model: ToxicityModel, vectors: list[SparseVector]
) -> ToxicityModel:
    """Fit the Platt scaling coefficients on the examples' leave-one-out votes."""
    # Add the empty text as an extra non-toxic example so the training set is never empty.
    toxic = np.append(model.toxic, False)
    votes = np.tile(_NO_VOTES, (len(toxic), 1))
    for i, vector in enumerate(vectors):
        if len(vector[0]):
            top_k, cosines = model.index.nearest(vector, model.neighbours + 1)
            non_self = np.flatnonzero(top_k != i)[: model.neighbours]
            votes[i] = _compute_weighted_votes(
                toxic[top_k[non_self]], cosines[non_self]
            )

    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    coefs = np.zeros(len(_NO_VOTES))
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(votes @ coefs)
        hessian = (votes.T * probs * (1 - probs)) @ votes + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        coefs += np.linalg.solve(
            hessian, (targets - probs) @ votes - _RIDGE_PENALTY * coefs
        )
    return replace(model, curve=coefs)


def _compute_weighted_votes(toxic: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return log-scaled toxic and non-toxic votes, weighted by squared cosine, and a bias term."""
    return np.array([np.log1p(cosines**2 @ toxic), np.log1p(cosines**2 @ ~toxic), 1.0])


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _tf_idf(term_ids: list[int], counts: list[int], idf: np.ndarray) -> SparseVector:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return np.array(term_ids, int), weights / (np.linalg.norm(weights) or 1)


def _count_examples_per_term(
    batches: Batches, beginning_letters: Sequence[int]
) -> Columns:
    for batch in rebatch_by_bytes(batches, "text", 8 * 2**20):
        counts, toxic_counts = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            terms = distinct_terms(text, beginning_letters)
            counts.update(terms)
            toxic_counts.update(terms if is_toxic else ())
        yield list(counts), list(counts.values()), [
            toxic_counts.get(term, 0) for term in counts
        ]


def _compute_minhashes(texts: pa.Array) -> Iterator[tuple[int]]:
    """Yield each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    for text in texts:
        words = text.as_py().split()
        shifted = (
            words[offset:] for offset in range(min(_MINHASH_SHINGLE_WORDS, len(words)))
        )
        yield (
            min(map(xxh3_64_intdigest, map(b" ".join, zip(*shifted))), default=0) >> 1,
        )
