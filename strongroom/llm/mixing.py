"""Mix sources to target weights using only DataFrame operations.

Each source first contributes as many complete epochs as fit in its target. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): each document's sampling key
is an exponential variate divided by its quality, and documents are selected in key order until
their cumulative size reaches the budget.

Only sizes and keys are sorted. This yields one cutoff key per source, which each document's key is
compared against. Duplicate rows are numbered only when the cutoff selects a subset of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.frames import pack_row_struct, passes
from strongroom.operators.running import (
    running_sum,
    with_global_preceding_aggregates,
    with_preceding_aggregates,
)
from strongroom.operators.skew import HotKeys, salted_join, deterministic_salt
from strongroom.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_ADDED_COLUMNS = ["size", "source_size", "target", "copies", "taken"]

# Encode the source as two non-null key columns that sort the null source last.
_SOURCE_KEYS = ["unnamed", "name"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-9


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def prose_ratio(text_col: str = "text") -> Column:
    """Score text quality as the fraction of characters that are not ASCII digits or symbols."""
    return 1 - F.try_divide(
        F.regexp_count(text_col, F.lit(r"[!-@\[-`{-~]")), F.length(text_col)
    )


@dataclass(frozen=True)
class MixConfig:
    """Configuration for allocating ``share`` of the corpus size across sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source size. Any excess is redistributed to
    the other sources by weight.

    Args:
        weights: A mapping from source to weight, where missing sources default to 0, or a sequence
            of weights cycled over the sources in code point order, null last.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "Give weights and a share of 0 or more, and allow at least one epoch."
            )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many times each document appears in the mix, based on its ``source`` column.

    Documents are never split, so each source ends up within half a document of its target. The
    result depends on the rows and the seed, not on row order or partitioning.

    Null is treated as its own source. Rows with the same id, text and quality share a sampling key
    and are selected individually until the budget is reached. A null size counts as 0, and rows
    with null, zero or negative quality are sampled last.

    Args:
        size: Document size, such as a token count column. Defaults to ``word_count``.
        quality: Sampling weight within the source. Defaults to ``prose_ratio``.

    Returns:
        Every input row with its ``size``, its source's ``source_size`` and ``target``, its number
        of ``copies`` in the mix and their total size, ``taken``.
    """
    counts_df = _compute_copy_counts(documents, _ADDED_COLUMNS, config, size, quality)
    return counts_df.withColumn("taken", F.col("copies") * F.col("size")).select(
        "row.*", *_ADDED_COLUMNS
    )


def resample_documents(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return each input row unchanged, repeated by the copy count ``mix_sources`` assigns it."""
    counts_df = _compute_copy_counts(documents, [], config, size, quality)
    return counts_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _compute_copy_counts(
    documents: DataFrame,
    replaced_columns: list[str],
    config: MixConfig,
    size: Column | None,
    quality: Column | None,
) -> DataFrame:
    """Return each input ``row`` with its size, per-source statistics and number of ``copies``."""
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    rows = documents.select(
        pack_row_struct(documents, replaced_columns),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
        size.alias("size"),
        _exponential_key(
            prose_ratio() if quality is None else quality, config.seed
        ).alias("key"),
    )

    with passes(documents.sparkSession) as scratch:
        aggregates = F.sum("size").alias("size"), F.count("*").alias("repeats")
        key_totals = scratch.keep(rows.groupBy(*_SOURCE_KEYS, "key").agg(*aggregates))
        hot_keys = HotKeys(key_totals.select(*_SOURCE_KEYS))
        sources = scratch.keep(
            key_totals.groupBy(*_SOURCE_KEYS).agg(F.sum("size").alias("source_size"))
        )
        budgets = scratch.keep(
            _compute_budgets(
                _assign_source_weights(sources, config.weights),
                config.share,
                config.max_epochs,
            )
        )
        plan = materialize(
            budgets.join(
                _compute_cutoffs(key_totals, budgets, hot_keys), _SOURCE_KEYS, "left"
            )
        )

    joined = salted_join(
        rows,
        plan,
        _SOURCE_KEYS,
        "left",
        hot_keys,
        salt=deterministic_salt(rows.select("key")),
    )
    joined = joined.withColumn("sampled", F.col("key") <= F.col("cut_off"))
    if not plan.filter("quota is not null").isEmpty():
        joined = _apply_quotas(joined)
    return joined.withColumn("copies", F.expr("epochs + if(sampled, 1, 0)"))


def _apply_quotas(df: DataFrame) -> DataFrame:
    """Mark only ``quota`` of the rows tied at each source's cutoff key as ``sampled``."""
    is_tied = F.col("quota").isNotNull() & (F.col("key") == F.col("cut_off"))
    # Row position only breaks ties between otherwise indistinguishable rows.
    content_hash = F.xxhash64(F.col("row").cast("string"))
    sort_keys = {"content": content_hash, "place": F.monotonically_increasing_id()}
    tied = materialize(df.filter(is_tied).withColumns(sort_keys))
    hot_keys = HotKeys(tied.select(*_SOURCE_KEYS))
    ranked = with_preceding_aggregates(
        tied, _SOURCE_KEYS, list(sort_keys), {"ahead": running_sum(F.lit(1))}, hot_keys
    )
    flagged = ranked.withColumn("sampled", F.zeroifnull("ahead") < F.col("quota"))
    return df.filter(~is_tied).union(flagged.select(*df.columns))


def _exponential_key(quality: Column, seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return -F.log(uniform) / weight


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_name)), F.lit(list(by_name.values()))
        )
        mapped_weight = F.zeroifnull(
            F.try_element_at(weight_map.cast("map<string, double>"), "name")
        )
        weight = F.when(F.col("unnamed"), weights.get(None, 0)).otherwise(mapped_weight)
        return sources.withColumn("weight", weight)
    ranked = with_global_preceding_aggregates(
        sources, _SOURCE_KEYS, {"rank": running_sum(F.lit(1))}
    )
    pattern = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", pattern[F.zeroifnull("rank") % len(weights)]
    ).drop("rank")


def _compute_budgets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target``, number of complete ``epochs`` and remaining ``budget``.

    Targets are ``level * weight`` up to the cap (water-filling), so sources saturate in order of
    cap-to-weight ratio. Assuming that any prefix of this order is capped gives a lower bound on
    the true level, and the correct prefix attains it. The true level is therefore the maximum.
    """
    cap = F.col("source_size").cast("double") * max_epochs
    total_size, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    prefix_sums = {"caps": running_sum(cap), "weights": running_sum("weight")}
    sort_keys = [cap / F.col("weight"), *_SOURCE_KEYS]
    ranked = with_global_preceding_aggregates(
        sources.filter("weight > 0"), sort_keys, prefix_sums
    ).fillna(0)
    levels = F.try_divide(
        share * total_size - F.col("caps"), total_weight - F.col("weights")
    )
    level = ranked.agg(F.max(levels)).first()[0] or 0.0

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    return (
        sources.withColumn("target", F.least(cap, level * F.col("weight")))
        .withColumn("epochs", epochs)
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )


def _compute_cutoffs(
    key_totals: DataFrame, budgets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Find the largest sampling key per source that brings the sample closer to its budget.

    If only some of that key's rows are needed, ``quota`` is their count. Otherwise it is null.
    """
    cumulative = with_preceding_aggregates(
        key_totals, _SOURCE_KEYS, ["key"], {"before": running_sum("size")}, hot_keys
    )
    budgets = budgets.filter("budget > 0").select(*_SOURCE_KEYS, "budget")
    joined = salted_join(cumulative, budgets, _SOURCE_KEYS, hot=hot_keys, distinct=True)
    remaining = F.col("budget") - F.zeroifnull("before")
    row_size = F.col("size") / F.col("repeats")
    rows_needed = F.floor(F.try_divide(remaining, row_size) + 0.5)
    quota = F.when(rows_needed < F.col("repeats"), rows_needed)
    within_budget = joined.filter(row_size / 2 <= remaining).groupBy(*_SOURCE_KEYS)
    return within_budget.agg(
        F.max("key").alias("cut_off"), F.max_by(quota, "key").alias("quota")
    )
