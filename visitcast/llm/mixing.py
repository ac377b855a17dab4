"""Mix sources to target weights by upsampling or downsampling their documents.

Document sizes are summed per source, and a word budget is allocated by weight. A source's sampling rate is its target
divided by its size. Each document is emitted floor(rate) times, plus once more if the hash of its id is below the
fractional part of the rate. Per-source statistics stay in a DataFrame, so the number of sources is unbounded, and
documents are shuffled only if that DataFrame is too large to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    when,
    xxhash64,
)

from visitcast.functions.constants import map_lookup
from visitcast.functions.numbers import total
from visitcast.llm.documents import (
    DOC_ID,
    SOURCE,
    TEXT,
    document_id,
    join_lookup,
    uniform_hash,
    sanitize_text,
    word_count,
)
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.operators.ordering import number_rows
from visitcast.scratch import checkpoint, stage_to_parquet

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: ``budget`` is a multiple of the corpus word count, and ``max_rate`` caps each sampling rate.

    Budget that a capped source cannot use is redistributed to the others by weight. If every source is capped, the mix
    is smaller than the budget.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Weight sources by name. Unlisted sources and the null source get ``default``."""
    _validate_weights([*weights.values(), default])
    return lambda sources: sources.withColumn(
        "weight",
        coalesce(map_lookup(col(SOURCE), weights, "double"), lit(float(default))),
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [col(SOURCE).asc_nulls_last()], "rank").rows
        weight = lit([float(weight) for weight in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and ``rate`` per source from rows of ``source`` and ``size``."""
    sources = config.weighting(
        checkpoint(sizes.groupBy(SOURCE).agg(F.sum("size").alias("source_size")))
    )
    size = col("source_size")
    weight = col("weight")
    cap = config.max_rate * size

    # Words per unit of weight increase as more sources hit their cap, and converge within a few iterations.
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        totals = sources.agg(
            total(size), total(when(is_capped, cap)), total(when(~is_capped, weight))
        )
        corpus_size, capped_words, uncapped_weight = totals.first()
        updated = (
            (config.budget * corpus_size - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            break
        words_per_weight = updated

    target = least(weight * words_per_weight, cap)
    return sources.withColumns(
        {"target": target, "rate": when(size > 0, target / size).otherwise(0.0)}
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, source statistics and number of ``copies`` per input row.

    Null text has size 0. Null is treated as a regular source, and a source with no words contributes nothing. Duplicate
    rows are each counted and get the same number of copies. Rows with a null id are sampled by a hash of their text.
    Empty input produces an empty plan.
    """
    sizes = stage_to_parquet(
        docs.select(
            document_id(),
            SOURCE,
            _document_size(),
            _sampling_hash(config).alias("draw"),
        ),
        "sizes",
    )
    planned = join_lookups(
        sizes, build_lookup(compute_source_targets(sizes, config), SOURCE)
    )
    return planned.withColumn("copies", _num_copies(col("rate"), col("draw"))).drop(
        "draw"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as :func:`plan_mix` specifies. Copies keep all columns, including ``doc_id``."""
    rates = compute_source_targets(
        docs.select(SOURCE, _document_size()), config
    ).select(SOURCE, "rate")
    copies = _num_copies(col("rate"), _sampling_hash(config, "row."))
    docs_with_rates = join_lookup(docs, rates, source=col(SOURCE))
    return docs_with_rates.select(
        "row", explode(array_repeat(lit(True), copies))
    ).select("row.*")


def _document_size() -> Column:
    return word_count(sanitize_text()).alias("size")


def _sampling_hash(config: MixConfig, prefix: str = "") -> Column:
    sampling_key = coalesce(
        col(prefix + DOC_ID).cast("bigint"), xxhash64(prefix + TEXT)
    )
    return uniform_hash(lit(config.seed), sampling_key)


def _num_copies(rate: Column, sampling_hash: Column) -> Column:
    return (floor(rate) + (sampling_hash < rate - floor(rate)).cast("int")).cast("int")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("Give at least one weight, and none below 0")
