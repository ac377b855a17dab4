"""Find the most frequent values of string columns without shuffling their long tails.

Each task maintains a Misra-Gries summary and emits only its heavy hitters. Their summed counts are lower bounds on the
true counts, with an error of at most 0.06% of the rows. A second pass counts the top candidates exactly.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from visitcast.operators.lookup import with_membership_flag
from visitcast.operators.ordering import top_per_group
from visitcast.scratch import checkpoint
from visitcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_TRACKED_VALUES = 50_000
_HEAVY_HITTERS_PER_TASK = 2_000
_CANDIDATES_PER_RANK = 100

_COUNTS_SCHEMA = pa.schema({"category": pa.string(), "rows": pa.int64()})


def frequent_values(
    df: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return each string column's top ``limit`` values, with their ``sessions`` and the column's ``filled_rows``."""
    keys = ["column_name", "category"]
    heavy_hitters = df.select(*columns).mapInArrow(
        _find_heavy_hitters, "column_name string, category string, rows bigint"
    )
    bounds = heavy_hitters.groupBy(*keys).agg(F.sum("rows").alias("rows"))
    candidates = top_per_group(
        bounds,
        ["column_name"],
        [desc("rows"), "category"],
        limit * _CANDIDATES_PER_RANK,
    )

    melted = with_membership_flag(
        df.unpivot([], list(columns), *keys).dropna(), candidates, keys, "is_candidate"
    )
    # Count all non-candidate values of a column in a single null bucket.
    counts = checkpoint(
        melted.groupBy(
            "column_name", expr("IF(is_candidate, category, NULL) AS category")
        ).count()
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("filled_rows"))
    candidate_counts = (
        counts.dropna()
        .withColumnRenamed("count", "sessions")
        .join(totals, "column_name")
    )
    return top_per_group(
        candidate_counts, ["column_name"], [desc("sessions"), "category"], limit
    )


def _find_heavy_hitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries: dict[str, pa.Table] = {}
    for batch in batches:
        for name in batch.schema.names:
            counts = pa.table(
                batch[name].drop_null().value_counts().flatten(), schema=_COUNTS_SCHEMA
            )
            summary = (
                pa.concat_tables([summaries[name], counts])
                if name in summaries
                else counts
            )
            summaries[name] = (
                _compact_counts(summary)
                if len(summary) > 4 * _MAX_TRACKED_VALUES
                else summary
            )
    for name, summary in summaries.items():
        heavy_hitters = _compact_counts(summary).slice(0, _HEAVY_HITTERS_PER_TASK)
        yield from heavy_hitters.add_column(
            0, "column_name", pa.repeat(name, len(heavy_hitters))
        ).to_batches()


def _compact_counts(counts: pa.Table) -> pa.Table:
    """Sum counts by value, keep the most frequent values, and subtract the largest evicted count from each."""
    merged = counts.group_by("category", use_threads=False).aggregate([("rows", "sum")])
    ranked = merged.sort_by([("rows_sum", "descending")])
    decrement = (
        ranked["rows_sum"][_MAX_TRACKED_VALUES]
        if len(ranked) > _MAX_TRACKED_VALUES
        else 0
    )
    top_counts = ranked.slice(0, _MAX_TRACKED_VALUES)
    return pa.table(
        [top_counts["category"], pc.subtract(top_counts["rows_sum"], decrement)],
        schema=_COUNTS_SCHEMA,
    )
