"""Combine log-scale predictions from multiple models into session scores, visitor predictions and error metrics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log1p,
    size,
    stddev_pop,
    struct,
)

from visitcast.columns import LABEL, ROW_ID, VISITOR_ID
from visitcast.functions.numbers import (
    finite_or_null,
    floor_at_zero,
    from_log,
    rmse,
    to_log,
    total,
)

MODEL = "model_no"
PREDICTION = "prediction"


class ErrorSummary(NamedTuple):
    """Mean and population standard deviation of RMSE across models; None if no model could be evaluated."""

    rmse_mean: float | None = None
    rmse_std: float | None = None

    @classmethod
    def of(cls, errors: Sequence[Row]) -> "ErrorSummary":
        """Extract the summary from the rows returned by :func:`model_errors`."""
        return cls(errors[0].rmse_mean, errors[0].rmse_std) if errors else cls()

    def as_columns(self) -> dict[str, Column]:
        """Return both metrics as literal columns."""
        return {
            name: lit(value).cast("double") for name, value in self._asdict().items()
        }


def clean_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate a score log with gaps and retries to the max finite prediction per session and model, floored at 0."""
    valid_df = score_log.filter(finite_or_null(col(PREDICTION)).isNotNull())
    return valid_df.groupBy(ROW_ID, MODEL).agg(
        floor_at_zero(F.max(PREDICTION)).alias(PREDICTION)
    )


def with_ensemble_score(sessions: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the number of ``models`` that scored each session and their mean ``prediction`` (0 if unscored)."""
    mean_scores = scores.groupBy(ROW_ID).agg(
        count("*").alias("models"), avg(PREDICTION).alias(PREDICTION)
    )
    return sessions.join(mean_scores, ROW_ID, "left").fillna(
        {"models": 0, PREDICTION: 0.0}
    )


def ensemble_mean(predictions: Column) -> Column:
    """Average an array of predictions after flooring each at 0. Return 0 for an empty array."""
    floored_sum = aggregate(
        predictions, lit(0.0), lambda acc, x: acc + floor_at_zero(x)
    )
    return floored_sum / greatest(size(predictions), lit(1))


def model_errors(scores: DataFrame, model_column: str = MODEL) -> DataFrame:
    """Return ``sessions`` and ``rmse`` per model, with the RMSE mean and population standard deviation across models.

    ``scores`` has one row per session and model, with ``label`` and ``prediction`` columns.
    """
    errors = scores.dropna(subset=LABEL).groupBy(model_column)
    errors = errors.agg(
        count("*").alias("sessions"), rmse(col(LABEL), col(PREDICTION)).alias("rmse")
    )
    # Only one row per model remains, so it is safe to collect them into an array alongside the summary.
    summary = errors.agg(
        collect_list(struct(*errors.columns)).alias("models"),
        avg("rmse").alias("rmse_mean"),
        stddev_pop("rmse").alias("rmse_std"),
    )
    return summary.select(inline("models"), "rmse_mean", "rmse_std")


def log_total_revenue() -> Column:
    """Return an aggregate that sums session predictions in revenue units and converts the total back to log scale."""
    return log1p(F.sum(from_log(col(PREDICTION))))


def visitor_predictions(sessions: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate floored session predictions per visitor using two common methods, plus any extra ``aggregates``.

    ``log_total_revenue`` estimates the visitor's log revenue. ``log_score_sum`` sums the log-scale scores directly
    and takes the logarithm again, which is useful for ranking visitors but shrinks every estimate.
    """
    return sessions.groupBy(VISITOR_ID).agg(
        count("*").alias("sessions"),
        log_total_revenue().alias("log_total_revenue"),
        log1p(F.sum(PREDICTION)).alias("log_score_sum"),
        *aggregates,
    )


def actual_log_revenue(revenue_column: str) -> Column:
    """Return an aggregate for the log of a visitor's actual total revenue."""
    return to_log(total(revenue_column)).alias("actual_log_revenue")


def visitor_error(sessions: DataFrame, revenue_column: str) -> DataFrame:
    """Return one row with the visitor-level RMSE of predicted log revenue and of an all-zero baseline."""
    visitors = visitor_predictions(sessions, actual_log_revenue(revenue_column))
    actual = col("actual_log_revenue")
    return visitors.agg(
        count(actual).alias("visitors"),
        rmse(actual, col("log_total_revenue")).alias("rmse"),
        rmse(actual, lit(0.0)).alias("zero_rmse"),
    )
