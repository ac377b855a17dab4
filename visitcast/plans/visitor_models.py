"""Train and apply visitor-level revenue models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, when

from visitcast.columns import (
    BOUNCES,
    HITS,
    LABEL,
    PAGEVIEWS,
    REVENUE,
    VISIT_START_TIME,
    VISIT_NUMBER,
    VISITOR_ID,
)
from visitcast.functions.constants import map_lookup
from visitcast.functions.dates import SECONDS_PER_DAY
from visitcast.functions.numbers import revenue_label
from visitcast.models.boosting import Boosting, fit_models
from visitcast.models.trees import TreeEnsemble
from visitcast.operators.periods import PERIODS, Period, tag_slices
from visitcast.operators.rollup import ACTIVITY_FEATURES, roll_up_visitors
from visitcast.operators.scoring import PREDICTION
from visitcast.sources.runs import new_run
from visitcast.sources.tables import save_table

# There is no holdout set for early stopping, so these models train shallow trees for a small, fixed number of rounds.
VISITOR_BOOSTING = Boosting(
    learning_rate=0.1, max_depth=3, min_leaf_rows=20, round_budget=20
)
FORECAST_BOOSTING = Boosting(
    learning_rate=0.1, max_depth=2, min_leaf_rows=100, round_budget=20
)

FORECAST_PERIODS = {name: PERIODS[name] for name in ("period_1", "period_2")}


def predict_from_activity(
    train: DataFrame,
    test: DataFrame,
    output_path: str,
    settings: Boosting = VISITOR_BOOSTING,
) -> DataFrame:
    """Fit a model on the 16 activity features of train visitors, and predict log revenue for test visitors."""
    with new_run(train.sparkSession, output_path) as run_dir:
        examples = save_table(
            _visitor_activity(train).withColumnRenamed("target", LABEL),
            f"{run_dir}/examples",
        )
        ensemble = _fit_on_all(examples, ACTIVITY_FEATURES, settings, run_dir)
        predictions = ensemble.with_mean_prediction(_visitor_activity(test))
        return save_table(predictions.drop(*ACTIVITY_FEATURES), f"{run_dir}/visitors")


def forecast_spending(
    history_df: DataFrame,
    recent_df: DataFrame,
    output_path: str,
    periods: Mapping[str, Period] = FORECAST_PERIODS,
    settings: Boosting = FORECAST_BOOSTING,
) -> DataFrame:
    """Forecast log revenue in a future period for the visitors in ``recent_df``.

    Each visitor observed in one of the ``periods`` of ``history_df`` is a training example, labelled with their log
    revenue in that period's target window. All of ``recent_df`` is treated as a single observation window.
    """
    in_observation = col("phase") == "observation"
    window_ends = {name: period.observation.end for name, period in periods.items()}
    feature_aggs = _observation_aggregates(
        in_observation, map_lookup(col("period"), window_ends, "bigint")
    )
    label = revenue_label(F.sum(when(~in_observation, col(REVENUE)))).alias(LABEL)
    visitors = (
        tag_slices(history_df, periods)
        .groupBy("period", VISITOR_ID)
        .agg(*_alias_aggregates(feature_aggs), label)
    )
    ((recent_end,),) = recent_df.agg(F.max(VISIT_START_TIME)).collect()
    scoring_df = recent_df.groupBy(VISITOR_ID).agg(
        *_alias_aggregates(_observation_aggregates(lit(True), lit(recent_end)))
    )

    with new_run(history_df.sparkSession, output_path) as run_dir:
        examples = save_table(visitors.filter("sessions > 0"), f"{run_dir}/examples")
        ensemble = _fit_on_all(examples, list(feature_aggs), settings, run_dir)
        ((example_count, mean_label),) = examples.agg(count("*"), avg(LABEL)).collect()
        forecasts = ensemble.with_mean_prediction(scoring_df).select(
            VISITOR_ID,
            "sessions",
            col(PREDICTION).alias("forecast"),
            lit(example_count).cast("bigint").alias("training_examples"),
            lit(mean_label).cast("double").alias("mean_training_label"),
        )
        return save_table(forecasts, f"{run_dir}/visitors")


def _visitor_activity(sessions: DataFrame) -> DataFrame:
    visitors = roll_up_visitors(sessions)
    return (
        visitors.withColumn("target", greatest("target", lit(0.0)))
        if REVENUE in sessions.columns
        else visitors
    )


def _observation_aggregates(
    in_observation: Column, window_end: Column
) -> dict[str, Column]:
    """Build a visitor's frequency, engagement, recency and revenue aggregates over the observation window."""

    def observed_value(name: str) -> Column:
        return when(in_observation, col(name))

    return {
        "sessions": count_if(in_observation),
        "visit_number": F.max(observed_value(VISIT_NUMBER)),
        "hits": F.sum(observed_value(HITS)),
        "pageviews": F.sum(observed_value(PAGEVIEWS)),
        "bounce_rate": avg(observed_value(BOUNCES)),
        "active_days": (
            F.max(observed_value(VISIT_START_TIME))
            - F.min(observed_value(VISIT_START_TIME))
        )
        / SECONDS_PER_DAY,
        "idle_days": (window_end - F.max(observed_value(VISIT_START_TIME)))
        / SECONDS_PER_DAY,
        "purchases": count_if(observed_value(REVENUE) > 0),
        "log_revenue": revenue_label(F.sum(observed_value(REVENUE))),
    }


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _fit_on_all(
    examples: DataFrame, features: Sequence[str], settings: Boosting, run_dir: str
) -> TreeEnsemble:
    return TreeEnsemble(
        fit_models(examples, features, lit(0), [1], settings, f"{run_dir}/model").nodes
    )
