"""Scoring and evaluation of previously trained models, using their saved trees and logged session scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from visitcast.columns import LABEL, REVENUE, ROW_ID, VISITOR_ID
from visitcast.functions.numbers import from_log, to_log
from visitcast.models.importance import gain_summary, top_by_splits
from visitcast.models.trees import TreeEnsemble
from visitcast.operators import scoring
from visitcast.operators.scoring import PREDICTION
from visitcast.scratch import new_scratch_path
from visitcast.sources.prediction_files import scored_file_path, write_predictions
from visitcast.sources.tables import read_table


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test session with each saved model.

    Predictions are on the log scale, are not clipped at 0, and use the trees up to each model's best iteration.
    """
    ensemble = TreeEnsemble(read_table(spark, data_dir, "tree_nodes"))
    return ensemble.per_model(
        ensemble.with_predictions(read_table(spark, data_dir, "reduced_test")), ROW_ID
    )


def saved_model_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's test RMSE at every boosting iteration, including those past its best iteration.

    This shows whether the early stopping point also suits later data.
    """
    sessions = read_table(spark, data_dir, "reduced_test").withColumn(
        LABEL, to_log(col(REVENUE))
    )
    return TreeEnsemble(read_table(spark, data_dir, "tree_nodes")).error_curve(sessions)


def gain_importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total gain per feature and saved model, and rank features by mean gain.

    Gain is the reduction in squared error from a feature's splits. It is 0 in a model that never uses the feature.
    """
    return gain_summary(read_table(spark, data_dir, "tree_nodes"))


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's top 50 features by split count.

    Only splits in the trees up to the model's best iteration are counted.
    """
    return top_by_splits(read_table(spark, data_dir, "tree_nodes"))


def ensemble_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored session's mean prediction, on the log scale and in revenue units.

    Negative predictions are clipped to 0 first. Scores from retries are deduplicated, and missing scores are ignored.
    """
    return scoring.with_ensemble_score(
        *_read_sessions_and_scores(spark, data_dir)
    ).select(
        ROW_ID,
        VISITOR_ID,
        "models",
        col(PREDICTION).alias("log_prediction"),
        from_log(col(PREDICTION)).alias("predicted_revenue"),
    )


def model_rmse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's session-level RMSE, with the mean and standard deviation across models.

    A high standard deviation means that the result is sensitive to which fold was held out.
    """
    sessions, scores = _read_sessions_and_scores(spark, data_dir)
    labels = sessions.select(ROW_ID, to_log(coalesce("revenue", lit(0.0))).alias(LABEL))
    return scoring.model_errors(scores.join(labels, ROW_ID))


def visitor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric: the RMSE between visitors' actual and predicted log revenue.

    Visitors are weighted equally. ``zero_rmse`` is the baseline error from predicting zero revenue for every visitor.
    """
    return scoring.visitor_error(
        scoring.with_ensemble_score(*_read_sessions_and_scores(spark, data_dir)),
        "revenue",
    )


def visitor_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission file that sums session predictions in revenue units, and read it back.

    Each visitor's prediction is ln(1 + sum(e^p - 1)) over their session predictions p.
    """
    path = f"{new_scratch_path(spark, 'submissions')}/ensemble.csv"
    return write_predictions(
        _compute_visitor_predictions(spark, data_dir), "log_total_revenue", path
    )


def visitor_submission_score_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the submission file that sums log-scale scores, and read it back.

    Each visitor's prediction is ln(1 + sum(p)) over their session predictions p. The file name includes the models'
    RMSE summary.
    """
    error_summary = scoring.ErrorSummary.of(
        model_rmse_scores(spark, data_dir).collect()
    )
    path = scored_file_path(
        spark, new_scratch_path(spark, "submissions"), "ensemble", *error_summary
    )
    return write_predictions(
        _compute_visitor_predictions(spark, data_dir), "log_score_sum", path
    )


def _read_sessions_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores = scoring.clean_scores(read_table(spark, data_dir, "session_scores"))
    return read_table(spark, data_dir, "scored_sessions"), scores


def _compute_visitor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.visitor_predictions(
        scoring.with_ensemble_score(*_read_sessions_and_scores(spark, data_dir))
    )
