"""Baseline pipeline: train a single model on uncleaned exports and validate it on a time-based holdout."""

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from visitcast.columns import (
    BOUNCES,
    CATEGORICAL_COLUMNS,
    DATASET,
    DATE,
    HITS,
    LABEL,
    NEW_VISITS,
    PAGEVIEWS,
    REJECTED,
    REVENUE,
    VISIT_START_TIME,
    VISIT_ID,
    VISIT_NUMBER,
    VISITOR_ID,
)
from visitcast.concurrency import map_concurrently
from visitcast.functions.dates import compact_date
from visitcast.functions.numbers import parse_number, revenue_label
from visitcast.models.boosting import Boosting, fit_models
from visitcast.models.importance import top_by_splits
from visitcast.models.trees import TreeEnsemble
from visitcast.operators.encoding import fit_sorted
from visitcast.operators.flatten import Screened, declared_leaves, flatten, with_revenue
from visitcast.operators.periods import (
    DEVELOPMENT,
    HOLDOUT_CUTOFF,
    SPLIT,
    VALIDATION,
    describe_splits,
    holdout_split,
)
from visitcast.operators.profiling import constant_column_names
from visitcast.operators.schema import append_tables
from visitcast.operators.scoring import visitor_error, visitor_predictions
from visitcast.plans.preparation import quarantine_tables
from visitcast.sources.prediction_files import HEADERS, write_predictions
from visitcast.sources.runs import new_run
from visitcast.sources.tables import load_table, save_tables

BASELINE_BOOSTING = Boosting(
    learning_rate=0.1,
    max_depth=5,
    min_leaf_rows=100,
    round_budget=1_000,
    feature_fraction=0.5,
    seed=2018,
)
NUMERIC_FEATURES = (
    HITS,
    PAGEVIEWS,
    VISIT_NUMBER,
    VISIT_START_TIME,
    BOUNCES,
    NEW_VISITS,
)
BASELINE_FEATURES = (*CATEGORICAL_COLUMNS, *NUMERIC_FEATURES)
TEST = "test"


class HoldoutModel(NamedTuple):
    """A model trained with early stopping on the validation split, and its per-round learning curve."""

    ensemble: TreeEnsemble
    curve: DataFrame


def split_export(
    raw_df: DataFrame, output: str, cutoff: dt.date = HOLDOUT_CUTOFF
) -> DataFrame:
    """Write rows with a valid date to the ``development`` and ``validation`` tables and return a summary of both."""
    valid_df = raw_df.filter(compact_date(col(DATE)).isNotNull())
    splits = {
        split: valid_df.filter(holdout_split(cutoff) == split)
        for split in (DEVELOPMENT, VALIDATION)
    }
    with new_run(raw_df.sparkSession, output) as folder:
        saved_tables = save_tables(raw_df.sparkSession, splits, folder)
    return describe_splits(with_revenue(append_tables(saved_tables, origin=SPLIT)))


def store_baseline_matrix(
    spark: SparkSession,
    paths: Mapping[str, str],
    folder: str,
    cutoff: dt.date = HOLDOUT_CUTOFF,
) -> DataFrame:
    """Write the 29 features of the ``train`` export and the optional ``test`` export to a single ``matrix`` table.

    ``split_name`` identifies development, validation and test rows. Categorical encodings are fitted on all splits,
    and missing numeric values stay null. The session ID, campaign code and all other leaves are dropped. Test rows
    are unlabelled, so the test export does not need revenue.
    """
    selected_columns = dict.fromkeys(
        [VISITOR_ID, VISIT_ID, DATE, *BASELINE_FEATURES, REVENUE]
    )
    numeric_casts = {
        leaf.name: parse_number(col(leaf.name))
        for leaf in declared_leaves([*NUMERIC_FEATURES, REVENUE])
    }

    def load_export(path: str) -> Screened:
        flattened = flatten(
            load_table(spark, path, spread=True), declared_leaves(selected_columns)
        )
        return flattened.transform(
            lambda df: df.select(*selected_columns, REJECTED).withColumns(numeric_casts)
        ).staged()

    exports = dict(zip(paths, map_concurrently(spark, load_export, paths.values())))
    sessions = append_tables(
        {name: export.accepted for name, export in exports.items()}
    )
    is_train = col(DATASET) != TEST
    labelled_df = sessions.withColumns(
        {
            SPLIT: when(is_train, holdout_split(cutoff)).otherwise(TEST),
            REVENUE: when(is_train, coalesce(REVENUE, lit(0.0))),
            LABEL: when(is_train, revenue_label(col(REVENUE))),
        }
    ).drop(DATASET, DATE)
    tables = {
        "matrix": lambda: fit_sorted(sessions, CATEGORICAL_COLUMNS).encode(labelled_df),
        **quarantine_tables(exports),
    }
    return save_tables(spark, tables, folder)["matrix"]


def filter_split(matrix: DataFrame, split: str) -> DataFrame:
    """Filter the baseline matrix to the development, validation or test split."""
    return matrix.filter(col(SPLIT) == split)


def fit_holdout_model(
    matrix: DataFrame,
    folder: str,
    settings: Boosting = BASELINE_BOOSTING,
    features: Sequence[str] = BASELINE_FEATURES,
) -> HoldoutModel:
    """Fit on the development split with early stopping on validation, and save the ``model`` and its learning curve."""
    is_validation = (col(SPLIT) == VALIDATION).cast("int")
    fitted = fit_models(
        matrix.filter(col(SPLIT) != TEST),
        features,
        is_validation,
        [1],
        settings,
        f"{folder}/model",
    )
    return HoldoutModel(TreeEnsemble(fitted.nodes), fitted.store_curves(folder))


def predict_baseline(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    cutoff: dt.date = HOLDOUT_CUTOFF,
    settings: Boosting = BASELINE_BOOSTING,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Generate ``baseline.csv`` from two raw exports. Return test predictions with the visitor-level holdout RMSE.

    Features that are constant in the training data are excluded. Also writes ``matrix``, ``model``, ``curves``,
    ``stopping``, ``visitors``, ``validation``, ``split_importance`` and ``quarantine``.
    """
    with new_run(spark, output) as folder:
        matrix = store_baseline_matrix(
            spark, {"train": train_path, TEST: test_path}, folder, cutoff
        )
        constant_columns = constant_column_names(
            matrix.filter(col(SPLIT) != TEST).select(*BASELINE_FEATURES)
        )
        features = [name for name in BASELINE_FEATURES if name not in constant_columns]
        model = fit_holdout_model(
            matrix, folder, settings, features or BASELINE_FEATURES
        )
        reports = save_tables(spark, _build_reports(matrix, model), folder)
        write_predictions(
            reports["visitors"],
            "log_total_revenue",
            f"{folder}/baseline.csv",
            single_file=single_file,
        )
    return reports["visitors"].select(
        VISITOR_ID,
        "sessions",
        "max_pageviews",
        col("log_total_revenue").alias(HEADERS["log_total_revenue"]),
        reports["validation"].select("rmse").scalar().alias("validation_rmse"),
    )


def _build_reports(matrix: DataFrame, model: HoldoutModel) -> dict[str, DataFrame]:
    validation, test = (
        model.ensemble.with_mean_prediction(filter_split(matrix, split))
        for split in (VALIDATION, TEST)
    )
    max_pageviews = F.max(coalesce(col(PAGEVIEWS).try_cast("bigint"), lit(0))).alias(
        "max_pageviews"
    )
    return {
        "visitors": visitor_predictions(test, max_pageviews),
        "validation": visitor_error(validation, REVENUE),
        "split_importance": top_by_splits(model.ensemble.nodes),
    }
