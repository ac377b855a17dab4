"""Generate visitor-level predictions for new sessions with a previously trained ensemble."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitcast.columns import LABEL, REJECTED, REVENUE, ROW_ID, SESSION_TYPES
from visitcast.functions.numbers import to_log
from visitcast.models.trees import TreeEnsemble
from visitcast.operators.cleaning import clean
from visitcast.operators.encoding import Dictionary
from visitcast.operators.flatten import declared_leaves
from visitcast.operators.records import parse_records
from visitcast.operators.schema import require_columns
from visitcast.plans.ensembles import Published, publish_predictions
from visitcast.plans.matrices import ACTUAL_REVENUE, scoring_matrix
from visitcast.sources.deliveries import read_lines
from visitcast.sources.runs import new_run
from visitcast.sources.tables import load_table


def score_new_sessions(
    spark: SparkSession,
    sessions_path: str,
    models_path: str,
    dictionary_path: str,
    output_path: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write a prediction file for cleaned sessions, using the ``models`` and ``dictionary`` saved by an ensemble job.

    Revenue is optional. If present, each model's error on the sessions is also written.
    """
    nodes = load_table(spark, models_path)
    matrix = scoring_matrix(
        load_table(spark, sessions_path), Dictionary.load(spark, dictionary_path)
    )
    required_features = [
        row.feature for row in nodes.select("feature").dropna().distinct().collect()
    ]
    require_columns(matrix, required_features, "The session table")
    with new_run(spark, output_path) as run_dir:
        return publish_predictions(
            TreeEnsemble(nodes), matrix, "ensemble", run_dir, single_file=single_file
        ).visitors


def score_delivered_files(
    spark: SparkSession,
    deliveries_dir: str,
    models_path: str,
    output_path: str,
    *,
    single_file: bool = False,
) -> Published:
    """Load and clean a directory of CSV deliveries, score every valid record and write a prediction file.

    The models must use the cleaned session columns directly as features. Also writes ``sessions``, ``quarantine``,
    ``session_scores``, each model's ``test_errors`` and ``visitors``.
    """
    ensemble = TreeEnsemble(load_table(spark, models_path))
    columns = [name for name in SESSION_TYPES if name != ROW_ID]
    records = parse_records(read_lines(spark, deliveries_dir), declared_leaves(columns))
    cleaned = records.transform(lambda df: clean(df).select(*columns, REJECTED))
    with new_run(spark, output_path) as run_dir:
        sessions = cleaned.store(f"{run_dir}/sessions", f"{run_dir}/quarantine")
        labelled_df = sessions.withColumns(
            {ACTUAL_REVENUE: col(REVENUE), LABEL: to_log(col(REVENUE))}
        )
        return publish_predictions(
            ensemble, labelled_df, "deliveries", run_dir, single_file=single_file
        )
