"""Write sessions and an optional copy with conflicting country values repaired."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from visitcast.models.country_forest import forest_verdicts
from visitcast.operators.geography import (
    apply_repair,
    majority_verdicts,
    with_repaired_country,
)
from visitcast.sources.runs import new_run
from visitcast.sources.tables import save_table

REPAIR_METHODS = {"majority": majority_verdicts, "forest": forest_verdicts}


class RepairResult(NamedTuple):
    """The saved table for downstream use and, if repaired, the original sessions with their inferred countries."""

    sessions: DataFrame
    judged: DataFrame | None


def repair_countries(
    sessions: DataFrame, run_dir: str, method: str = "majority"
) -> RepairResult:
    """Repair countries using one of ``REPAIR_METHODS`` and write the result as ``train_repaired``."""
    annotated_df = with_repaired_country(sessions, REPAIR_METHODS[method])
    return RepairResult(
        save_table(
            apply_repair(annotated_df, sessions.columns), f"{run_dir}/train_repaired"
        ),
        annotated_df,
    )


def store_sessions(
    sessions: DataFrame,
    output_path: str,
    dataset: str = "train",
    repair: str | None = None,
) -> RepairResult:
    """Write a dataset under its name. For train, also write ``train_repaired`` if a ``repair`` method is given.

    Other datasets are never repaired, so they stay representative of the data seen at inference time.
    """
    if repair not in (None, *REPAIR_METHODS):
        raise ValueError(f"Unknown repair method {repair!r}")
    with new_run(sessions.sparkSession, output_path) as run_dir:
        saved_df = save_table(sessions, f"{run_dir}/{dataset}")
        return (
            repair_countries(saved_df, run_dir, repair)
            if repair and dataset == "train"
            else RepairResult(saved_df, None)
        )
