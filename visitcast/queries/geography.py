"""Detect and repair country values that are inconsistent with a session's city and region."""

from pyspark.sql import DataFrame, SparkSession

from visitcast.columns import CITY, COUNTRY, REGION, ROW_ID
from visitcast.operators.geography import conflicts, uncertain_places
from visitcast.plans.geography import repair_countries, store_sessions
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table

_PLACE = (f"{CITY} AS city", f"{REGION} AS region")
_SESSION = (ROW_ID, *_PLACE, f"{COUNTRY} AS country")


def geo_repair_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sessions with their location's majority country, and return the original and repaired values.

    A location is a (city, region) pair. Sessions where both are null keep their original country.
    """
    repair = repair_countries(
        read_table(spark, data_dir, "reduced_train"),
        new_scratch_path(spark, "repaired"),
    )
    return repair.judged.selectExpr(*_SESSION, "repaired_country", "changed")


def geo_repair_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the original sessions and a copy with countries predicted by a random forest, and return the predictions.

    City and region are the only features. Sessions where both are null keep their country and have null ``confidence``.
    """
    sessions = read_table(spark, data_dir, "reduced_train")
    repair = store_sessions(
        sessions, new_scratch_path(spark, "repaired"), dataset="train", repair="forest"
    )
    return repair.judged.selectExpr(*_SESSION, "repaired_country", "confidence")


def geo_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose country differs from their location's majority country.

    Use this to review the sessions that a majority-vote repair would change.
    """
    return conflicts(read_table(spark, data_dir, "reduced_train")).selectExpr(
        *_SESSION,
        "repaired_country AS expected_country",
        "place_sessions",
        "confidence AS majority_share",
    )


def geo_uncertain_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country distribution of each known location where no country reaches 95% of sessions.

    The same location name can exist in several countries, so repairs for these locations are unreliable.
    """
    ambiguous_locations = uncertain_places(read_table(spark, data_dir, "reduced_train"))
    return ambiguous_locations.selectExpr(
        *_PLACE, "country", "sessions", "place_sessions", "confidence"
    )
