"""Test country repair by majority vote and by random forest."""

import pytest

from tests.support import collect_sorted_rows, sessions
from visitcast.columns import CITY, COUNTRY, REGION
from visitcast.plans.geography import store_sessions
from visitcast.queries.geography import geo_repair_learned


def make_geo_sessions(spark, *locations):
    return sessions(
        spark, *(dict(zip([CITY, REGION, COUNTRY], location)) for location in locations)
    )


@pytest.fixture
def mostly_paris(spark):
    return make_geo_sessions(
        spark,
        ("Paris", "IDF", "Spain"),
        (None, None, "Peru"),
        *[("Paris", "IDF", "France")] * 9
    )


@pytest.mark.parametrize(("dataset", "repair"), [("test", "majority"), ("train", None)])
def test_repair_is_skipped_for_test_data_or_when_disabled(
    mostly_paris, tmp_path, dataset, repair
):
    assert collect_sorted_rows(
        store_sessions(mostly_paris, str(tmp_path), dataset, repair).sessions
    ) == collect_sorted_rows(mostly_paris)


def test_random_forest_agrees_with_clear_majority_vote(spark, data_dir):
    repaired_pdf = geo_repair_learned(spark, data_dir).toArrow().to_pandas()
    missing_location = repaired_pdf["city"].isna() & repaired_pdf["region"].isna()
    assert repaired_pdf["confidence"][missing_location].isna().all()
    assert repaired_pdf["repaired_country"][missing_location].equals(
        repaired_pdf["country"][missing_location]
    )
    assert (
        repaired_pdf["confidence"][~missing_location]
        .between(0, 1, inclusive="right")
        .all()
    )

    match_count = eligible_count = 0
    for _, location_pdf in (
        repaired_pdf[~missing_location].fillna("N/A").groupby(["city", "region"])
    ):
        assert location_pdf["repaired_country"].nunique() == 1
        country_shares = location_pdf["country"].value_counts(normalize=True)
        if len(location_pdf) >= 30 and country_shares.iloc[0] >= 0.9:
            eligible_count += len(location_pdf)
            match_count += (
                location_pdf["repaired_country"] == country_shares.index[0]
            ).sum()
    assert match_count >= 0.9 * eligible_count > 0
