"""Tests for source mixing: hand-computed targets and the resampling that meets them."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_column, collect_sorted_rows, table
from visitcast.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
    compute_source_targets,
)
from visitcast.llm.queries import MIX_CONFIG, source_mix


def compute_targets(spark, sizes, config):
    targets = compute_source_targets(
        table(spark, "source string, size bigint", list(sizes.items())), config
    )
    return dict(targets.select("source", "target").collect())


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 3, 1, 2, 3, 1. B is capped first; b only after B's excess is redistributed.
    sizes = {"B": 10, "a": 600, "b": 300, "é": 0, None: 290}
    assert compute_targets(spark, sizes, MIX_CONFIG) == {
        "B": 20,
        "a": 600,
        "b": 600,
        "é": 0,
        None: 580,
    }


def test_oversized_budget_is_capped_and_unlisted_sources_get_zero(spark):
    config = MixConfig(weights_by_name({"a": 1, "b": 5}), budget=9, max_rate=3)
    assert compute_targets(spark, {"a": 10, "b": 20, "c": 30}, config) == {
        "a": 30,
        "b": 60,
        "c": 0,
    }


def test_copies_are_floor_or_ceil_of_rate_and_total_size_is_near_target(spark):
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "repeat('w ', id % 9) text", "string(id % 10 > 2) source"
    )
    config = MixConfig(weights_by_name({"false": 3, "true": 1}))
    plan = plan_mix(docs, config)
    assert plan.where("copies NOT BETWEEN floor(rate) AND ceil(rate)").isEmpty()
    for _, target, sampled_size in (
        plan.groupBy("source", "target").agg(F.sum(expr("size * copies"))).collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.03)

    copies = collect_column(plan, "copies", "doc_id")
    assert (
        collect_column(plan_mix(docs.repartition(5), config), "copies", "doc_id")
        == copies
    )
    assert (
        collect_column(plan_mix(docs, replace(config, seed=1)), "copies", "doc_id")
        != copies
    )


@pytest.mark.usefixtures("either_join")
def test_mix_preserves_edge_case_rows_and_matches_planned_copies(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 900) for seed in range(30)),
        generate_text(0, 30_000),
    ]
    rows = [
        (doc_id, text, None, ["a", "", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(
            spark, DOCUMENT_SCHEMA, [*rows, rows[9], (None, "no id", None, "a", None)]
        )
    )
    plan = plan_mix(docs, MIX_CONFIG).collect()
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id] += row.copies
    sizes = {None: 2} | {
        doc_id: len(tokenize(text)) for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.size for row in plan} == sizes

    mixed = mix_sources(docs, MIX_CONFIG)
    mixed_rows = collect_sorted_rows(mixed)
    assert mixed.dtypes == docs.dtypes and set(mixed_rows) <= set(
        collect_sorted_rows(docs)
    )
    assert Counter(row[0] for row in mixed_rows) == +planned_copies


def test_targets_sum_to_budget(spark, data_dir):
    mix = source_mix(spark, data_dir).toArrow().to_pandas()
    assert (mix["size"] * mix["target"] / mix["source_size"]).sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_empty_input_returns_empty_result(spark):
    assert plan_mix(make_corpus(spark, []), MIX_CONFIG).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weight"):
        round_robin_weights([1, -1])
