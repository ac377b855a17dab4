"""Tests comparing connected components, set grouping and near-duplicate detection with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql, table
from visitcast.llm.components import connected_components
from visitcast.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from visitcast.llm.queries import minhash_components
from visitcast.llm.queries_sql import MINHASH_COMPONENTS
from visitcast.llm.set_groups import JaccardMatcher, components_within_groups


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield left_id, right_id


def get_shingles(text):
    words = tokenize_lowercase(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts, threshold_pct):
    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        sets, find_similar_pairs(sets, threshold_pct)
    )
    return sorted(
        (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_finds_connected_components_of_chains_hubs_and_cycles(spark):
    nodes = random.Random(0).sample(range(-50, 1_000), 160)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[50:120]),
    ]
    edges += [*combinations(nodes[130:135], 2), (nodes[1], nodes[0])]
    expected = sorted(
        row
        for row in reference_connected_components(nodes, edges).items()
        if row[0] != row[1]
    )
    assert (
        collect_sorted_rows(
            connected_components(
                table(spark, "a bigint, b bigint", [*edges, (None, 3)])
            )
        )
        == expected
    )


def test_group_split_across_blocks_loses_no_edges(spark):
    texts = [f"{make_numbered_words('copy', 0, 60)} own{i}" for i in range(40)]
    texts += [
        make_numbered_words("chain", 3 * step, 3 * step + 44) for step in range(8)
    ]
    texts += [
        f"{make_numbered_words('shared', 0, 30)} {make_numbered_words(f'own{seed}_', 0, 30)}"
        for seed in range(50)
    ]
    texts += [f"{texts[-1]} more", f"{texts[-9]} more"]
    rows = [(7, node, len(get_shingles(text)), text) for node, text in enumerate(texts)]
    members = table(
        spark, "group bigint, node bigint, size bigint, content string", rows
    )

    matcher = JaccardMatcher(
        MinHash().shingle_sets, Fraction(85, 100), block_members=10
    )
    result = components_within_groups(
        members.drop("content"), members.select("node", "content"), matcher
    )
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 85)
    assert collect_sorted_rows(result) == [
        (node, component_id)
        for node, _, component_id, is_canonical in expected
        if not is_canonical
    ]


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(bands=200)
    sets = minhash.shingle_sets(
        pa.array(
            [make_numbered_words("w", 0, 3_004), make_numbered_words("w", 1_000, 4_004)]
        )
    )
    left, right = minhash.signatures(sets)
    assert np.mean(left == right) == pytest.approx(0.5, abs=0.05)
    assert len(set(left) & set(right)) == np.sum(left == right)


def test_applies_exact_threshold_to_edge_case_texts(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "ONE",
            "É",
            "é",
            "a b c d",
            "A  b\nc d",
            "a b c d e",
            "a b c d e a b c d e",
            "b c d e a b c d e a b",
        ),
        *(make_numbered_words("at", 0, 104), make_numbered_words("at", 0, 89)),
        *(make_numbered_words("below", 0, 104), make_numbered_words("below", 0, 88)),
        *(
            long_text,
            f"A new start. {long_text}",
            long_text[: len(long_text) // 2] + generate_text(2, 20_000),
        ),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(make_corpus(spark, texts)), MinHash(threshold=0.85)
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(
        dict(enumerate(texts)), 85
    )


def test_minhash_components_match_all_pairs_sql(spark, data_dir):
    assert_same_table(
        minhash_components(spark, data_dir).toArrow(),
        run_sql(MINHASH_COMPONENTS, data_dir),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 100) for seed in (1, 2, 3))
    expected_rows = [
        (2, first),
        (2, second),
        (None, third),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    duplicate_rows = [
        (2, first),
        (5, f"{first} more"),
        (None, first),
        (None, third),
        (9, ""),
        (30, second.upper()),
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, duplicate_rows + expected_rows)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        with_conflicting_columns(make_docs_with_ids(spark, expected_rows))
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()
