"""Tests for text quality signals against reference counts, and for the label model on simulated rule votes."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    make_docs_with_ids,
    tokenize,
)
from tests.support import get_physical_plan, collect_sorted_rows
from visitcast.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    assess_quality,
    drop_low_quality,
    estimate_accuracies,
)
from visitcast.llm.queries import quality_verdicts


def reference_text_counts(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_signals_match_reference_counts(spark):
    passage = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\nx \nx\r\n \nx",
        "#1 *two* $3 | <b>&</b> 100%",
        f"{passage} {generate_text(2, 70)} {passage}",
        f"{passage} {generate_text(2, 69)} {passage}",
        passage,
        passage,
        generate_text(3, 400_000) + f"\n{passage}" * 3,
    ]
    result = assess_quality(with_conflicting_columns(make_corpus(spark, texts)))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_sorted_rows(result, *columns) == [
        (doc_id, *reference_text_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad], [accuracies] * 2, atol=0.03
    )


def test_predictions_match_held_out_labels(spark, data_dir):
    predictions = quality_verdicts(spark, data_dir).toArrow().to_pandas()
    assert not (predictions["kept"] & predictions["base_failed"]).any()
    labelled = predictions[~predictions["base_failed"]].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    pass_rate = labelled.groupby("quality")["kept"].mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.99


def test_filter_tolerates_single_bad_vote_and_leaves_rows_unchanged(spark):
    unpunctuated = generate_text(0, 200).replace(".", "")
    clean_rows = [
        (1, unpunctuated),
        (None, generate_text(1, 90)),
        *[(2, generate_text(2, 90))] * 2,
    ]
    clean_rows += [(doc_id, generate_text(doc_id, 120)) for doc_id in range(10, 40)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### "))
        for doc_id in range(50, 56)
    ]
    docs = with_conflicting_columns(
        make_docs_with_ids(
            spark, [*clean_rows, *low_quality_rows, (3, None), (4, "too short")]
        )
    )

    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        with_conflicting_columns(make_docs_with_ids(spark, clean_rows))
    )
    assert "Exchange" not in get_physical_plan(filtered)
    assert BAD in assess_quality(docs).where("doc_id = 1").first().votes


def test_empty_input_returns_empty_result(spark):
    assert assess_quality(make_corpus(spark, [])).isEmpty()
    assert drop_low_quality(make_corpus(spark, [])).isEmpty()


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        drop_low_quality(make_corpus(spark, []), RULES * 2)
