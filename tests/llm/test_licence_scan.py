"""Tests for licence scanning on hand-written and held-out paragraphs."""

import pytest
from pyspark.sql.functions import avg, coalesce, col, lit, monotonically_increasing_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    has_python_operator,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import collect_column, get_physical_plan, collect_sorted_rows
from visitcast.llm.licence_scan import (
    classify_paragraphs,
    fit_licence_model,
    scan_licences,
)
from visitcast.llm.licence_texts import generate_training_paragraphs

LICENCE_CASES = {
    "You may use all of this under the MIT licence.": ["MIT"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "Covered by the GNU Lesser General Public License.": ["LGPL"],
    "Photo: CC BY-NC 4.0": ["CC-BY-NC"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Copyright 2020 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided "
    "that the following\n * conditions are met:": ["BSD"],
    "Licensed under the Eclipse Public License 2.0.": [],
    "Released under the Quokka License.": [],
    "Er kommt mit dem Apache zur Arbeit.": [],
    "The general public may apply for a fishing license.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(generate_training_paragraphs(spark))


def test_distinguishes_licence_families_and_rejects_lookalikes(spark, model):
    assert collect_column(
        scan_licences(make_corpus(spark, LICENCE_CASES), model), "licences", "doc_id"
    ) == list(LICENCE_CASES.values())


def test_probabilities_are_calibrated_on_held_out_data(spark, model):
    held_out = generate_training_paragraphs(spark, per_family=40, seed=1).withColumn(
        "doc_id", monotonically_increasing_id()
    )
    predictions = held_out.withColumnRenamed("family", "truth").join(
        classify_paragraphs(held_out, model), "doc_id", "left"
    )
    is_correct = (coalesce("family", lit("unknown")) == col("truth")).cast("int")
    accuracy, calibration_error = predictions.agg(
        avg(is_correct), avg(col("probability") - is_correct)
    ).first()
    assert accuracy > 0.95 and abs(calibration_error) < 0.03


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    partial_notice = "Redistribution and use in source and binary forms, with or without modification."
    (row,) = scan_licences(make_corpus(spark, [partial_notice]), model).collect()
    assert row.licences == [] and [
        (finding.family, finding.confirmed) for finding in row.findings
    ] == [("BSD", False)]


def test_scans_every_paragraph_of_edge_case_documents(spark, model):
    notice = "Released under the MIT License."
    long_text = f"{generate_text(1, 44_000)}\nAll rights reserved.\r\n\r\n{generate_text(2, 110)}\n{notice}"
    docs = with_conflicting_columns(
        make_docs_with_ids(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(50, long_text)] * 2, (None, notice)]
        )
    )
    paragraphs = collect_sorted_rows(
        classify_paragraphs(docs, model), "doc_id", "paragraph_no", "family"
    )
    assert paragraphs == [(None, 0, "MIT"), (50, 1, "proprietary"), (50, 3, "MIT")]

    scanned = scan_licences(docs, model)
    unlicensed = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert collect_sorted_rows(scanned, "doc_id", "licences") == [
        (None, ["MIT"]),
        *unlicensed,
        (50, ["MIT", "proprietary"]),
    ]
    assert not has_python_operator(get_physical_plan(scanned))


def test_empty_input_returns_empty_result(spark, model):
    assert scan_licences(make_corpus(spark, []), model).isEmpty()
