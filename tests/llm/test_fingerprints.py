"""Tests for scaled sketches, compared with exact containment."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    has_python_operator,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import collect_column, get_physical_plan, collect_sorted_rows, table
from visitcast.llm.fingerprints import (
    Sketcher,
    containment,
    estimate_containment,
    fingerprint_documents,
    merge,
)


def compute_sketches(spark, sketcher, **texts):
    texts_df = table(spark, ", ".join(f"{name} string" for name in texts), [texts])
    return texts_df.select(*(sketcher.sketch(col(name)).alias(name) for name in texts))


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    quoted_text = generate_text(1, 1_000)
    unique_text = generate_text(2, 1_000)
    sketches = compute_sketches(
        spark,
        Sketcher(),
        quote=quoted_text,
        half=f"{quoted_text} {unique_text}",
        book=f"{generate_text(3, 100_000)} {quoted_text}",
    )
    quote, half, book = map(col, sketches.columns)
    estimates = sketches.select(
        containment(quote, book),
        containment(half, book),
        containment(book, quote),
        size(book),
    )
    assert tuple(estimates.first()) == (
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.01, abs=0.003),
        pytest.approx(101_000 / 8, rel=0.03),
    )


def test_sketch_merge_and_rescale_are_exact(spark):
    words = generate_text(1, 600).split()
    texts = {
        "left": " ".join(words[:304]),
        "right": " ".join(words[300:]),
        "both": " ".join(words),
    }
    fine_df = compute_sketches(spark, Sketcher(scale=2), **texts)
    coarse_sketcher = Sketcher(scale=16)
    merged, full_sketch, rescaled = fine_df.select(
        merge(fine_df.left, fine_df.right),
        "both",
        coarse_sketcher.rescale(fine_df.both),
    ).first()
    assert merged == full_sketch
    assert rescaled == compute_sketches(spark, coarse_sketcher, **texts).first().both


def test_scale_one_keeps_every_distinct_shingle(spark):
    sketches = compute_sketches(
        spark,
        Sketcher(scale=1),
        blank=" ",
        short="a b",
        loop="a b c d e " * 9,
        upper="A\tB",
    ).first()
    assert [len(sketch) for sketch in sketches] == [
        0,
        1,
        5,
        1,
    ] and sketches.short == sketches.upper


def test_every_row_gets_fingerprint_determined_only_by_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    result = fingerprint_documents(
        with_conflicting_columns(make_docs_with_ids(spark, rows))
    )
    assert result.columns == ["doc_id", "n_chars", "fingerprint"]
    result_rows = result.collect()
    assert Counter(row[:2] for row in result_rows) == Counter(
        (doc_id, len(text or "")) for doc_id, text in rows
    )
    assert len({row.fingerprint for row in result_rows}) == len(
        {text or "" for text in texts}
    )
    assert fingerprint_documents(make_corpus(spark, [])).isEmpty()


def test_identical_versions_score_one_regardless_of_length(spark):
    page = generate_text(1, 99)
    pairs = [
        ("alone", "alone"),
        (None, ""),
        ("a", None),
        (page, page),
        (page, f"{generate_text(2, 999)} {page}"),
        (page, "a"),
    ]
    docs = table(
        spark,
        "doc_id int, text string, later_text string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    assert collect_column(
        fingerprint_documents(docs, ["later"]), "near_later", "doc_id"
    ) == [1, 1, 0, 1, 1, 0]


def test_estimates_containment_in_merged_collection(spark):
    collection = make_corpus(
        spark, [generate_text(1, 500), None, generate_text(2, 500)]
    )
    docs = make_corpus(
        spark,
        [
            f"{generate_text(1, 500)} {generate_text(2, 500)}",
            generate_text(3, 500),
            None,
        ],
    )
    actual = collect_sorted_rows(
        estimate_containment(docs, collection), "doc_id", "containment"
    )
    assert actual == [
        (0, pytest.approx(1, abs=0.03)),
        (1, pytest.approx(0, abs=0.03)),
        (2, None),
    ]


def test_half_text_scores_one_half_without_python_udf_or_shuffle(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = fingerprint_documents(
        docs.selectExpr("*", "left(text, length(text) div 2) AS cut_text"), ["cut"]
    )
    assert not has_python_operator(
        get_physical_plan(result)
    ) and "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("regexp_extract_all") == 2
    assert result.agg(avg("near_cut")).first()[0] == pytest.approx(0.5, abs=0.05)
