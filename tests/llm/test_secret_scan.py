"""Tests for secret scanning on hand-written cases and held-out findings. All credentials are fake test data."""

import base64
import random
import textwrap

import pytest
from pyspark.sql.functions import avg, col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    has_python_operator,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import collect_column, get_physical_plan, collect_sorted_rows, table
from visitcast.llm.secret_examples import generate_synthetic_findings
from visitcast.llm.secret_scan import (
    REDACTION,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)

HEX_TOKEN = "9f8c1e07b3d54a62c0de71f5a98b2346d1e0c7fa"
FINDINGS_SCHEMA = "text string, path string, value string, is_secret boolean"

SECRET_CASES = [
    ("password={} was sent", "3c9e71ab04f2d6588e"),
    ('é\U0001f600 token = "{}" and more', HEX_TOKEN),
    ("in the log {}, by mistake", "AKIA" + "Q7ZP3XK9W2MFT6RB"),
    ('{{"api_key": "{}"}}', "Zk3vQ9xT1mBw7LpR5nYc2HdJ"),
    ("mysql://root:{}@db.invalid/shop", "xK4!pq92Lz"),
    ("Authorization: Bearer {}", "u8Kq2Zx7Vb1Nw5Rt9Ym3Lc6Hd0Fg4Js"),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN} last week",
    f"sha256={HEX_TOKEN}",
    "password=your_password_here",
    "token: ************",
    "AbstractConnectionFactoryProvider2 is deprecated",
    "write to ann.14@mail9.example.com or call 4000123412341234 at 192.168.100.200",
    "Note: passwords should be long",
    "UNBELIEVABLYLOUDWORDS everywhere",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def make_pem_block(label, num_bytes=900, line_break="\n", fields=()):
    # The body is random test data, not a real key.
    lines = textwrap.wrap(
        base64.b64encode(random.Random(num_bytes).randbytes(num_bytes)).decode(), 70
    )
    return line_break.join(
        [f"-----BEGIN {label}-----", *fields, *lines, f"-----END {label}-----"]
    )


def test_detects_secret_spans_and_ignores_non_secret_candidates(spark, forest):
    secret_lines = [template.format(secret) for template, secret in SECRET_CASES]
    combined_text = "\n".join(
        [*NON_SECRET_TEXTS, *secret_lines, generate_text(1, 60_000), *secret_lines]
    )
    texts = [*secret_lines, *NON_SECRET_TEXTS, combined_text]
    results = (
        scan_secrets(make_corpus(spark, texts), forest).orderBy("doc_id").collect()
    )

    secrets = [secret for _, secret in SECRET_CASES]
    detected = [
        [text[span.start :][: span.length] for span in row.secrets]
        for text, row in zip(texts, results)
    ]
    assert detected == [
        *([secret] for secret in secrets),
        *[[]] * len(NON_SECRET_TEXTS),
        secrets * 2,
    ]
    assert all(row.n_candidates for row in results)
    assert [row.redacted for row in results[:-1]] == [
        *(template.format(REDACTION) for template, _ in SECRET_CASES),
        *NON_SECRET_TEXTS,
    ]


def test_fully_redacts_private_keys_and_preserves_public_pem_blocks(spark, forest):
    private_cases = [
        ("my file holds\n{}\nand fails", make_pem_block("RSA PRIVATE KEY", 2_400)),
        ('{{"private_key": "{}\\n"}}', make_pem_block("PRIVATE KEY", line_break="\\n")),
        ("tls: |\r\n  {}\r\n", make_pem_block("EC PRIVATE KEY", 121, "\r\n  ")),
        (
            "{}",
            make_pem_block(
                "DSA PRIVATE KEY",
                fields=["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""],
            ),
        ),
        ("{} and so on", make_pem_block("OPENSSH PRIVATE KEY")[:600]),
    ]
    public_texts = [
        make_pem_block("CERTIFICATE"),
        f"public_key = '{make_pem_block('PUBLIC KEY', 294)}'",
        "It starts with -----BEGIN PRIVATE KEY----- and ends with -----END PRIVATE KEY-----",
    ]
    scanned_df = scan_secrets(
        make_corpus(
            spark,
            [
                *(template.format(block) for template, block in private_cases),
                *public_texts,
            ],
        ),
        forest,
    )
    assert collect_column(scanned_df, "redacted", "doc_id") == [
        *(template.format(REDACTION) for template, _ in private_cases),
        *public_texts,
    ]


def test_detects_all_secrets_in_large_document(spark, forest):
    line_pair = f"token={HEX_TOKEN}\nsha256={HEX_TOKEN}\n"
    result = scan_secrets(make_corpus(spark, [line_pair * 20_001]), forest).first()
    assert [span[:2] for span in result.secrets] == [
        (6 + i * len(line_pair), len(HEX_TOKEN)) for i in range(20_001)
    ]


def test_classifies_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 1_000, seed=1).withColumn(
        "doc_id", col("is_secret").cast("bigint")
    )
    scanned_df = scan_secrets(held_out_df, forest, path="path").filter(
        "n_candidates > 0"
    )
    flag_rates = dict(
        scanned_df.groupBy("doc_id")
        .agg(avg((col("n_secrets") > 0).cast("int")))
        .collect()
    )
    assert flag_rates[0] < 0.04 and flag_rates[1] > 0.96


def test_learns_path_feature_from_labeled_findings(spark):
    findings = [
        (f"key={HEX_TOKEN}", "tests/data.py", HEX_TOKEN, False),
        (f"key={HEX_TOKEN}", None, HEX_TOKEN, True),
        (None, None, None, None),
    ]
    custom_forest = fit_secret_forest(
        table(spark, FINDINGS_SCHEMA, findings * 30), trees=15
    )
    scanned_df = scan_secrets(
        make_corpus(spark, [f"key={HEX_TOKEN}"] * 2, ["tests/other.py", "app.py"]),
        custom_forest,
    )
    assert collect_column(scanned_df, "n_secrets", "doc_id") == [0, 1]
    with pytest.raises(ValueError, match="both"):
        fit_secret_forest(table(spark, FINDINGS_SCHEMA, findings[:1]))


def test_redaction_preserves_schema_and_non_secret_data(spark, forest):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (7, "x" * 200_000), (8, "a=b:" * 20_000)]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, [*clean_rows, *[(None, f"token={HEX_TOKEN}")] * 2])
    )
    redacted_df = redact_secrets(docs, forest)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        redacted_df.filter("doc_id >= 0")
    ) == collect_sorted_rows(docs.filter("doc_id >= 0"))
    assert (
        collect_sorted_rows(redacted_df.filter("doc_id IS NULL"), "text", "n_chars")
        == [(f"token={REDACTION}", 14)] * 2
    )


def test_plan_extracts_candidates_once_without_shuffle_or_python_udf(
    spark, forest, data_dir
):
    plan = get_physical_plan(
        redact_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), forest)
    )
    assert not has_python_operator(plan) and "Exchange" not in plan
    assert plan.count("regexp_extract_all(coalesce(text") == 1


def test_empty_input_returns_empty_output(spark, forest):
    assert scan_secrets(make_corpus(spark, []), forest).isEmpty()
    assert redact_secrets(make_corpus(spark, []), forest).isEmpty()
