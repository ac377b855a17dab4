"""Fuzz tests that check parsing of synthetic, randomly corrupted JSON and CSV against Python's standard parsers."""

import csv
import io
import json
import random

from tests.support import collect_column, export, collect_sorted_rows, table
from visitcast.columns import JSON_COLUMNS
from visitcast.operators.flatten import Leaf, flatten, with_leaves
from visitcast.operators.records import parse_records

HEADER = "fullVisitorId,visitId,visitStartTime,device,geoNetwork,totals,trafficSource,channelGrouping"
INVALID_JSON_OBJECTS = [
    "",
    "7",
    "null",
    '"text"',
    "{},{}",
    "{},7,{}",
    "{},[1",
    "{",
    "}",
    '"',
    '{},null],"totals":[{}',
]


def random_special_text(rng):
    return "".join(rng.choices("ab ,\"\\'{}[]:é\U0001f600", k=rng.randrange(6)))


def damaged(rng, text):
    """Randomly truncate ``text``, delete or replace a character, insert or append a token, or leave it unchanged."""
    position = rng.randrange(len(text))
    token = rng.choice([*'{}[]",:\\ 0e-/\t\x00', "null", "true"])
    prefix, suffix = text[:position], text[position:]
    return rng.choice(
        [
            text,
            prefix,
            prefix + suffix[1:],
            prefix + token + suffix,
            prefix + token + suffix[1:],
            text + token,
        ]
    )


def parse_json_object(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def random_json_cell(rng):
    payload = {
        "other": {"deep": random_special_text(rng), "number": 1.5},
        "text": random_special_text(rng),
        "last": True,
    }
    if rng.random() < 0.05:
        payload["list"] = [1, {"inner": None}]
    json_text = json.dumps(payload, ensure_ascii=False)
    return rng.choices(
        [json_text, damaged(rng, json_text), rng.choice(INVALID_JSON_OBJECTS)],
        weights=[10, 5, 1],
    )[0]


def test_json_columns_are_parsed_independently(spark):
    rng = random.Random(7)
    rows = [
        {column: random_json_cell(rng) for column in JSON_COLUMNS}
        for _ in range(10_000)
    ]
    parsed_rows = [[parse_json_object(text) for text in row.values()] for row in rows]
    raw_df = export(
        spark, *(row | {"visitId": visit_id} for visit_id, row in enumerate(rows))
    )
    leaves = [Leaf((column, "text")) for column in JSON_COLUMNS]

    assert collect_sorted_rows(
        with_leaves(raw_df, leaves), "visitId", *(leaf.name for leaf in leaves)
    ) == [
        (visit_id, *((parsed or {}).get("text") for parsed in row))
        for visit_id, row in enumerate(parsed_rows)
    ]
    accepted_ids = collect_column(
        flatten(raw_df, leaves).accepted, "visitId", order="visitId"
    )
    assert accepted_ids == [
        visit_id for visit_id, row in enumerate(parsed_rows) if None not in row
    ]


def test_truncated_csv_records_are_accepted_only_if_well_formed(spark):
    rng = random.Random(8)
    lines = [("a", 1, HEADER)]
    expected = []
    for line_no in range(2, 3_000):
        buffer = io.StringIO()
        json_text = json.dumps({"key": random_special_text(rng)})
        csv.writer(buffer, lineterminator="").writerow(
            [random_special_text(rng), 1, 2, *[json_text] * 4, random_special_text(rng)]
        )
        line = buffer.getvalue()[: rng.choice([None, -1, -2, -3, -9, -40])]
        lines.append(("a", line_no, line))
        (fields,) = csv.reader([line])
        if line.count('"') % 2 == 0 and len(fields) == 8 and fields[0]:
            expected.append((line_no, fields[0], fields[-1] or None))

    accepted_df = parse_records(
        table(spark, "file_name string, line_no bigint, line_text string", lines), []
    ).accepted
    assert (
        collect_sorted_rows(accepted_df, "line_no", "fullVisitorId", "channelGrouping")
        == expected
    )
