"""Synthetic edge-case rows and a helper that appends them to copies of the test tables."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EXPORT_OVERRIDES = [
    {"device": None},
    {"totals": "[]"},
    {"totals": '{"transactionRevenue": "5"} trailing'},
    {"geoNetwork": "{'city': 'single quotes'}"},
    {"trafficSource": '{"source": "cut off'},
    dict.fromkeys(["device", "geoNetwork", "totals", "trafficSource"], " { } "),
    {
        "totals": '{"transactionRevenue": "NaN", "hits": "(not set)", "pageviews": "many"}'
    },
    {
        "totals": '{"transactionRevenue": "-7", "hits": null}',
        "fullVisitorId": "refunded",
    },
    {"totals": '{"transaction\\u0052evenue": "1e3"}', "fullVisitorId": ""},
    {
        "geoNetwork": '{"city": "\\ud83d\\ude00", "country": "{not an object}", "region": "nan"}'
    },
    {
        "geoNetwork": '{"city": "\\uff21", "a": {"b": {"c": {"d": {"e": true}}}}, "empty": {}}'
    },
    {"device": '{"Browser": "capital key", "browser": "usual key"}'},
    {"date": 20170230},
    {"channelGrouping": None, "date": 20170531},
]
SESSION_OVERRIDES = [
    {
        "totals_hits": -1,
        "totals_pageviews": -5,
        "fullVisitorId": "negative",
        "geoNetwork_networkDomain": "negative",
    },
    {"totals_hits": 0, "totals_pageviews": 0, "geoNetwork_region": "idle"},
    {"totals_transactionRevenue": -7.0, "fullVisitorId": "refunded"},
    {"fullVisitorId": "", "geoNetwork_networkDomain": "", "device_browser": None},
    {"geoNetwork_city": "N/A", "geoNetwork_region": None, "geoNetwork_country": "N/A"},
    {
        "geoNetwork_city": "\U0001f600",
        "geoNetwork_region": "tie",
        "geoNetwork_country": "\U0001f600",
    },
    {
        "geoNetwork_city": "\U0001f600",
        "geoNetwork_region": "tie",
        "geoNetwork_country": "Ａ",
    },
    {
        "geoNetwork_city": "it's ${x} \\",
        "geoNetwork_country": None,
        "channelGrouping": "nan",
    },
    {"visitStartTime": 1_484_438_400},
    {"visitStartTime": 1_484_438_401},
    {"visitStartTime": -1},
]
SCORED_SESSION_OVERRIDES = [
    {"revenue": -7.0, "fullVisitorId": "refunded"},
    {"fullVisitorId": ' 0,"7" '},
    {"fullVisitorId": ""},
]
SCORE_OVERRIDES = [
    {"model_no": 11, "prediction": math.nan},
    {"model_no": 12, "prediction": math.inf},
    {"row_id": -1, "prediction": 2.0},
    {"row_id": -100, "model_no": 13, "prediction": 1.0},
]
NODE_OVERRIDES = [
    {"model_no": 11, "node_no": 1, "feature": "no_such_column", "gain": None},
    {"model_no": 11, "node_no": 3, "feature": None, "leaf_value": 0.5},
    {"model_no": 12, "node_no": 1, "best_iteration": 0},
    {"model_no": 13, "node_no": 2, "feature": None, "leaf_value": 9.0},
]
HEADER = "visitId,fullVisitorId,visitStartTime,device,geoNetwork,totals,trafficSource"
LINE_OVERRIDES = [
    {"file_name": file_name, "line_no": line_no, "line_text": line_text}
    for file_name, line_no, line_text in [
        ("no header.csv", 2, "1,7,5,{},{},{},{}"),
        ("empty header.csv", 1, ""),
        ("empty header.csv", 2, "1,7,5,{},{},{},{}"),
        ("a/b=c%.csv", 1, HEADER),
        ("a/b=c%.csv", 2, '1,007,5,{},{},"{""hits"": ""3""}",{}'),
        ("a/b=c%.csv", 4, "1,,5,{},{},{},{}"),
        ("a/b=c%.csv", 5, "99999999999999999999,7,5,{},{},{},{}"),
        ("a/b=c%.csv", 6, "1,7,5,{},[],{},{}"),
        ("wider.csv", 1, f"{HEADER},coupon"),
        (
            "wider.csv",
            2,
            '2,007,5,"{""Browser"": ""x"", ""late"": {""key"": true}}",{},{},{},SPRING',
        ),
        ("all rejected.csv", 1, f"{HEADER},never_loaded"),
        ("all rejected.csv", 2, '3,,5,"{""never"": 1}",{},{},{},x'),
    ]
]
OVERRIDES_BY_TABLE = {
    **dict.fromkeys(
        ["export_train", "export_test", "legacy_train", "legacy_test"], EXPORT_OVERRIDES
    ),
    **dict.fromkeys(["reduced_train", "reduced_test"], SESSION_OVERRIDES),
    "scored_sessions": SCORED_SESSION_OVERRIDES,
    "session_scores": SCORE_OVERRIDES,
    "tree_nodes": NODE_OVERRIDES,
    "csv_lines": LINE_OVERRIDES,
}
TABLES_WITH_UNIQUE_ROW_IDS = ("reduced_train", "reduced_test", "scored_sessions")


def copy_with_edge_case_rows(source_dir: str, target_dir: Path) -> str:
    """Copy the tables to ``target_dir``, appending one row per override with each table's first row as the template."""
    for table_name, overrides in OVERRIDES_BY_TABLE.items():
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        (template_row,) = source_table.slice(0, 1).to_pylist()
        edge_case_rows = [template_row | override for override in overrides]
        if table_name in TABLES_WITH_UNIQUE_ROW_IDS:
            edge_case_rows = [
                row | {"row_id": -i} for i, row in enumerate(edge_case_rows, 1)
            ]
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(edge_case_rows, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)
