"""DuckDB SQL fragments shared by the query modules in this package."""

from collections.abc import Iterable

from visitcast.columns import JSON_COLUMNS


def is_object(cell: str) -> str:
    """Build a predicate that checks whether ``cell`` is a valid JSON object."""
    return f"(CASE WHEN json_valid({cell}) THEN json_type({cell}) = 'OBJECT' ELSE false END)"


def build_valid_rows_sql(table: str) -> str:
    """Build a subquery that selects the export rows in which every JSON column holds a valid object."""
    return f"(SELECT * FROM {table} WHERE {' AND '.join(map(is_object, JSON_COLUMNS))})"


def both(table_prefix: str) -> str:
    """Build a subquery that unions the train and test tables and adds a ``dataset`` column."""
    return f"""(SELECT 'train' AS dataset, * FROM {table_prefix}_train
        UNION ALL BY NAME SELECT 'test' AS dataset, * FROM {table_prefix}_test)"""


def extract_json_leaf(column_name: str) -> str:
    """Build an expression that extracts a JSON leaf as a string, given its flattened column name."""
    json_column, *keys = column_name.split("_")
    return f"json_extract_string(CASE WHEN json_valid({json_column}) THEN {json_column} END, '$.{'.'.join(keys)}')"


def leaves(column_names: Iterable[str]) -> str:
    """Build a select list that extracts the given JSON leaves."""
    return ", ".join(f"{extract_json_leaf(name)} AS {name}" for name in column_names)


def number(expr: str) -> str:
    """Build an expression that casts a string to a double, or null if it is not a finite number."""
    return f"(CASE WHEN isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END)"


def known(expr: str) -> str:
    """Build an expression that replaces placeholder strings with null."""
    return f"(CASE WHEN {expr} NOT IN ('not available in demo dataset', '(not set)', '(not provided)') THEN {expr} END)"


def log1p(expr: str) -> str:
    """Build an expression for ln(1 + expr), or null where that is undefined."""
    return f"(CASE WHEN {expr} > -1 THEN ln(1 + {expr}) END)"


def build_leaf_values_sql(relation: str) -> str:
    """Build a subquery that explodes the JSON columns into one row per leaf occurrence.

    The output columns are ``dataset``, ``json_column``, ``key_path``, ``column_name``, ``text`` and ``kind``.
    """
    return f"""(
        SELECT dataset, json_column, node.fullkey[3:] AS key_path,
            json_column || replace(node.fullkey[2:], '.', '_') AS column_name, node.value ->> '$' AS text,
            CASE WHEN node.type = 'VARCHAR' THEN 'string'
                WHEN node.type IN ('ARRAY', 'BOOLEAN', 'NULL') THEN lower(node.type) ELSE 'number' END AS kind
        FROM (UNPIVOT {relation} ON {", ".join(JSON_COLUMNS)} INTO NAME json_column VALUE cell) AS cells,
            json_tree(CASE WHEN {is_object("cell")} THEN cell ELSE '{{}}' END) AS node
        WHERE node.type != 'OBJECT' AND node.fullkey NOT LIKE '%[%')"""


def build_unpivot_sql(relation: str, id_columns: str, value_columns: str) -> str:
    """Build a subquery that unpivots to ``id_columns``, ``column_name`` and ``text``, including nulls."""
    return f"""(FROM (SELECT {id_columns}, CAST(COLUMNS({value_columns}) AS VARCHAR) FROM {relation})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE ({id_columns})))))"""


def build_flat_values_sql(table_prefix: str) -> str:
    """Build a subquery that unpivots the non-JSON columns and JSON leaves of the valid train and test rows.

    The output columns are ``dataset``, ``column_name``, ``text`` and ``kind``.
    """
    valid_rows_sql = build_valid_rows_sql(both(table_prefix))
    non_json_sql = build_unpivot_sql(
        valid_rows_sql, "dataset", f"* EXCLUDE (dataset, {', '.join(JSON_COLUMNS)})"
    )
    return f"""(
        SELECT dataset, column_name, text, kind FROM {build_leaf_values_sql(valid_rows_sql)}
        UNION ALL
        SELECT dataset, column_name, text, CASE WHEN column_name = 'date' THEN 'int'
            WHEN column_name IN ('visitId', 'visitNumber', 'visitStartTime') THEN 'bigint' ELSE 'string' END
        FROM {non_json_sql})"""


REVENUE = number(extract_json_leaf("totals_transactionRevenue"))
START_TIME = "make_timestamp(visitStartTime * 1000000)"
VISIT_DATE = "CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)"

SLICED_SESSIONS = """(
    SELECT * FROM reduced_train JOIN (VALUES
        ('period_1', 'observation', DATE '2016-08-01', DATE '2017-01-15'),
        ('period_1', 'target', DATE '2017-03-01', DATE '2017-04-30'),
        ('period_2', 'observation', DATE '2017-06-01', DATE '2017-11-15'),
        ('period_2', 'target', DATE '2018-01-01', DATE '2018-02-28'),
        ('validation', 'observation', DATE '2017-05-01', DATE '2017-10-15'),
        ('validation', 'target', DATE '2017-12-01', DATE '2018-01-31')
    ) AS slices (period, phase, first_day, last_day) ON visitStartTime BETWEEN epoch(first_day) AND epoch(last_day))"""
