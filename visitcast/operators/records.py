"""Parse session records from CSV lines using each file's own header.

The input has one row per line: ``file_name``, a 1-based ``line_no`` and ``line_text``. Line 1 is the header.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from visitcast.columns import (
    EXPORT_TYPES,
    HITS_PAYLOAD,
    JSON_COLUMNS,
    MONTH,
    REJECTED,
    SESSION_ID,
    VISIT_START_TIME,
    VISIT_ID,
    VISITOR_ID,
)
from visitcast.concurrency import run_concurrently
from visitcast.functions.names import resolve_column_names
from visitcast.functions.sql import quoted, text_literal
from visitcast.functions.text import csv_fields_sql, quotes_balanced_sql, unquote_sql
from visitcast.operators.flatten import INVALID_CELL, Leaf, Screened, with_leaves
from visitcast.operators.lookup import join_lookups, build_lookup
from visitcast.operators.ordering import NumberedRows, number_rows
from visitcast.scratch import checkpoint

LINE_ORDER = ("file_name", "line_no")
SESSION_KEY = (VISITOR_ID, VISIT_ID, VISIT_START_TIME)

# Fields found in either version of the export, excluding the session key and the JSON columns.
PLAIN_FIELDS = (
    *(
        name
        for name in EXPORT_TYPES
        if name not in (*SESSION_KEY, *JSON_COLUMNS, HITS_PAYLOAD)
    ),
    SESSION_ID,
)

MAX_HEADER_NAMES = 10_000

# Header names that are empty or collide with an internal column are prefixed with "header_".
_RESERVED_NAMES = ("", MONTH, REJECTED, INVALID_CELL, "_well_formed", "_passed")
_BLOCK_LINES = 1_024


def headers(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file that has a header."""
    names_expr = f"transform({csv_fields_sql('line_text')}, field -> {unquote_sql('field')}) AS names"
    return lines.filter("line_no = 1 AND line_text != ''").selectExpr(
        "file_name", names_expr
    )


def header_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the number of files containing that column."""
    file_headers = checkpoint(headers(lines))
    file_counts = file_headers.selectExpr(
        "explode(array_distinct(names)) AS column_name"
    ).groupBy("column_name")
    file_counts = checkpoint(file_counts.agg(F.count("*").alias("files_with_column")))
    fields = file_headers.selectExpr(
        "file_name", "posexplode(names) AS (position, column_name)"
    )
    return join_lookups(fields, build_lookup(file_counts, "column_name")).select(
        "file_name",
        (col("position") + 1).alias("field_no"),
        "column_name",
        "files_with_column",
        (col("files_with_column") == file_headers.agg(F.count("*")).scalar()).alias(
            "in_all_files"
        ),
    )


@dataclass(frozen=True)
class Records:
    """CSV data lines and the checkpointed :func:`headers` used to parse them."""

    body: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Records":
        """Split ``lines`` into data lines and headers, checkpointing the headers for reuse."""
        return cls(lines.filter("line_no > 1"), checkpoint(headers(lines)))

    def plain_fields(self) -> list[str]:
        """Return the distinct header names, excluding the session key, JSON columns and hits payload."""
        name_rows = (
            self.headers.selectExpr("explode(names)")
            .distinct()
            .take(MAX_HEADER_NAMES + 1)
        )
        if len(name_rows) > MAX_HEADER_NAMES:
            raise ValueError(
                f"The files have over {MAX_HEADER_NAMES} different header names; do they lack headers?"
            )
        return sorted(
            {name for (name,) in name_rows}
            - {*SESSION_KEY, *JSON_COLUMNS, HITS_PAYLOAD}
        )

    def raw_rows(self, plain_fields: Sequence[str] = ()) -> DataFrame:
        """Parse the lines into raw export rows. ``_has_<n>`` indicates whether a line's file has the n-th plain field.

        The first JSON column is set to null for lines that are malformed or have an invalid session key.
        """
        presence_flags = [
            f"_indexes[{len(SESSION_KEY) + i}] >= 0 AS _has_{i}"
            for i in range(len(plain_fields))
        ]
        fields_df = self._fields(plain_fields, *presence_flags).drop(*self.body.columns)
        is_valid = " AND ".join(
            ["_well_formed", *(f"{name} IS NOT NULL" for name in SESSION_KEY)]
        )
        # Avoid a filter here: predicate pushdown would split every line again for each term of the condition.
        return fields_df.withColumn(
            JSON_COLUMNS[0], expr(f"IF({is_valid}, {JSON_COLUMNS[0]}, NULL)")
        ).drop("_well_formed")

    def parse(
        self,
        leaves: Sequence[Leaf],
        plain_fields: Sequence[str],
        *,
        strict: bool = False,
    ) -> Screened:
        """Cast and flatten each line, or reject it with a ``reason`` and the failing ``column_name``.

        The first matching reason is reported: ``blank``; ``fields`` for an unclosed quote, a wrong field count or a
        missing header; ``key`` for an invalid session key; ``json`` for malformed JSON. With ``strict``, malformed
        JSON fails the job instead. Only the requested fields are decoded.
        """
        records = with_leaves(self._fields(plain_fields), leaves, checked=JSON_COLUMNS)
        validated_df = records.withColumn(
            REJECTED, _rejection_details(self.body.columns, strict)
        )
        return Screened(
            validated_df.drop("line_text", "_well_formed", INVALID_CELL, *JSON_COLUMNS)
        )

    def _fields(self, plain_fields: Sequence[str], *extra_exprs: str) -> DataFrame:
        """Add the requested fields, cast to their declared types, and a ``_well_formed`` flag."""
        requested_fields = [*SESSION_KEY, *plain_fields, *JSON_COLUMNS]
        reserved_names = {
            name.lower() for name in (*self.body.columns, *_RESERVED_NAMES)
        }
        names = [
            f"header_{name}" if name.lower() in reserved_names else name
            for name in requested_fields
        ]
        columns = resolve_column_names(names)

        # Fields missing from a file get index -1.
        indexes = ", ".join(
            f"int(array_position(names, {text_literal(name)})) - 1"
            for name in requested_fields
        )
        layouts = self.headers.selectExpr(
            "file_name", "size(names) AS _width", f"array({indexes}) AS _indexes"
        )
        joined_df = join_lookups(self.body, build_lookup(layouts, "file_name"))
        split_df = joined_df.selectExpr(
            "*", f"{csv_fields_sql('line_text')} AS _fields"
        )
        selected_expr = "transform(_indexes, index -> get(_fields, index))"
        decoded_df = split_df.selectExpr(
            "*",
            f"transform({selected_expr}, field -> {unquote_sql('field')}) AS _texts",
        )
        return decoded_df.selectExpr(
            *map(quoted, self.body.columns),
            f"size(_fields) <=> _width AND {quotes_balanced_sql('_fields')} AS _well_formed",
            *(
                f"try_cast(nullif(_texts[{i}], '') AS {EXPORT_TYPES.get(name, 'string')}) AS {quoted(columns[name])}"
                for i, name in enumerate(names)
            ),
            *extra_exprs,
        )


def parse_records(
    lines: DataFrame,
    leaves: Sequence[Leaf],
    plain_fields: Sequence[str] = PLAIN_FIELDS,
    *,
    strict: bool = False,
) -> Screened:
    """Parse the declared ``leaves`` and ``plain_fields`` from each line; see :meth:`Records.parse`."""
    return Records.of(lines).parse(leaves, plain_fields, strict=strict)


def first_records(lines: DataFrame, leaves: Sequence[Leaf], limit: int) -> DataFrame:
    """Return the first ``limit`` valid records in file and line order, with a 1-based ``record_no``.

    Only the leading lines are parsed. The full input is needed only if fewer than half of those are valid.
    """
    body = lines.filter("line_no > 1")
    records, head = run_concurrently(
        lines.sparkSession, lambda: Records.of(lines), lambda: _head(body, 2 * limit)
    )

    def parse_first_valid(candidates: DataFrame) -> NumberedRows:
        valid_df = (
            replace(records, body=candidates).parse(leaves, PLAIN_FIELDS).accepted
        )
        return number_rows(
            checkpoint(valid_df.orderBy(*LINE_ORDER).limit(limit)),
            LINE_ORDER,
            "record_no",
        )

    numbered_df, count = parse_first_valid(head)
    if count < limit and head is not body:
        numbered_df, _ = parse_first_valid(body)
    return numbered_df.withColumn("record_no", col("record_no") + 1)


def leading_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Truncate ``lines`` after the first ``limit`` valid records, for use as the input of a trial run."""
    last_position = (
        first_records(lines, [], limit).agg(F.max(struct(*LINE_ORDER))).first()[0]
    )
    return lines.filter(
        _at_or_before_line(*last_position) if last_position else lit(False)
    )


def _at_or_before_line(file_name: str, line_no: int) -> Column:
    return (col("file_name") < file_name) | (
        (col("file_name") == file_name) & (col("line_no") <= line_no)
    )


def _head(lines: DataFrame, min_lines: int) -> DataFrame:
    """Select at least ``min_lines`` leading lines with a pushdown filter, or return ``lines`` itself if too short."""
    blocks = lines.groupBy("file_name", expr(f"line_no div {_BLOCK_LINES}"))
    blocks = blocks.agg(F.max("line_no").alias("line_no"), F.count("*").alias("lines"))
    remaining = min_lines
    for block in blocks.orderBy(*LINE_ORDER).take(min_lines):
        remaining -= block.lines
        if remaining <= 0:
            return lines.filter(_at_or_before_line(block.file_name, block.line_no))
    return lines


def _rejection_details(line_columns: Sequence[str], strict: bool) -> Column:
    """Return a struct of quarantine details for an invalid line, or null for a valid one."""

    def build_rejection(reason: str, column: Column | None = None) -> Column:
        return struct(
            *line_columns,
            lit(reason).alias("reason"),
            lit(column).cast("string").alias("column_name"),
        )

    null_key_column = coalesce(
        *(when(col(name).isNull(), name) for name in SESSION_KEY)
    )
    invalid_cell = col(INVALID_CELL)
    json_error = raise_error(
        format_string("Invalid JSON in %s at %s:%d", invalid_cell, *LINE_ORDER)
    )
    return (
        when(col("line_text") == "", build_rejection("blank"))
        .when(~col("_well_formed"), build_rejection("fields"))
        .when(null_key_column.isNotNull(), build_rejection("key", null_key_column))
        .when(
            invalid_cell.isNotNull(),
            build_rejection("json", json_error if strict else invalid_cell),
        )
    )
