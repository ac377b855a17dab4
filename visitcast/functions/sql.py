"""Builders for escaped Spark SQL fragments. Wide tables are projected with SQL strings, at one JVM call per column."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str | None) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    if value is None:
        return "CAST(NULL AS string)"
    # Spark applies variable substitution to "${name}" even inside a literal, unless the brace is escaped.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Build SQL for an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def bigint_array_sql(values: Iterable[int]) -> str:
    """Build SQL for an ``array<bigint>`` literal."""
    return f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"


def build_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
