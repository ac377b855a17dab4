"""Flatten JSON columns and quarantine rows with malformed JSON."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from visitcast.columns import (
    FLAG_DEFAULTS,
    HITS_PAYLOAD,
    JSON_COLUMNS,
    REJECTED,
    REVENUE,
)
from visitcast.functions.json_cells import (
    extract_object_sql,
    parse_json_sql,
    extract_value_sql,
    build_struct_ddl,
)
from visitcast.functions.names import exact_name, resolve_column_names
from visitcast.functions.numbers import parse_number
from visitcast.functions.sql import quoted, text_literal
from visitcast.operators.schema import columns_except, rename_all
from visitcast.scratch import stage_to_parquet
from visitcast.sources.folders import exists, move, work_folder
from visitcast.sources.tables import save_table

INVALID_CELL = "invalid_cell"


@dataclass(frozen=True, order=True)
class Leaf:
    """A leaf field of a JSON column. ``path`` is the column name followed by the nested keys."""

    path: tuple[str, ...]
    data_type: str = "string"

    @property
    def name(self) -> str:
        """The flattened column name."""
        return "_".join(self.path)


@dataclass(frozen=True)
class Screened:
    """Validation result. Each invalid row holds its quarantine record in the ``_rejected`` struct."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The flattened rows that passed validation."""
        return self.rows.filter(col(REJECTED).isNull()).drop(REJECTED)

    @property
    def rejected(self) -> DataFrame:
        """The invalid rows in their original form, with the rejection reason."""
        return self.rows.filter(col(REJECTED).isNotNull()).select(f"{REJECTED}.*")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Screened":
        """Apply a row-wise transformation to the flattened columns, leaving quarantine records unchanged."""
        return Screened(func(self.rows))

    def staged(self) -> "Screened":
        """Stage the rows to Parquet so that reading ``accepted`` or ``rejected`` does not reparse the JSON."""
        return Screened(stage_to_parquet(self.rows, "screened"))

    def store(self, accepted_path: str, quarantine_path: str) -> DataFrame:
        """Parse and write all rows once, partitioned by validity, and return the persisted accepted rows."""
        spark = self.rows.sparkSession
        with work_folder(spark, accepted_path) as tmp_dir:
            self.rows.withColumn("_passed", col(REJECTED).isNull()).write.partitionBy(
                "_passed"
            ).parquet(tmp_dir)
            passed_dir = f"{tmp_dir}/_passed=true"
            failed_dir = f"{tmp_dir}/_passed=false"
            failed_df = spark.read.schema(self.rows.schema).parquet(
                *[failed_dir] * exists(spark, failed_dir)
            )
            save_table(Screened(failed_df).rejected, quarantine_path)
            if not exists(spark, passed_dir):
                return save_table(self.accepted.limit(0), accepted_path)
            move(spark, passed_dir, accepted_path)
        return spark.read.schema(self.accepted.schema).parquet(accepted_path)


def declared_leaves(names: Iterable[str]) -> list[Leaf]:
    """Derive leaves from flattened column names such as ``device_browser``, skipping non-JSON columns."""
    paths = {name: tuple(name.split("_")) for name in names}
    return [
        Leaf(path, "boolean" if name in FLAG_DEFAULTS else "string")
        for name, path in paths.items()
        if len(path) > 1 and path[0] in JSON_COLUMNS
    ]


def merge_declared_leaves(
    discovered: Iterable[Leaf], names: Iterable[str] = ()
) -> list[Leaf]:
    """Merge discovered leaves with those declared in ``names``. Flags are boolean regardless of their values."""
    leaves = {leaf.path: leaf for leaf in discovered}
    flags = [leaf for leaf in declared_leaves(FLAG_DEFAULTS) if leaf.path in leaves]
    return sorted(
        (
            leaves | {leaf.path: leaf for leaf in [*flags, *declared_leaves(names)]}
        ).values()
    )


def flatten(
    raw: DataFrame, leaves: Sequence[Leaf], *, strict: bool = False
) -> Screened:
    """Replace the JSON columns with one column per leaf, rejecting rows where any is not a single JSON object.

    With ``strict``, the first invalid row fails the job instead. The hits payload, which accounts for most of an
    export's size, is dropped without being read.
    """
    raw = raw.drop(HITS_PAYLOAD)
    flattened = with_leaves(raw, leaves, checked=JSON_COLUMNS, strict=strict)
    quarantine_fields = ", ".join(
        map(quoted, [*flattened.columns[: len(raw.columns)], INVALID_CELL])
    )
    return Screened(
        flattened.selectExpr(
            *map(quoted, columns_except(flattened, [*JSON_COLUMNS, INVALID_CELL])),
            f"IF({INVALID_CELL} IS NULL, NULL, struct({quarantine_fields})) AS {REJECTED}",
        )
    )


def with_leaves(
    raw: DataFrame,
    leaves: Sequence[Leaf],
    *,
    checked: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Add one column per leaf without dropping rows. Leaves of malformed JSON are null.

    If ``checked`` is given, ``invalid_cell`` names the first malformed column among them. Keys that differ only in
    case produce separate columns; see :mod:`visitcast.functions.names`.
    """
    names = _column_names(raw, leaves)
    raw = rename_all(raw, names)
    conflicting = _find_conflicting_leaves(leaves)
    json_columns = dict.fromkeys([*checked, *(leaf.path[0] for leaf in leaves)])
    schema_leaves = [leaf for leaf in leaves if leaf not in conflicting]
    schemas = {
        column: build_struct_ddl(
            {
                leaf.path[1:]: leaf.data_type
                for leaf in schema_leaves
                if leaf.path[0] == column
            }
        )
        for column in json_columns
    }

    exprs = [
        f"{_leaf_sql(leaf, leaf in conflicting)} AS {quoted(names[leaf.name])}"
        for leaf in leaves
    ]
    if checked:
        exprs.append(f"{_invalid_cell_sql(checked, strict)} AS {INVALID_CELL}")
    return _parse_cells(raw, schemas).selectExpr(*map(quoted, raw.columns), *exprs)


def with_revenue(raw: DataFrame) -> DataFrame:
    """Extract numeric revenue from the raw ``totals`` JSON column, or null where it is missing.

    Few sessions have revenue, so the JSON is parsed only if it contains the key or an escape that could encode it.
    """
    (leaf,) = declared_leaves([REVENUE])
    column, key = leaf.path
    parsed = expr(
        extract_object_sql(column, parse_json_sql(column, f"struct<{key}:string>"))
    )
    raw_revenue = when(
        col(column).contains(key) | col(column).contains("\\"), parsed[key]
    )
    return raw.withColumn(REVENUE, raw_revenue).withColumn(
        REVENUE, parse_number(col(REVENUE))
    )


def _parsed_column_name(column: str) -> str:
    """Return the name of the struct column that :func:`_parse_cells` adds for a JSON column."""
    return f"_parsed_{column}"


def _parse_cells(raw: DataFrame, schemas: Mapping[str, str]) -> DataFrame:
    """Add a struct per JSON column using its schema; null unless the value is exactly one JSON object."""
    parse_sql = ", ".join(
        f"{parse_json_sql(name, schema)} AS {_parsed_column_name(name)}"
        for name, schema in schemas.items()
    )
    # Catalyst inlines a projected expression into every filter on it. A generator ensures the JSON is parsed once.
    parsed = raw.selectExpr("*", f"inline(array(struct({parse_sql})))")
    exprs = [
        f"{extract_object_sql(name, _parsed_column_name(name))} AS {_parsed_column_name(name)}"
        for name in schemas
    ]
    return parsed.selectExpr(*map(quoted, raw.columns), *exprs)


def _leaf_sql(leaf: Leaf, parse_separately: bool) -> str:
    column, *keys = leaf.path
    value = f"{_parsed_column_name(column)}.{'.'.join(map(quoted, keys))}"
    if parse_separately:
        value = f"IF({_parsed_column_name(column)} IS NULL, NULL, {extract_value_sql(column, keys, leaf.data_type)})"
    if leaf.data_type != "string":
        return value
    # Nested objects are not leaves, but parse as strings starting with a brace. Only those values are reparsed.
    is_object = f"startswith({value}, '{{') AND {extract_value_sql(column, keys, build_struct_ddl({}))} IS NOT NULL"
    return f"IF({is_object}, NULL, {value})"


def _invalid_cell_sql(columns: Sequence[str], strict: bool) -> str:
    def on_invalid_sql(name: str) -> str:
        if strict:
            return f"raise_error(concat('Invalid JSON in {name}: ', coalesce({quoted(name)}, 'null')))"
        return text_literal(name)

    branches = " ".join(
        f"WHEN {_parsed_column_name(name)} IS NULL THEN {on_invalid_sql(name)}"
        for name in columns
    )
    return f"CASE {branches} ELSE CAST(NULL AS string) END"


def _find_conflicting_leaves(leaves: Sequence[Leaf]) -> set[Leaf]:
    """Find leaves that cannot share a schema: keys that are both scalar and object, or that differ only in case."""
    paths = {leaf.path for leaf in leaves}
    canonical, conflicting = {}, set()
    for leaf in sorted(leaves, reverse=True):
        prefixes = [leaf.path[: depth + 1] for depth in range(len(leaf.path))]
        case_conflicts = [
            canonical.setdefault(tuple(map(str.lower, prefix)), prefix) != prefix
            for prefix in prefixes
        ]
        if any(case_conflicts) or not paths.isdisjoint(prefixes[:-1]):
            conflicting.add(leaf)
    return conflicting


def _column_names(raw: DataFrame, leaves: Sequence[Leaf]) -> dict[str, str]:
    names = [*map(exact_name, raw.columns), *(leaf.name for leaf in leaves)]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several paths flatten to one name: {', '.join(duplicates)}")
    return resolve_column_names(names)
