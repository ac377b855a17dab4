"""Disambiguate column names that differ only in case, which Spark and its Parquet reader treat as identical.

Among colliding names, the one declared by this library is stored unchanged, falling back to the last in code-point
order. The others get a hex bitmask suffix of their uppercase positions: ``device_Browser`` is stored as
``device_Browser^80``. This keeps tables readable in any Spark session and lets reports show the original names.
"""

from collections.abc import Iterable

from visitcast.columns import CAMPAIGN_CODE, EXPORT_TYPES, SESSION_ID, SESSION_TYPES

_CANONICAL_NAMES = {
    name.lower(): name
    for name in (*EXPORT_TYPES, *SESSION_TYPES, SESSION_ID, CAMPAIGN_CODE)
}


def resolve_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map a table's original names to column names that are unique regardless of case."""
    sorted_names = sorted(set(names))
    canonical_names = {name.lower(): name for name in sorted_names} | _CANONICAL_NAMES
    return {
        name: name if canonical_names[name.lower()] == name else _add_case_suffix(name)
        for name in sorted_names
    }


def exact_name(column: str) -> str:
    """Return the original name of ``column`` by stripping its case suffix, if any."""
    name = column.rpartition("^")[0]
    return name if _add_case_suffix(name) == column else column


def _add_case_suffix(name: str) -> str:
    return f"{name}^{sum(1 << index for index, char in enumerate(name) if char != char.lower()):x}"
