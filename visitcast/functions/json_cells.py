"""SQL builders for strictly parsing a column value as a single JSON object.

``from_json`` alone is too lenient because it ignores content after the first value. The input is therefore parsed as
the first element of a two-element array, where trailing content causes a syntax error or adds an element.
"""

from collections.abc import Mapping, Sequence

from visitcast.functions.sql import quoted, text_literal

_FROM_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_error')"


def build_struct_ddl(types_by_path: Mapping[tuple[str, ...], str]) -> str:
    """Build the DDL for a nested struct from a mapping of key paths to data types."""
    fields = []
    for key in dict.fromkeys(path[0] for path in types_by_path):
        child_types = {
            path[1:]: data_type
            for path, data_type in types_by_path.items()
            if path[0] == key
        }
        fields.append(
            f"{quoted(key)}:{child_types.get(()) or build_struct_ddl(child_types)}"
        )
    # Without the space, an empty struct would end in the "<>" operator.
    return f"struct<{','.join(fields)} >"


def parse_json_sql(column: str, schema: str) -> str:
    """Build SQL that parses ``column`` as the struct type ``schema``.

    This is the expensive step. Pass its result to :func:`extract_object_sql`.
    """
    wrapped = f"""concat('{{"items":[', {quoted(column)}, ',null]}}')"""
    return f"from_json({wrapped}, {text_literal(f'items array<{schema}>, _error string')}, {_FROM_JSON_OPTIONS})"


def extract_object_sql(column: str, parsed: str) -> str:
    """Build SQL that extracts the struct from ``parsed``, or null unless ``column`` is exactly one JSON object.

    Two rare cases need an extra syntax check: values containing a closing bracket, which could end the wrapper array
    early, and values with a suppressed parse error, which may be a type mismatch or a malformed string.
    """

    def array_length_sql(suffix: str) -> str:
        return f"json_array_length(concat('[', {quoted(column)}, '{suffix}'))"

    is_trivially_valid = (
        f"{parsed}._error IS NULL AND NOT contains({quoted(column)}, ']')"
    )
    is_single_value = f"{array_length_sql(']')} = 1 AND {array_length_sql(',0]')} = 2"
    return f"IF(size({parsed}.items) = 2 AND (({is_trivially_valid}) OR ({is_single_value})), get({parsed}.items, 0), NULL)"


def extract_value_sql(column: str, key_path: Sequence[str], data_type: str) -> str:
    """Build SQL that reparses valid JSON to extract the value at ``key_path``, or null if it is not a ``data_type``."""
    schema = text_literal(build_struct_ddl({tuple(key_path): data_type}))
    return f"from_json({quoted(column)}, {schema}).{'.'.join(map(quoted, key_path))}"
