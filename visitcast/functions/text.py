"""String expressions for categorical feature crosses and CSV parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from visitcast.functions.sql import text_literal

# Matches a comma and the next field: any sequence of quoted segments and characters other than commas and quotes.
# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?+|[^,"]++)*+)'


def cross_categories(first: Column | str, second: Column | str) -> Column:
    """Concatenate two categorical columns into a feature cross, or return null if either is null."""
    return concat(first, lit("_"), second)


def csv_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into fields, preserving their quotes.

    ``from_csv`` is unsuitable because it requires the same schema for all rows and accepts unclosed quotes.
    """
    return f"regexp_extract_all(concat(',', {line}), {text_literal(_CSV_FIELD_PATTERN)}, 1)"


def quotes_balanced_sql(fields: str) -> str:
    """Build SQL that checks a split line for balanced quotes. An unclosed quote always ends up in the last field."""
    last_field = f"element_at({fields}, -1)"
    return f"""(octet_length({last_field}) - octet_length(replace({last_field}, '"', ''))) % 2 = 0"""


def unquote_sql(field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'), {unquoted}, {field})"""
