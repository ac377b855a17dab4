"""Column expressions for small sets of constants known before a job starts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit


def map_lookup(key: Column, mapping: Mapping, data_type: str) -> Column:
    """Return ``mapping[key]``, or null if the key is missing. Spark scans maps linearly, so keep the mapping small."""
    if not mapping:
        return lit(None).cast(data_type)
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))[
        key
    ].cast(data_type)
