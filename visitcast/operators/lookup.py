"""Skew-aware joins of lookup tables onto sessions.

Each lookup's size is estimated first. Lookups within ``spark.visitcast.broadcastBytes`` are broadcast to avoid
shuffling the sessions. Larger ones use a shuffle join with salted hot keys. When hot keys cover most rows, as the null
click id does, only their lookup entries are broadcast and only the remaining rows are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from visitcast.columns import ROW_ID, VISIT_START_TIME
from visitcast.concurrency import map_concurrently
from visitcast.functions.numbers import total
from visitcast.functions.sql import quoted
from visitcast.scratch import checkpoint

BROADCAST_BYTES_SETTING = "spark.visitcast.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.visitcast.hotKeyRows"

# Any key outside the top 4,096 covers under 0.025% of the rows and is joined without salting.
_MAX_SALTED_KEYS = 4_096
_MAX_SALTS_PER_KEY = 65_536

# Skipping the shuffle for this fraction of the rows offsets the cost of a second scan.
_HYBRID_JOIN_MIN_HOT_FRACTION = 0.5

_BYTES_PER_ROW = 16
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on ``keys``, with its estimated broadcast size in bytes."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int


class _HotKeys(NamedTuple):
    """Hot join keys: each key's ``_hash`` and salt count (``_pieces``), and the fraction of all rows they cover."""

    columns: tuple[str, ...]
    table: DataFrame
    share: float

    def match(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast-join the hot keys onto ``df``, which can be either side of a lookup join."""
        return df.join(
            broadcast(self.table), col("_hash") == _key_hash(self.columns), how
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a lookup to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 << 20)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "20000"))


def build_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Build a lookup with a size estimate. ``table`` is read more than once, so store or checkpoint it first."""
    ((size_bytes,),) = table.agg(total(_estimate_row_bytes(table))).collect()
    return Lookup(table, keys, size_bytes)


def estimate_lookup_sizes(entries: DataFrame) -> dict[str, int]:
    """Estimate the size in bytes of each lookup in a long-format table with one lookup per ``column_name``."""
    return dict(
        entries.groupBy("column_name")
        .agg(F.sum(_estimate_row_bytes(entries.drop("column_name"))))
        .collect()
    )


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup onto ``rows`` using null-safe equality. Join keys must match in name and type.

    Pass all lookups in one call so that large ones are joined first, while the rows are still narrow, and those with
    the same keys share a shuffle. A large lookup causes ``rows`` to be read more than once.
    """
    threshold = broadcast_limit(rows.sparkSession)
    small_lookups = [lookup for lookup in lookups if lookup.size <= threshold]
    large_lookups = [lookup for lookup in lookups if lookup.size > threshold]
    shuffle_keys = dict.fromkeys(lookup.keys for lookup in large_lookups)
    hot_key_sets = map_concurrently(
        rows.sparkSession, lambda keys: _find_hot_keys(rows, keys), shuffle_keys
    )

    joined = rows
    for hot_keys in sorted(hot_key_sets, key=lambda heavy: -heavy.share):
        join = (
            _hybrid_skew_join
            if joined is rows and hot_keys.share > _HYBRID_JOIN_MIN_HOT_FRACTION
            else _salted_join
        )
        joined = join(
            joined,
            [
                lookup.table
                for lookup in large_lookups
                if lookup.keys == hot_keys.columns
            ],
            hot_keys,
        )
    return _broadcast_join(joined, small_lookups)


def with_membership_flag(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key occurs in ``members``. Filter on it for a semi or anti join."""
    member_keys = checkpoint(members.select(*keys).distinct()).withColumn(
        flag_col, lit(True)
    )
    return join_lookups(rows, build_lookup(member_keys, *keys)).fillna(
        {flag_col: False}
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a broadcast hash table."""
    terms = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for name, data_type in df.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            terms.append(f"coalesce(octet_length(CAST({quoted(name)} AS string)), 0)")
    return expr(" + ".join(terms))


def _left_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(aliases), expr(join_condition), "left"
    ).drop(*aliases.values())


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, keys))


def _find_hot_keys(rows: DataFrame, keys: tuple[str, ...]) -> _HotKeys:
    threshold = hot_key_rows(rows.sparkSession)
    counts = (
        rows.groupBy(_key_hash(keys).alias("_hash"))
        .count()
        .filter(col("count") > threshold)
    )
    top_keys = checkpoint(
        counts.orderBy(desc("count"), "_hash").limit(_MAX_SALTED_KEYS)
    )
    ((hot_row_count,),) = top_keys.agg(total("count")).collect()
    table = top_keys.selectExpr(
        "_hash",
        f"int(least(ceil(count / {threshold}), {_MAX_SALTS_PER_KEY})) AS _pieces",
    )
    return _HotKeys(keys, table, hot_row_count / rows.count() if hot_row_count else 0.0)


def _broadcast_join(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for lookup in lookups:
        rows = _left_join(rows, broadcast(lookup.table), lookup.keys)
    return rows


def _salted_join(
    rows: DataFrame, tables: Sequence[DataFrame], heavy: _HotKeys
) -> DataFrame:
    """Shuffle-join on salted keys, replicating each hot key's lookup row once per salt value."""

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            heavy.match(df, "left")
            .withColumn("_piece", salt_expr)
            .drop("_hash", "_pieces")
        )

    num_salts = coalesce("_pieces", lit(1))
    # The partition ID spreads even identical rows. Unlike a random salt, this one is stable across task retries.
    salt = F.hash(
        spark_partition_id(),
        *(name for name in (ROW_ID, VISIT_START_TIME) if name in rows.columns),
    )
    joined = with_salt(rows, pmod(salt, num_salts))
    for table in tables:
        replicated = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
        joined = _left_join(
            joined, replicated.hint("merge"), [*heavy.columns, "_piece"]
        )
    return joined.drop("_piece")


def _hybrid_skew_join(
    rows: DataFrame, tables: Sequence[DataFrame], heavy: _HotKeys
) -> DataFrame:
    """Broadcast-join hot keys and shuffle-join the rest. Fall back to salting if the hot entries are too large."""
    hot_lookups = [
        build_lookup(checkpoint(heavy.match(table, "semi")), *heavy.columns)
        for table in tables
    ]
    if sum(lookup.size for lookup in hot_lookups) > broadcast_limit(rows.sparkSession):
        return _salted_join(rows, tables, heavy)
    non_hot_rows = heavy.match(rows, "anti")
    for table in tables:
        non_hot_rows = _left_join(non_hot_rows, table.hint("merge"), heavy.columns)
    return _broadcast_join(heavy.match(rows, "semi"), hot_lookups).union(non_hot_rows)
