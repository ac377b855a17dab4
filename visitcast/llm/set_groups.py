"""Find exact connected components of similar sets within candidate groups of any size.

Members are compared in tiles of bounded size, and each tile emits at most one edge per member instead of all matching
pairs. A group too large for one tile is split into blocks with a few members replicated to every block, so a large
cluster of duplicates is connected in one linear pass. Only the outliers, members outside the group's largest
component, are then compared with all other members.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from visitcast.llm.batches import Batches, find_run_starts, split_batch_by_size
from visitcast.llm.components import connected_components
from visitcast.llm.documents import materialize
from visitcast.operators.lookup import join_lookups, build_lookup

# Members replicated to all blocks of a group amount to about 1 / _COMMON_SHARE of the block size.
_COMMON_SHARE = 16
# Above this many blocks of outliers, it is worth first pruning members that cannot match any other.
_MIN_BLOCKS_TO_PRUNE = 4
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches members whose sets have a Jaccard similarity of at least ``threshold``.

    ``sets_of`` converts an array of contents to non-empty arrays of distinct integers. A block holds about
    ``block_members`` members or ``block_items`` items, whichever limit is reached first. Neither affects the result.
    """

    sets_of: Callable[[pa.Array], list[np.ndarray]]
    threshold: Fraction
    block_members: int = 1_024
    block_items: int = 1 << 19

    def roots(self, contents: pa.Array) -> np.ndarray:
        """For each member of a tile, return the lowest index in its connected component."""
        sets = self.sets_of(contents)
        sizes = np.array([len(items) for items in sets])
        overlaps = _intersection_sizes(sets, sizes)
        roots = np.full(len(sets), -1)
        for root in range(len(sets)):
            if roots[root] >= 0:
                continue
            roots[root], stack = root, [root]
            while stack and len(unvisited := np.flatnonzero(roots < 0)):
                member = stack.pop()
                intersection = overlaps[member, unvisited].astype(np.int64)
                union = sizes[member] + sizes[unvisited] - intersection
                matches = unvisited[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                roots[matches] = root
                stack.extend(matches.tolist())
        return roots


def components_within_groups(
    members: DataFrame, contents: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return the connected components formed by matches within each group; see :func:`connected_components`.

    ``members`` has ``group``, ``node`` and the ``size`` of the node's set, and ``contents`` has one ``content`` per
    ``node``. Both are read more than once, so materialize them first.
    """
    large_groups = materialize(
        _block_counts(members, matcher, "blocks").filter("blocks > 1")
    )
    with_blocks = join_lookups(members, build_lookup(large_groups, "group")).fillna(
        {"blocks": 1}
    )
    is_replicated = (
        pmod(xxhash64("node", lit("common")), col("blocks") * _COMMON_SHARE) == 0
    )
    tiles = when(is_replicated, _all_block_ids("blocks")).otherwise(
        array(_block_id("blocks"))
    )
    components = connected_components(
        _spanning_edges(with_blocks.withColumn("tiles", tiles), contents, matcher)
    )
    if large_groups.isEmpty():
        return components

    candidates = _prune_unmatchable(
        _flag_outside_main_component(
            with_blocks.filter("blocks > 1").drop("blocks"), components
        ),
        contents,
        matcher,
    )
    outlier_blocks = _block_counts(
        candidates.filter("is_stray"), matcher, "stray_blocks"
    )
    grids = materialize(
        outlier_blocks.join(_block_counts(candidates, matcher, "blocks"), "group")
    )
    if grids.isEmpty():
        return components

    # Tile (i, j) holds block i of a group's outliers and block j of all its members.
    member_tiles = transform(
        _all_block_ids("stray_blocks"),
        lambda i: i * col("blocks") + _block_id("blocks"),
    )
    outlier_tiles = transform(
        _all_block_ids("blocks"),
        lambda j: _block_id("stray_blocks") * col("blocks") + j,
    )
    tiles = when(col("is_stray"), array_union(member_tiles, outlier_tiles)).otherwise(
        member_tiles
    )
    tiled = (
        join_lookups(candidates, build_lookup(grids, "group"))
        .filter("blocks IS NOT NULL")
        .withColumn("tiles", tiles)
    )
    return connected_components(
        components.union(_spanning_edges(tiled, contents, matcher))
    )


def _block_counts(
    members: DataFrame, matcher: JaccardMatcher, output_col: str
) -> DataFrame:
    block_fraction = greatest(
        col("size") / matcher.block_items, lit(1 / matcher.block_members)
    )
    return members.groupBy("group").agg(
        least(ceil(F.sum(block_fraction)), count("*")).alias(output_col)
    )


def _block_id(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _spanning_edges(
    members: DataFrame, contents: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return the edges of a spanning forest for each tile. ``members`` must have a ``tiles`` array column."""

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        order = np.argsort(nodes)
        nodes = nodes[order]
        roots = nodes[matcher.roots(tile["content"].take(order).combine_chunks())]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    exploded = members.join(contents, "node").select(
        "group", explode("tiles").alias("tile"), "node", "content"
    )
    return exploded.groupBy("group", "tile").applyInArrow(
        build_tile_edges, "node bigint, root bigint"
    )


def _flag_outside_main_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``is_stray``, which is true for members outside their group's largest component."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    counts = labelled.groupBy("group", "component").count()
    largest = counts.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    with_largest = join_lookups(labelled, build_lookup(materialize(largest), "group"))
    return materialize(
        with_largest.selectExpr(
            "group", "node", "size", "component <> largest AS is_stray"
        )
    )


def _prune_unmatchable(
    members: DataFrame, contents: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Drop members that share too few items with the rest of their group to reach the similarity threshold.

    No edges are lost, and the work stays linear when shared boilerplate puts many unrelated texts in one group.
    """
    outlier_blocks = _block_counts(members.filter("is_stray"), matcher, "stray_blocks")
    groups_to_prune = materialize(
        outlier_blocks.filter(col("stray_blocks") > _MIN_BLOCKS_TO_PRUNE)
    )
    if groups_to_prune.isEmpty():
        return members

    def explode_items(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in split_batch_by_size(batch, 8 * batch["size"].to_numpy()):
                sets = matcher.sets_of(chunk["content"])
                row_indices = np.repeat(
                    np.arange(len(sets)), [len(items) for items in sets]
                )
                items = pa.array(np.concatenate(sets).astype(np.int64))
                yield chunk.select(["group", "node"]).take(row_indices).append_column(
                    "item", items
                )

    candidates = (
        join_lookups(members, build_lookup(groups_to_prune, "group"))
        .filter("stray_blocks IS NOT NULL")
        .join(contents, "node")
    )
    items = candidates.mapInArrow(
        explode_items, "group bigint, node bigint, item bigint"
    )
    item_counts = items.groupBy("group", "item").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_counts = (
        item_counts.filter("holders = 1")
        .groupBy("group", "node")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    can_match = (
        max_overlap * matcher.threshold.denominator
        >= col("size") * matcher.threshold.numerator
    )
    return materialize(
        members.join(unshared_counts, ["group", "node"], "left")
        .filter(can_match)
        .drop("private")
    )


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets by multiplying incidence matrices of shared items."""
    items = np.concatenate(sets)
    order = np.argsort(items)
    item_counts = np.diff(find_run_starts(items[order]), append=len(items))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(item_counts > 1, item_counts)
    ]
    item_counts = item_counts[item_counts > 1]
    columns = np.repeat(np.arange(len(item_counts)), item_counts)

    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(item_counts), width):
        low, high = np.searchsorted(columns, [start, start + width])
        matrix = np.zeros((len(sets), min(width, len(item_counts) - start)), np.float32)
        matrix[rows[low:high], columns[low:high] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int32)
    return overlaps
