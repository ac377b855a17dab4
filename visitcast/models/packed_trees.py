"""Trees stored as flat arrays for vectorized traversal over Arrow batches."""

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from visitcast.session import register_pickle_by_value

register_pickle_by_value(__name__)


class PackedTrees(NamedTuple):
    """Trees with every split expressed as ``low <= input <= high``. Strings are encoded as indices into ``categories``.

    Each array has an entry per node, plus a trailing sentinel for missing nodes. Input 0 is always null and is used by
    leaves and by splits on unknown columns. A leaf is its own child, so extra traversal steps have no effect.
    """

    features: list[str]
    categories: list[list[str] | None]
    trees: list[tuple[int, int, int, int]]  # model_no, tree_no, root, depth
    tested: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray  # Flattened (right, left) child indices for each node
    values: np.ndarray

    def of_model(self, model_no: int) -> "PackedTrees":
        """Return only the trees of the given model."""
        return self._replace(trees=[tree for tree in self.trees if tree[0] == model_no])

    def walk(self, inputs: Sequence[pa.Array]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the model number, tree number and per-row leaf values of each tree.

        ``inputs`` must be a null column followed by the ``features`` columns.
        """
        numeric_inputs = [
            (
                column
                if categories is None
                else pc.index_in(column, value_set=pa.array(categories, column.type))
            )
            for column, categories in zip(inputs, [None, *self.categories])
        ]
        flat_inputs = np.concatenate(
            [column.to_numpy(zero_copy_only=False) for column in numeric_inputs],
            dtype=float,
        )
        columns = flat_inputs.reshape(len(numeric_inputs), len(inputs[0]))
        offsets = self.tested * len(inputs[0])
        for model_no, tree_no, node, depth in self.trees:
            majority_leaf, diverging_rows = self._main_way(columns, node, depth)
            for _ in range(depth):
                value = flat_inputs.take(offsets.take(node) + diverging_rows)
                goes_left = (value >= self.low.take(node)) & (
                    value <= self.high.take(node)
                )
                node = self.children.take(2 * node + goes_left)
            values = np.full(columns.shape[1], self.values[majority_leaf])
            values[diverging_rows] = self.values.take(node)
            yield model_no, tree_no, values

    def _main_way(
        self, columns: np.ndarray, node: int, depth: int
    ) -> tuple[int, np.ndarray]:
        """Follow the majority branch at each split, evaluating one column at a time.

        Return the leaf reached and the indices of the rows that diverge from this path.
        """
        on_path = np.ones(columns.shape[1], bool)
        count = columns.shape[1]
        for _ in range(depth):
            column = columns[self.tested[node]]
            left_mask = (
                (column >= self.low[node]) & (column <= self.high[node]) & on_path
            )
            left_count = np.count_nonzero(left_mask)
            goes_left = 2 * left_count > count
            on_path, count = (
                (left_mask, left_count)
                if goes_left
                else (on_path ^ left_mask, count - left_count)
            )
            node = self.children[2 * node + goes_left]
        return node, np.flatnonzero(~on_path)


def pack_trees(
    nodes: pd.DataFrame,
    numeric_columns: Collection[str],
    string_columns: Collection[str],
) -> PackedTrees:
    """Pack a node table into flat arrays, given the names of the numeric and string input columns."""
    sentinel = len(nodes)
    index = pd.MultiIndex.from_frame(nodes[["model_no", "tree_no", "node_no"]])

    def find_node_indices(trees: pd.DataFrame, node_no: Sequence[int]) -> np.ndarray:
        positions = index.get_indexer(
            pd.MultiIndex.from_arrays([trees["model_no"], trees["tree_no"], node_no])
        )
        return np.where(positions < 0, sentinel, positions)

    features = []
    categories = []
    input_indices = np.zeros(sentinel + 1, dtype=np.int64)
    low = np.full(sentinel + 1, -np.inf)
    high = np.append(nodes["threshold"].to_numpy(float), np.nan)
    for feature, splits in nodes.groupby("feature").indices.items():
        if feature in string_columns:
            codes, uniques = pd.factorize(nodes["category"].iloc[splits])
            low[splits] = high[splits] = codes
            categories.append(list(uniques))
        elif feature in numeric_columns:
            categories.append(None)
        else:
            continue
        features.append(feature)
        input_indices[splits] = len(features)

    is_leaf = nodes["feature"].isna().to_numpy()
    child_indices = [
        np.where(
            is_leaf,
            np.arange(sentinel),
            find_node_indices(nodes, 2 * nodes["node_no"] + side),
        )
        for side in (1, 0)
    ]
    children = np.append(np.column_stack(child_indices), [sentinel, sentinel])
    values = np.append(np.where(is_leaf, nodes["leaf_value"].fillna(0.0), 0.0), 0.0)

    deepest_nodes = nodes.groupby(["model_no", "tree_no"], as_index=False)[
        "node_no"
    ].max()
    roots = find_node_indices(deepest_nodes, [1] * len(deepest_nodes))
    trees = [
        (model_no, tree_no, root, last_node.bit_length() - 1)
        for (model_no, tree_no, last_node), root in zip(
            deepest_nodes.to_numpy().tolist(), roots
        )
    ]
    return PackedTrees(
        features, categories, trees, input_indices, low, high, children, values
    )
