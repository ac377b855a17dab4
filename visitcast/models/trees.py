"""Scoring with boosted tree models stored as a node table.

The table has one row per ``model_no``, ``tree_no`` and ``node_no``. Node 1 is the root, and node n has children
2n and 2n+1. A split sends a row left if its ``feature`` is a number at most ``threshold`` or a string equal to
``category``; everything else, including nulls and unknown columns, goes right. A node without a feature is a leaf and
contributes its ``leaf_value``. A missing node or value contributes 0. Trees after a model's ``best_iteration`` are
excluded from predictions.

Thousands of splits are too many for one compiled SQL expression, so trees are evaluated over Arrow batches instead.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import NumericType

from visitcast.columns import LABEL
from visitcast.functions.constants import map_lookup
from visitcast.functions.sql import bigint_array_sql, quoted
from visitcast.models.packed_trees import PackedTrees, pack_trees
from visitcast.operators.lookup import broadcast_limit
from visitcast.operators.schema import columns_of_type
from visitcast.operators.scoring import MODEL, PREDICTION, ensemble_mean
from visitcast.scratch import checkpoint
from visitcast.session import register_pickle_by_value

register_pickle_by_value(__name__)

TREE = "tree_no"
PREDICTIONS = "predictions"

_BYTES_PER_NODE = 48


class _TreeGroup(NamedTuple):
    """A group of trees broadcast together, and the struct of their input columns."""

    trees: Broadcast
    inputs: Column


class TreeEnsemble:
    """An ensemble of boosted models backed by a node table.

    Trees are broadcast in groups that each fit within the broadcast limit. A single group is almost always enough;
    otherwise the groups are applied sequentially, accumulating each row's predictions.
    """

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        size = F.sum(
            _BYTES_PER_NODE + coalesce(octet_length("category"), lit(0))
        ).alias("size")
        self._trees = sorted(
            nodes.groupBy(MODEL, TREE)
            .agg(size, F.max("best_iteration").alias("best"))
            .collect()
        )
        self.best_iterations = {
            tree.model_no: tree.best
            for tree in sorted(self._trees, key=lambda tree: tree.best)
        }
        self.models = sorted(self.best_iterations)

    def with_predictions(self, rows: DataFrame) -> DataFrame:
        """Add ``predictions``, one unclipped value for each of ``models``. Needs no shuffle and supports streaming."""
        return self._through_groups(
            self._with_zero_sums(rows),
            partial(_accumulate_predictions, models=self.models),
        )

    def with_own_prediction(self, rows: DataFrame, model_column: str) -> DataFrame:
        """Add an unclipped ``prediction``, evaluating only the model assigned to each row by ``model_column``."""
        unscored = rows.withColumn(PREDICTION, lit(0.0))
        return self._through_groups(
            unscored,
            partial(_accumulate_assigned_predictions, model_column=model_column),
        )

    def with_mean_prediction(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean of the model predictions after clipping negative values to 0."""
        return (
            self.with_predictions(rows)
            .withColumn(PREDICTION, ensemble_mean(col(PREDICTIONS)))
            .drop(PREDICTIONS)
        )

    def per_model(self, scored: DataFrame, *keep_columns: str) -> DataFrame:
        """Explode the ``predictions`` array into one row per model, with ``model_no`` and ``prediction``."""
        exploded = scored.selectExpr(
            *keep_columns, f"posexplode({PREDICTIONS}) AS (_slot, {PREDICTION})"
        )
        return exploded.selectExpr(
            *keep_columns,
            f"{bigint_array_sql(self.models)}[_slot] AS {MODEL}",
            PREDICTION,
        )

    def error_curve(self, rows: DataFrame) -> DataFrame:
        """Compute each model's ``rmse`` against ``label`` after every tree, flagging trees up to ``best_iteration``."""
        rows = self._with_zero_sums(rows.dropna(subset=LABEL))
        partial_errors = self.nodes.selectExpr(
            MODEL, TREE, "0D AS squared_error", "0L AS rows"
        )
        groups = self._broadcast_groups(self._trees, rows)
        for group in groups:
            partial_errors = partial_errors.union(
                _squared_errors(rows, group, self.models)
            )
            if group is not groups[-1]:
                rows = checkpoint(_accumulate_predictions(rows, group, self.models))

        errors = partial_errors.groupBy(MODEL, TREE).agg(
            expr("sqrt(try_divide(sum(squared_error), sum(rows))) AS rmse")
        )
        return errors.withColumn(
            "within_best",
            col(TREE) <= map_lookup(col(MODEL), self.best_iterations, "bigint"),
        )

    def _through_groups(
        self, rows: DataFrame, accumulate: Callable[[DataFrame, _TreeGroup], DataFrame]
    ) -> DataFrame:
        active_trees = [
            tree
            for tree in self._trees
            if tree.tree_no <= self.best_iterations[tree.model_no]
        ]
        for index, group in enumerate(self._broadcast_groups(active_trees, rows)):
            rows = accumulate(
                checkpoint(rows) if index and not rows.isStreaming else rows, group
            )
        return rows

    def _with_zero_sums(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PREDICTIONS, array_repeat(lit(0.0), len(self.models)))

    def _broadcast_groups(
        self, trees: Sequence[Row], rows: DataFrame
    ) -> list[_TreeGroup]:
        limit = broadcast_limit(self.nodes.sparkSession)
        groups, remaining_bytes = [], 0
        for tree in trees:
            if tree.size > remaining_bytes:
                groups.append([])
                remaining_bytes = limit
            groups[-1].append(tree)
            remaining_bytes -= tree.size
        return [self._broadcast(group, rows) for group in groups]

    def _broadcast(self, trees: Sequence[Row], rows: DataFrame) -> _TreeGroup:
        trees_by_model: dict[int, list[int]] = {}
        for tree in trees:
            trees_by_model.setdefault(tree.model_no, []).append(tree.tree_no)
        predicates = [
            f"{MODEL} = {model} AND {TREE} BETWEEN {tree_nos[0]} AND {tree_nos[-1]}"
            for model, tree_nos in trees_by_model.items()
        ]
        nodes = (
            self.nodes.where(" OR ".join(predicates))
            .drop("gain", "best_iteration")
            .toArrow()
            .to_pandas()
        )

        numeric_columns = {
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        }
        packed = pack_trees(nodes, numeric_columns, columns_of_type(rows, ["string"]))
        features = [
            f"double({quoted(name)})" if name in numeric_columns else quoted(name)
            for name in packed.features
        ]
        inputs = ", ".join(
            f"{sql} AS input_{index}"
            for index, sql in enumerate(["double(NULL)", *features])
        )
        return _TreeGroup(
            rows.sparkSession.sparkContext.broadcast(tuple(packed)),
            expr(f"struct({inputs})"),
        )


def _accumulate_predictions(
    rows: DataFrame, group: _TreeGroup, models: Sequence[int]
) -> DataFrame:
    trees = group.trees

    @arrow_udf("array<double>")
    def add_leaf_values(running_sums: pa.Array, inputs: pa.Array) -> pa.Array:
        sums = _sums_by_model(running_sums, models)
        for model_no, _, values in PackedTrees(*trees.value).walk(inputs.flatten()):
            sums[model_no] += values
        row_major_sums = np.column_stack(list(sums.values())).ravel()
        return pa.FixedSizeListArray.from_arrays(row_major_sums, len(models)).cast(
            pa.list_(pa.float64())
        )

    return rows.withColumn(PREDICTIONS, add_leaf_values(PREDICTIONS, group.inputs))


def _accumulate_assigned_predictions(
    rows: DataFrame, group: _TreeGroup, model_column: str
) -> DataFrame:
    trees = group.trees

    @arrow_udf("double")
    def add_leaf_values(
        running_sums: pa.Array, models: pa.Array, inputs: pa.Array
    ) -> pa.Array:
        return pa.array(
            running_sums.to_numpy()
            + sum_assigned_model_trees(PackedTrees(*trees.value), models, inputs)
        )

    return rows.withColumn(
        PREDICTION, add_leaf_values(PREDICTION, model_column, group.inputs)
    )


def sum_assigned_model_trees(
    trees: PackedTrees, models: pa.Array, inputs: pa.StructArray
) -> np.ndarray:
    """Sum the leaf values of the assigned model for each row in a batch. Rows with no matching model get 0."""
    sums = np.zeros(len(models))
    assigned_models = models.to_numpy(zero_copy_only=False)
    for model_no in models.drop_null().unique().to_pylist():
        row_indices = np.flatnonzero(assigned_models == model_no)
        sums[row_indices] = sum(
            values
            for _, _, values in trees.of_model(model_no).walk(
                inputs.take(row_indices).flatten()
            )
        )
    return sums


def _squared_errors(
    rows: DataFrame, group: _TreeGroup, models: Sequence[int]
) -> DataFrame:
    """Sum squared errors per batch and tree, to avoid materializing every (row, tree) pair."""
    trees = group.trees

    def compute_batch_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _sums_by_model(batch[PREDICTIONS], models)
            labels = batch[LABEL].to_numpy()
            errors = []
            for model_no, tree_no, values in PackedTrees(*trees.value).walk(
                batch["inputs"].flatten()
            ):
                sums[model_no] += values
                squared_error = np.square(sums[model_no] - labels).sum()
                errors.append(
                    {
                        MODEL: model_no,
                        TREE: tree_no,
                        "squared_error": squared_error,
                        "rows": len(batch),
                    }
                )
            yield pa.RecordBatch.from_pylist(errors)

    schema = f"{MODEL} bigint, {TREE} bigint, squared_error double, rows bigint"
    return rows.select(PREDICTIONS, group.inputs.alias("inputs"), LABEL).mapInArrow(
        compute_batch_errors, schema
    )


def _sums_by_model(
    predictions: pa.Array, models: Sequence[int]
) -> dict[int, np.ndarray]:
    return dict(
        zip(models, predictions.flatten().to_numpy().reshape(-1, len(models)).T.copy())
    )
