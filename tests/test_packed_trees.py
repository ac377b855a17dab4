"""Test packed tree traversal on a synthetic decision tree."""

import numpy as np
import pandas as pd
import pyarrow as pa

from visitcast.models.packed_trees import pack_trees

NODES = [
    (1, "x", 989.5, None),
    (2, "x", 9.5, None),
    (3, None, None, 3.0),
    (4, None, None, 4.0),
    (5, None, None, 5.0),
]


def test_only_rows_off_the_majority_path_are_traversed_individually():
    nodes_pdf = pd.DataFrame(
        NODES, columns=["node_no", "feature", "threshold", "leaf_value"]
    )
    packed = pack_trees(nodes_pdf.assign(model_no=1, tree_no=1), ["x"], [])
    access_counts = []

    class AccessCountingArray(np.ndarray):
        def __getitem__(self, indices):
            access_counts.append(np.size(indices))
            return np.asarray(self)[indices]

        take = __getitem__

    inputs = [
        pa.nulls(1_001, pa.float64()),
        pa.array([*range(1_000), None], pa.float64()),
    ]
    ((_, _, leaf_values),) = packed._replace(
        children=packed.children.view(AccessCountingArray)
    ).walk(inputs)
    assert leaf_values.tolist() == [4] * 10 + [5] * 980 + [3] * 11
    assert sum(access_counts) < 50
