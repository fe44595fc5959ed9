"""Score DataFrame rows with a saved tree ensemble.

As nested ``CASE`` expressions, a few thousand nodes exceed the method size limit of Spark's code generation.
The trees are instead flattened into arrays and traversed with NumPy, one Arrow batch at a time.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

# Serialize this module's code with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every task gets a copy of the model, at 40 bytes per node.
MAX_NODES = 2_000_000

# Number of (tree, row) pairs traversed at once, kept small enough to fit in the CPU cache.
BLOCK_POSITIONS = 16_384
BLOCK_ROWS = 512


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into ``values`` without the bounds check, which would cost as much as the lookup."""
    return values.take(indices, mode="clip")


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Predicts a base score plus one leaf value per tree. An input strictly below a node's threshold goes left.

    The node arrays hold one entry per node across all trees. ``children`` holds two, right then left. A leaf
    points to itself, so all trees can be traversed for the same number of steps.
    """

    feature_names: tuple[str, ...]
    base_score: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    depth: int

    @classmethod
    def from_arrow(cls, run: pa.Table) -> "TreeEnsemble":
        """Build an ensemble from the first row's ``feature_names``, ``base_score`` and ``nodes``."""
        nodes = pa.Table.from_struct_array(run["nodes"][0].values).sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )

        def read_field(name: str, dtype: type) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy().astype(dtype)

        tree_offsets = read_field("tree_no", np.int64) << 32
        node_keys = tree_offsets + read_field("node_no", np.int64)
        is_leaf = nodes["leaf_value"].is_valid().to_numpy()
        child_keys = [
            np.where(is_leaf, node_keys, tree_offsets + read_field(side, np.int64))
            for side in ("right_node", "left_node")
        ]
        children = np.searchsorted(node_keys, np.column_stack(child_keys))
        roots = np.flatnonzero(node_keys == tree_offsets)

        depth = 0
        frontier = roots
        while not is_leaf[frontier].all():
            depth = depth + 1
            frontier = np.unique(children[frontier])
            if depth > len(nodes):
                raise ValueError("The saved nodes contain a cycle.")

        return cls(
            tuple(run["feature_names"][0].as_py()),
            run["base_score"][0].as_py(),
            roots,
            read_field("feature_index", np.intp),
            read_field("threshold", np.float64),
            children.ravel(),
            read_field("leaf_value", np.float64),
            depth,
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one prediction per row of ``inputs``, whose columns must be in ``feature_names`` order."""
        predictions = np.full(len(inputs), self.base_score)
        for start in range(0, len(inputs), BLOCK_ROWS):
            block = inputs[start : start + BLOCK_ROWS]
            values = block.ravel()
            row_offsets = np.arange(len(block)) * block.shape[1]
            trees_per_block = BLOCK_POSITIONS // len(block)
            for first_tree in range(0, len(self.roots), trees_per_block):
                node = self.roots[first_tree : first_tree + trees_per_block, None]
                for _ in range(self.depth):
                    goes_left = _take_unchecked(
                        values, row_offsets + _take_unchecked(self.feature, node)
                    ) < _take_unchecked(self.threshold, node)
                    node = _take_unchecked(self.children, node + node + goes_left)
                predictions[start : start + BLOCK_ROWS] += _take_unchecked(
                    self.leaf_value, node
                ).sum(axis=0)
        return predictions

    def prediction(self, resolve_feature: Callable[[str], Column | None]) -> Column:
        """Return the prediction column. ``resolve_feature`` maps names to columns; missing features default to 0."""
        if not self.depth:
            return lit(self.base_score + float(self.leaf_value[self.roots].sum()))
        resolved = {
            index: resolve_feature(name)
            for index, name in enumerate(self.feature_names)
            if name
        }
        feature_columns = {
            index: column for index, column in resolved.items() if column is not None
        } or {0: lit(0)}
        feature_indices = list(feature_columns)

        @arrow_udf("double")
        def tree_ensemble(*columns: pa.Array) -> pa.Array:
            inputs = np.zeros((len(columns[0]), len(self.feature_names)))
            for feature_index, column in zip(feature_indices, columns, strict=True):
                inputs[:, feature_index] = column.to_numpy(zero_copy_only=False)
            return pa.array(self.predict(inputs))

        return tree_ensemble(*feature_columns.values())


@dataclass(frozen=True)
class SavedModel:
    """A training run's tree ensemble and its registered model version, if any."""

    run_id: int
    version: str | None
    trees: TreeEnsemble

    @classmethod
    def all_of(cls, runs: DataFrame, limit: int) -> list["SavedModel"]:
        """Load models from the first ``limit`` rows of ``runs``. Raises if a run has more than ``MAX_NODES`` nodes."""
        error_expr = (
            f"raise_error(concat('Run ', run_id, ' has more than {MAX_NODES} nodes.'))"
        )
        checked_nodes = f"IF(size(nodes) <= {MAX_NODES}, nodes, {error_expr}) AS nodes"
        selected_runs = runs.limit(limit).selectExpr(
            "run_id", "model_version", "feature_names", "base_score", checked_nodes
        )
        table = selected_runs.toArrow()
        return [
            cls(
                table["run_id"][row].as_py(),
                table["model_version"][row].as_py(),
                TreeEnsemble.from_arrow(table[row:]),
            )
            for row in range(table.num_rows)
        ]

    @classmethod
    def first_of(cls, runs: DataFrame) -> "SavedModel | None":
        return next(iter(cls.all_of(runs, 1)), None)
