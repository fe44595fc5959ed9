"""Ridge regression fare model, solved in closed form from a single pass over the training data.

The Gram matrix (the sums of pairwise column products) is a sufficient statistic for ridge regression.
It is 19 x 19 regardless of the row count, and is additive across tasks and months.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.errors import EmptyInputError
from flagfall.operators.training_data import FARE_INPUTS, resolve_fare_input
from flagfall.schemas import TARGET
from flagfall.sources import files

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The terms are the intercept (a constant 1), the features and the target.
NUM_TERMS = len(FARE_INPUTS) + 2


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrices = defaultdict(float)
    for batch in batches:
        groups = batch.column(0).dictionary_encode()
        terms = np.array(
            [column.to_numpy() for column in batch.columns[1:]], dtype=np.float64
        )
        for group_index, group in enumerate(groups.dictionary.to_pylist()):
            group_terms = terms.compress(
                groups.indices.to_numpy() == group_index, axis=1
            )
            gram_matrices[group] += group_terms @ group_terms.T
    for group, matrix in gram_matrices.items():
        yield pa.record_batch(
            {
                "group": [group] * matrix.size,
                "cell": np.arange(matrix.size),
                "sum": matrix.ravel(),
            }
        )


def compute_gram_matrices(df: DataFrame, group_key: Column) -> dict[str, np.ndarray]:
    """Compute the Gram matrix of the terms for each value of a low-cardinality key, such as month."""
    terms = df.select(
        group_key,
        lit(1),
        *[resolve_fare_input(name).alias(name) for name in FARE_INPUTS],
        TARGET
    )
    partial_sums = terms.mapInArrow(
        _sum_products, "group string, cell bigint, sum double"
    )
    gram_matrices = defaultdict(lambda: np.zeros((NUM_TERMS, NUM_TERMS)))
    for group, cell, value in (
        partial_sums.groupBy("group", "cell").sum("sum").collect()
    ):
        gram_matrices[group].flat[cell] = value
    return dict(gram_matrices)


@dataclass(frozen=True)
class RidgeModel:
    """Linear model that minimizes the sum of squared errors plus ``penalty`` times the sum of squared weights.

    Features aren't scaled and the intercept isn't penalized.
    """

    feature_names: list[str]
    weights: list[float]
    intercept: float
    train_rows: int

    @classmethod
    def fit(cls, train: DataFrame, penalty: float = 1.0) -> "RidgeModel":
        gram_matrices = compute_gram_matrices(train, lit("train"))
        if not gram_matrices:
            raise EmptyInputError("There are no rows to fit the linear model on.")
        return cls.solve(gram_matrices["train"], penalty)

    @classmethod
    def solve(cls, gram_matrix: np.ndarray, penalty: float = 1.0) -> "RidgeModel":
        """Solve the ridge normal equations for a Gram matrix from ``compute_gram_matrices``."""
        row_count = gram_matrix[0, 0]
        column_sums = gram_matrix[0, 1:]
        means = column_sums / row_count
        scatter = gram_matrix[1:, 1:] - np.outer(column_sums, means)
        weights = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(len(FARE_INPUTS)), scatter[:-1, -1]
        )
        return cls(
            list(FARE_INPUTS),
            weights.tolist(),
            float(means[-1] - weights @ means[:-1]),
            int(row_count),
        )

    def prediction(self) -> Column:
        weighted_features = (
            resolve_fare_input(name) * weight
            for name, weight in zip(self.feature_names, self.weights, strict=True)
        )
        return sum(weighted_features, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        return cls(**files.read_json(spark, path))
