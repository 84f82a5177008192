"""Single-pass means and covariances of a vector column."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefolk.functions.matrices import to_matrix


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of outer products of a set of vectors."""

    count: int
    total: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector, or zero if there are no vectors."""
        return self.total / max(self.count, 1)

    @property
    def scatter(self) -> np.ndarray:
        """The mean outer product, which is the covariance about the origin."""
        return self.products / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance."""
        return self.scatter - np.outer(self.mean, self.mean)


def compute_moments(df: DataFrame, vector: Column | str, dimensions: int) -> Moments:
    """Compute moments from per-partition sums, collecting only one square matrix to the driver."""
    size = dimensions + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            # Prepend a column of ones so the same product also gives the count and the sum.
            augmented = np.insert(to_matrix(batch[0]), 0, 1.0, axis=1)
            products += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(size * size), "value": products.ravel()}
        )

    partial_sums = df.select(vector).mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    products = np.zeros((size, size))
    products.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return Moments(int(products[0, 0]), products[0, 1:], products[1:, 1:])


def shrink_covariance(covariance: np.ndarray, shrinkage: float) -> np.ndarray:
    """Shrink the covariance towards a scaled identity matrix so that it is invertible."""
    variance = max(np.trace(covariance) / len(covariance), 1e-12)
    return (1.0 - shrinkage) * covariance + shrinkage * variance * np.eye(
        len(covariance)
    )


def compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric (ZCA) whitening matrix for an invertible covariance."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (eigenvectors / np.sqrt(eigenvalues)) @ eigenvectors.T
