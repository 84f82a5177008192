"""Linear projections of embeddings for dimensionality reduction and metric learning."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, zip_with

from samefolk.functions.vectors import unit_vector
from samefolk.learning.pairs import join_pair_attributes
from samefolk.model import SERVICE_DIMENSIONS
from samefolk.operators.moments import (
    compute_moments,
    shrink_covariance,
    compute_whitening_matrix,
)
from samefolk.resolution.persons import get_latest_verdicts
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

# For unit vectors, variance below this threshold is floating-point noise.
VARIANCE_EPSILON = 1e-14
# Number of pairs per dimension at which scatter matrix shrinkage is 0.5.
PAIRS_PER_DIMENSION = 4


@dataclass(frozen=True)
class Projection:
    """L2-normalise a vector, subtract ``origin``, and project onto the rows of ``axes``."""

    origin: np.ndarray
    axes: np.ndarray

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "Projection":
        """Load the latest projection stored under ``name``."""
        return cls(*map(np.array, warehouse.read(name).first()))

    def store(self, warehouse: Warehouse, name: str) -> None:
        """Overwrite the stored projection so it can be applied to new vectors."""
        warehouse.replace_model(
            name, origin=[self.origin.tolist()], axes=[self.axes.tolist()]
        )

    def apply(self, vector: Column | str) -> Column:
        """Return the projected coordinates of a valid vector."""
        return unit_vector(vector, self.origin, self.axes)

    def residual(self, vector: Column | str) -> Column:
        """Return the squared reconstruction error to nine decimals. Assumes orthonormal axes."""
        complement = np.eye(len(self.origin)) - self.axes.T @ self.axes
        error = unit_vector(vector, self.origin, complement)
        return F.round(aggregate(error, lit(0.0), lambda acc, x: acc + x * x), 9)


def principal_components(
    records: DataFrame, num_components: int, dimensions: int = SERVICE_DIMENSIONS
) -> Projection:
    """Fit PCA on the normalised embeddings. Components with negligible variance are zeroed."""
    moments = compute_moments(records, unit_vector("embedding"), dimensions)
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    axes = (eigenvectors * (variances > VARIANCE_EPSILON)).T[::-1][:num_components]
    # Eigenvector signs are arbitrary; make the largest entry positive for deterministic output.
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return Projection(moments.mean, axes * signs[:, None])


def learn_match_metric(
    reviews: DataFrame, records: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> Projection:
    """Learn a projection that brings matching pairs closer and separates non-matching pairs.

    Directions that vary across one person's profiles, such as platform style, are down-weighted.
    Of the rest, those that best separate non-matches get the most weight. This is the KISS metric
    of Koestinger et al. (CVPR 2012). With few labelled pairs it stays close to the identity.
    """
    pairs = join_pair_attributes(
        get_latest_verdicts(reviews, records), records, "embedding"
    )
    diff = zip_with(
        unit_vector("a.embedding"), unit_vector("b.embedding"), lambda a, b: a - b
    )
    diffs_df = checkpoint(pairs.select("is_match", diff.alias("gap")))

    def estimate_scatter(is_match: bool) -> np.ndarray:
        moments = compute_moments(
            diffs_df.filter(col("is_match") == is_match), "gap", dimensions
        )
        return shrink_covariance(
            moments.scatter,
            1 / (1 + moments.count / (PAIRS_PER_DIMENSION * dimensions)),
        )

    whitening = compute_whitening_matrix(estimate_scatter(True))
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening @ estimate_scatter(False) @ whitening
    )
    weights = np.sqrt(np.maximum(1 - 1 / eigenvalues, 0.01))
    axes = (eigenvectors * weights) @ eigenvectors.T @ whitening
    return Projection(np.zeros(dimensions), axes / np.linalg.norm(axes, 2))
