"""Locality-sensitive hashing (LSH) of vector directions, for searches that skip most pairs.

In each of several independent hash tables, a vector's cell is its closest signed random axis
(cross-polytope hashing; Andoni et al., NeurIPS 2015). The scheme is data-independent, so its
recall holds for any input, and new vectors need no retraining.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from samefolk.functions.matrices import to_unit_matrix

# The cell count grows with the square root of the row count, until cells hold about this many rows.
CELL_ROWS = 1_024
# Beyond this many axes, several smaller hashes are combined into one cell id.
MAX_AXES = 512
CALIBRATION_PAIRS = 4_000
ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class DirectionHash:
    """Cross-polytope LSH parameters; the random axes are derived from ``seed``."""

    dimensions: int
    axes: int
    depth: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_records: int,
        dimensions: int,
        distance: float,
        recall: float,
        seed: int = 42,
    ) -> "DirectionHash":
        """Size the hash so that a pair at ``distance`` shares a bucket with probability ``recall``.

        Closer pairs collide more often. The per-table collision rate is measured on random pairs.
        """
        num_cells = max(2.0, math.sqrt(num_records), num_records / CELL_ROWS)
        depth = math.ceil(math.log(num_cells, 2 * MAX_AXES))
        base_hash = cls(dimensions, math.ceil(num_cells ** (1 / depth) / 2), 1, 1, seed)
        left, right = _generate_calibration_pairs(dimensions, distance, seed)
        collision_rate = np.mean(
            base_hash._cells(left, 0) == base_hash._cells(right, 0)
        )
        collision_rate = np.clip(collision_rate, 1 / CALIBRATION_PAIRS, recall) ** depth
        num_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_rate))
        return replace(base_hash, depth=depth, tables=num_tables)

    def buckets(self, vector: Column | str) -> Column:
        """Return a valid vector's bucket id in each table; ids are unique across tables."""

        @arrow_udf("array<bigint>")
        def assign(vectors: pa.Array) -> pa.Array:
            unit = to_unit_matrix(vectors)
            tables = range(self.tables)
            bucket_ids = np.column_stack(
                [self._cells(unit, t) * self.tables + t for t in tables]
            )
            offsets = np.arange(len(unit) + 1, dtype=np.int32) * self.tables
            return pa.ListArray.from_arrays(offsets, bucket_ids.ravel())

        return assign(vector)

    def _cells(self, unit: np.ndarray, table_idx: int) -> np.ndarray:
        cells = np.zeros(len(unit), np.int64)
        for level in range(self.depth):
            rng = np.random.RandomState([self.seed, table_idx, level])
            axes = rng.standard_normal((self.dimensions, self.axes))
            axes /= np.linalg.norm(axes, axis=0)
            cells *= 2 * self.axes
            for start in range(0, len(unit), ROWS_PER_BATCH):
                projections = unit[start : start + ROWS_PER_BATCH] @ axes
                closest_axis = np.abs(projections).argmax(axis=1)
                is_positive = projections[np.arange(len(projections)), closest_axis] > 0
                cells[start : start + ROWS_PER_BATCH] += 2 * closest_axis + is_positive
        return cells


def _generate_calibration_pairs(
    dimensions: int, distance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    anchors, orthogonal = np.random.RandomState(seed).standard_normal(
        (2, CALIBRATION_PAIRS, dimensions)
    )
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    angle = math.acos(1.0 - distance)
    return anchors, math.cos(angle) * anchors + math.sin(angle) * orthogonal
