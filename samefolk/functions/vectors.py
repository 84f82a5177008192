"""Expressions over ``array<double>`` vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    expr,
    hypot,
    lit,
    size,
)

from samefolk.functions.matrices import (
    TICKS_PER_UNIT,
    to_ticks,
    to_unit_matrix,
    to_vectors,
)


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinity. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    no_missing = ~array_contains(vector, float("nan"))
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(no_missing & is_bounded, lit(False))


def is_zero(vector: Column | str) -> Column:
    """Check whether every element of a finite vector is zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that the vector is finite, non-zero and has ``dimensions`` elements."""
    return is_finite(vector) & (size(vector) == dimensions) & ~is_zero(vector)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm, using ``hypot`` to avoid overflow when squaring."""
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))


def vector_sum(column: str, dimensions: int, weight: str = "1") -> Column:
    """Sum vectors element-wise across rows, with map-side partial aggregation."""
    sums = ", ".join(f"sum({weight} * get({column}, {i}))" for i in range(dimensions))
    return expr(f"array({sums})")


def dot(column: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of a short vector and constant weights as unrolled SQL arithmetic."""
    terms = (
        f"get({column}, {i}) * {float(weight)!r}D" for i, weight in enumerate(weights)
    )
    return expr(" + ".join(terms))


def scale_vector(vector: Column | str, factor: Column) -> Column:
    """Multiply the vector by a scalar."""
    return F.transform(vector, lambda x: x * factor)


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return the cosine distance between two valid vectors, or null if either is null."""

    @arrow_udf("double")
    def distance(a: pa.Array, b: pa.Array) -> pa.Array:
        non_null = pc.and_(a.is_valid(), b.is_valid())
        products = to_unit_matrix(a.filter(non_null)) * to_unit_matrix(
            b.filter(non_null)
        )
        distances = to_ticks(1.0 - products.sum(axis=1)) / TICKS_PER_UNIT
        return pc.replace_with_mask(
            pa.nulls(len(non_null), pa.float64()), non_null, pa.array(distances)
        )

    return distance(left, right)


def unit_vector(
    vector: Column | str,
    origin: np.ndarray | None = None,
    axes: np.ndarray | None = None,
) -> Column:
    """L2-normalise a valid vector.

    Optionally subtract ``origin`` from the result, then project it onto the rows of ``axes``.
    """

    @arrow_udf("array<double>")
    def transform(vectors: pa.Array) -> pa.Array:
        matrix = to_unit_matrix(vectors)
        if origin is not None:
            matrix = matrix - origin
        return to_vectors(matrix if axes is None else matrix @ axes.T)

    return transform(vector)
