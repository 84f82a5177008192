"""Calibration of distances to match probabilities using isotonic regression."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, count_if, floor, lit

from samefolk.functions.vectors import cosine_distance
from samefolk.learning.pairs import join_pair_attributes
from samefolk.limits import MODEL_BYTES
from samefolk.sources.scratch import checkpoint

# Distances have nine decimals, so a task pooling one band gets at most 500,000 distinct values.
BAND_WIDTH = 0.0005
POOL_BYTES = 24

_POOL_SCHEMA = pa.schema(
    {"distance": pa.float64(), "matches": pa.int64(), "reviews": pa.int64()}
)


def calibrate_probabilities(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``distance`` and ``match_probability`` for each labelled review of a record pair.

    Probabilities come from a non-increasing isotonic regression of the labels on distance.
    """
    observations = checkpoint(
        join_pair_attributes(
            reviews.dropna(subset=["is_match"]), records, "embedding"
        ).select(
            "review_id",
            cosine_distance("a.embedding", "b.embedding").alias("distance"),
            "is_match",
        )
    )
    points = observations.groupBy("distance").agg(
        count_if("is_match").alias("matches"), count("*").alias("reviews")
    )
    bands = points.withColumn("band", floor(col("distance") / BAND_WIDTH)).groupBy(
        "band"
    )
    pools = checkpoint(
        bands.applyInArrow(_pool_adjacent_violators, points.schema.toNullable())
    )
    MODEL_BYTES.require(pools, lit(POOL_BYTES))
    curve = _pool_adjacent_violators(pools.toArrow())
    boundaries = curve["distance"].to_numpy()
    match_rates = np.divide(curve["matches"], curve["reviews"])

    @arrow_udf("double")
    def predict_proba(distances: pa.Array) -> pa.Array:
        return pa.array(
            match_rates[np.searchsorted(boundaries, distances, "right") - 1]
        )

    return observations.withColumn("match_probability", predict_proba("distance")).drop(
        "is_match"
    )


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Merge adjacent pools until the match rate strictly decreases with distance (PAVA).

    Points pooled within a distance range are also pooled in the global fit, so this can run per
    band first.
    """
    pools = []
    for pool in points.select(_POOL_SCHEMA.names).sort_by("distance").to_pylist():
        while pools and _match_rate(pools[-1]) <= _match_rate(pool):
            previous = pools.pop()
            pool = previous | {
                name: previous[name] + pool[name] for name in ("matches", "reviews")
            }
        pools.append(pool)
    return pa.Table.from_pylist(pools, _POOL_SCHEMA)


def _match_rate(pool: dict) -> float:
    return pool["matches"] / pool["reviews"]
