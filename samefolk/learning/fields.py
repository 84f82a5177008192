"""Predict a profile's field of expertise from its embedding with linear discriminant analysis.

The model has a closed-form solution from the class means and a shared covariance, so training takes
two aggregations rather than one pass over the data per optimiser iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, octet_length

from samefolk.functions.matrices import to_matrix, to_unit_matrix, to_vectors
from samefolk.functions.vectors import unit_vector, vector_sum
from samefolk.limits import MODEL_BYTES
from samefolk.model import SERVICE_DIMENSIONS
from samefolk.operators.moments import compute_moments, shrink_covariance
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

MODEL_TABLE = "field_classifier"
SHRINKAGE = 0.2


def train(
    warehouse: Warehouse, examples: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> None:
    """Train on ``embedding`` and a non-null ``field`` label, and overwrite the saved model."""
    normalized = checkpoint(
        examples.select("field", unit_vector("embedding").alias("unit"))
    )
    agg_exprs = count("*").alias("n"), vector_sum("unit", dimensions).alias("total")
    per_field = checkpoint(normalized.groupBy("field").agg(*agg_exprs))
    MODEL_BYTES.require(per_field, octet_length("field") + 8 * dimensions)
    class_stats = per_field.toArrow().sort_by("field")
    counts = class_stats["n"].to_numpy()
    means = to_matrix(class_stats["total"]).reshape(-1, dimensions) / counts[:, None]
    moments = compute_moments(normalized, "unit", dimensions)
    within_class_cov = moments.scatter - (means.T * counts) @ means / max(
        moments.count, 1
    )
    weights = np.linalg.solve(shrink_covariance(within_class_cov, SHRINKAGE), means.T).T
    bias = np.log(counts) - (weights * means).sum(axis=1) / 2
    warehouse.replace_model(
        MODEL_TABLE, field=class_stats["field"], weights=to_vectors(weights), bias=bias
    )


def predict(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Add ``predicted_field`` and ``probability``, both null if the saved model has no classes."""
    model = warehouse.read(MODEL_TABLE).toArrow().sort_by("field")
    if model.num_rows == 0:
        return records.selectExpr(
            "*", "string(null) predicted_field", "double(null) probability"
        )
    classes = model["field"].combine_chunks()
    weights = to_matrix(model["weights"])
    bias = model["bias"].to_numpy()

    @arrow_udf("predicted_field string, probability double")
    def classify(vectors: pa.Array) -> pa.Array:
        scores = to_unit_matrix(vectors) @ weights.T + bias
        max_probability = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        columns = [classes.take(scores.argmax(axis=1)), pa.array(max_probability)]
        return pa.StructArray.from_arrays(columns, ["predicted_field", "probability"])

    predictions = records.withColumn("guess", classify("embedding"))
    return predictions.select(*records.columns, "guess.*")
