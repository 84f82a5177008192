"""Join record attributes onto both sides of a record pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from samefolk.functions.vectors import is_valid_vector
from samefolk.model import SERVICE_DIMENSIONS


def join_pair_attributes(
    pairs: DataFrame, vectors: DataFrame, *attributes: Column | str
) -> DataFrame:
    """Add the attributes of ``record_a`` and ``record_b`` as structs ``a`` and ``b``.

    Pairs that reference a missing record are dropped. Attributes are computed once per record,
    not per pair.
    """
    attributes_df = vectors.select("record_id", struct(*attributes))
    pairs_with_a = pairs.join(attributes_df.toDF("record_a", "a"), "record_a")
    return pairs_with_a.join(attributes_df.toDF("record_b", "b"), "record_b")


def valid_embedding_or_null(dimensions: int = SERVICE_DIMENSIONS) -> Column:
    """Return ``embedding`` if it is a valid non-zero vector, otherwise null."""
    return when(is_valid_vector("embedding", dimensions), col("embedding")).alias(
        "embedding"
    )
