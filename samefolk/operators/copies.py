"""Deduplication of records with identical vectors, so a search processes each vector once.

Default profiles and bots can make a large fraction of all vectors identical. Searching only the
canonical record and propagating its result to the duplicates gives the same output without the
quadratic cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    row_number,
    xxhash64,
)

from samefolk.operators.skew import skew_join
from samefolk.sources.scratch import checkpoint

# Deduplication costs a shuffle, which pays off in a full search above this duplicate fraction.
MIN_DUPLICATE_FRACTION = 0.1


class Census(NamedTuple):
    """The row count, and whether there are enough duplicates to justify deduplication."""

    rows: int
    many_copies: bool

    @classmethod
    def of(cls, records: DataFrame) -> "Census":
        """Count in one pass. The approximate distinct count only picks between equivalent plans."""
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64("embedding")))
        row_count, distinct_count = records.agg(count("*"), approx_distinct).collect()[
            0
        ]
        return cls(
            row_count, row_count - distinct_count > MIN_DUPLICATE_FRACTION * row_count
        )


def limit_duplicates(
    records: DataFrame, keys: Sequence[str] = (), limit: int = 1
) -> DataFrame:
    """Keep the ``limit`` records with the smallest ids for each ``embedding`` and ``keys``."""
    window = Window.partitionBy(xxhash64("embedding"), "embedding", *keys).orderBy(
        "record_id"
    )
    numbered = records.withColumn("_copy", row_number().over(window))
    return checkpoint(numbered.filter(col("_copy") <= limit).drop("_copy"))


def with_canonical_id(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``original``: the smallest id among the records with equal ``embedding`` and ``keys``."""
    hashed = records.withColumn("_hash", xxhash64("embedding"))
    group_keys = ["_hash", "embedding", *keys]
    canonical_ids = hashed.groupBy(*group_keys).agg(
        F.min("record_id").alias("original"), count("*").alias("n")
    )
    joined = skew_join(hashed, canonical_ids.filter("n > 1").drop("n"), group_keys)
    return joined.withColumn("original", coalesce("original", "record_id")).drop(
        "_hash"
    )


def build_duplicate_links(records: DataFrame) -> DataFrame:
    """Return links (``record_a``, ``record_b``) from each canonical record to its duplicates."""
    duplicates = with_canonical_id(records.select("record_id", "embedding")).filter(
        "original != record_id"
    )
    return duplicates.selectExpr("original AS record_a", "record_id AS record_b")
