"""Pairwise distance distributions over all records, as a baseline for match distances."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from samefolk.functions.matrices import TICKS_PER_UNIT, pairwise_distance_ticks
from samefolk.operators.scoring import iter_pairwise_ticks
from samefolk.operators.sweeps import tiles_among
from samefolk.operators.tiles import Tile, Tiling
from samefolk.sources.scratch import spill

BUCKETS_PER_UNIT = 20
PERCENTS = (1, 5, 25, 50, 95)
# At this sample size, a rank error of 0.5% corresponds to five standard errors.
SAMPLE_PAIRS = 250_000
MIN_BLOCK_ROWS = 512
# Approximate cap on the number of evenly spaced quantiles emitted per block.
BLOCK_QUANTILES = 4_000


def compute_distance_histogram(records: DataFrame) -> DataFrame:
    """Return exact counts of ordered pairs per platform pair and 0.05-wide distance ``bucket``."""
    n_buckets = 2 * BUCKETS_PER_UNIT + 1

    def count_pairs(tile: Tile) -> Iterator[dict]:
        right_by_platform = tile.right.split("platform")
        for left_platform, left in tile.left.split("platform").items():
            for right_platform, right in right_by_platform.items():
                if tile.mirrored and left_platform > right_platform:
                    continue
                counts = np.zeros(n_buckets, np.int64)
                for ticks in iter_pairwise_ticks(left.unit, right.unit):
                    counts += np.bincount(
                        ticks // (TICKS_PER_UNIT // BUCKETS_PER_UNIT),
                        minlength=n_buckets,
                    )
                yield build_batch(left_platform, right_platform, counts)
                if not (tile.mirrored and left_platform == right_platform):
                    yield build_batch(right_platform, left_platform, counts)

    def build_batch(query: str, base: str, counts: np.ndarray) -> dict:
        key_columns = {
            "query_platform": [query] * n_buckets,
            "base_platform": [base] * n_buckets,
        }
        return key_columns | {"bucket": range(n_buckets), "n_pairs": counts}

    return (
        tiles_among(records.select("record_id", "platform", "embedding"))
        .map(
            count_pairs,
            "query_platform string, base_platform string, bucket int, n_pairs bigint",
        )
        .filter("n_pairs > 0")
        .groupBy("query_platform", "base_platform", "bucket")
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def estimate_distance_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate distance percentiles for each platform pair from a sample of record pairs.

    Both platforms are hash-partitioned into the same number of blocks, and only pairs within a
    block are scored. Each pair is sampled with equal probability, independently of any other pair,
    and the cost is linear in the input size. Small platforms use one block and get exact results.
    """
    pair_schema = "platform_a string, platform_b string, n_pairs bigint"
    platform = explode(array("platform_a", "platform_b"))
    sampling_plans = spill(
        _build_sampling_plans(records).withColumn("platform", platform)
    )

    def sample_distances(tile: Tile) -> Iterator[dict]:
        plan = tile.left.table.slice(0, 1).to_pylist()[0]
        for side_a, side_b in tile.both_ways():
            left = side_a.unit[side_a.values("platform") == plan["platform_a"]]
            right = side_b.unit[side_b.values("platform") == plan["platform_b"]]
            ticks = np.sort(pairwise_distance_ticks(left, right), axis=None)
            sampled = ticks[plan["offset"] :: plan["stride"]] / TICKS_PER_UNIT
            key_columns = ("platform_a", "platform_b", "n_pairs")
            yield {name: [plan[name]] for name in key_columns} | {
                "distances": [sampled]
            }

    row_hash = xxhash64("platform_a", "platform_b", "record_id")
    block = struct(
        "platform_a", "platform_b", pmod(row_hash, col("blocks")).alias("number")
    )
    blocked_records = (
        records.select("record_id", "platform", "embedding")
        .join(sampling_plans, "platform")
        .withColumns(
            {"block": block, "offset": pmod(xxhash64(row_hash), col("stride"))}
        )
    )
    # Striding bounds the number of distances collected per platform pair, regardless of input size.
    sorted_distances = sort_array(flatten(collect_list("distances"))).alias("kept")
    return (
        Tiling.among_in_blocks(blocked_records, "block")
        .map(sample_distances, f"{pair_schema}, distances array<double>")
        .filter(size("distances") > 0)
        .groupBy("platform_a", "platform_b", "n_pairs")
        .agg(sorted_distances)
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn(
            "distance", expr("element_at(kept, int(ceil(size(kept) * percent / 100)))")
        )
        .select("platform_a", "platform_b", "percent", "n_pairs", "distance")
    )


def _build_sampling_plans(records: DataFrame) -> DataFrame:
    """Compute the block count and sampling stride for each platform pair."""
    sizes = (
        records.groupBy("platform")
        .count()
        .agg(collect_list(struct("*")).alias("sizes"))
    )
    pairs = sizes.withColumn("a", explode("sizes")).withColumn("b", explode("sizes"))
    n_blocks = f"least(n_pairs DIV {SAMPLE_PAIRS}, greatest(a.count, b.count) DIV {MIN_BLOCK_ROWS})"
    sample_size = f"least({SAMPLE_PAIRS}, blocks * {BLOCK_QUANTILES})"
    return pairs.filter("a.platform < b.platform").selectExpr(
        "a.platform AS platform_a",
        "b.platform AS platform_b",
        "a.count * b.count AS n_pairs",
        f"greatest(1, {n_blocks}) AS blocks",
        f"greatest(1, n_pairs DIV blocks DIV {sample_size}) AS stride",
    )
