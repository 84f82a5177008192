"""Match accuracy metrics. ``records`` have a ground-truth ``label``, which is null if unknown."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from samefolk.functions.matrices import to_ticks
from samefolk.functions.text import normalize_or_null
from samefolk.matching.lookup import LOOKUP_NEIGHBOURS
from samefolk.matching.masters import MASTER_NEIGHBOURS, grade_columns
from samefolk.operators.neighbours import Scope, Search, find_close_pairs_in_tile
from samefolk.operators.skew import skew_join
from samefolk.operators.sweeps import tiles_among
from samefolk.operators.tiles import Tile
from samefolk.sources.scratch import spill

SWEEP_STEPS = 10
STEPS_PER_UNIT = 20
BLOCKING_KEYS = ("alias", "email", "region", "city")


def evaluate_by_platform_pair(records: DataFrame) -> DataFrame:
    """Compute top-1 cross-platform match accuracy of labelled records per platform pair."""
    labelled = records.dropna(subset=["label"])
    search = Search(
        scope=Scope.OTHER_PLATFORMS, keep=["platform", "label"], fetch=["label"]
    )
    label_platforms = labelled.groupBy("label").agg(
        collect_set("platform").alias("present_on")
    )
    return (
        skew_join(search.run(labelled, records), label_platforms, ["label"])
        .groupBy(col("platform").alias("query_platform"), "match_platform")
        .agg(
            count("*").alias("n_queries"),
            count_if(expr("array_contains(present_on, match_platform)")).alias(
                "n_findable"
            ),
            count_if(expr("match_label = label")).alias("n_correct"),
            count_if(expr("match_label IS NULL")).alias("n_unlabelled"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_findable"))
    )


def evaluate_by_tier(records: DataFrame) -> DataFrame:
    """Count, per confidence tier, labelled records with a best match that has a different label."""
    search = Search(scope=Scope.EACH_PLATFORM, keep=["label"], fetch=["label"])
    return (
        search.run(records.dropna(subset=["label"]), records)
        .groupBy("record_id")
        .agg(*grade_columns(), bool_or(expr("match_label != label")).alias("mixed"))
        .groupBy("confidence_score")
        .agg(count("*").alias("n_masters"), count_if("mixed").alias("n_mixed"))
        .withColumn("pure_share", expr("1 - n_mixed / n_masters"))
    )


def sweep_thresholds(records: DataFrame, steps: int = SWEEP_STEPS) -> DataFrame:
    """Compute pairwise precision and recall at distance thresholds in steps of 0.05.

    Tiles emit only pair counts, not the pairs themselves.
    """
    step_ticks = to_ticks(1 / STEPS_PER_UNIT)

    def count_pairs(tile: Tile) -> Iterator[dict]:
        labels = tile.left.table["label"].unique()
        left_codes, right_codes = (
            pc.index_in(side.table["label"], labels).fill_null(-1).to_numpy()
            for side in (tile.left, tile.right)
        )
        n_linked, n_correct = np.zeros((2, steps), np.int64)
        for i, j, ticks in find_close_pairs_in_tile(tile, steps / STEPS_PER_UNIT):
            n_linked += np.bincount(ticks // step_ticks, minlength=steps)
            n_correct += np.bincount(
                ticks[left_codes[i] == right_codes[j]] // step_ticks, minlength=steps
            )
        yield {
            "step": range(1, steps + 1),
            "linked": n_linked.cumsum(),
            "same": n_correct.cumsum(),
        }

    labelled = records.select("record_id", "embedding", "label").dropna(
        subset=["label"]
    )
    n_true = (
        labelled.groupBy("label")
        .count()
        .agg(_sum_or_zero(_pair_count("count")))
        .scalar()
    )
    zero_counts = records.sparkSession.range(1, steps + 1, 1, 1).selectExpr(
        "int(id)", "0", "0"
    )
    return (
        tiles_among(labelled)
        .map(count_pairs, "step int, linked bigint, same bigint")
        .union(zero_counts)
        .groupBy("step", (col("step") / STEPS_PER_UNIT).alias("threshold"))
        .agg(F.sum("linked").alias("n_linked"), F.sum("same").alias("n_true_linked"))
        .withColumn("n_true", n_true)
        .withColumn("pair_precision", try_divide("n_true_linked", "n_linked"))
        .withColumn("pair_recall", try_divide("n_true_linked", "n_true"))
    )


def compute_recall_at_k(records: DataFrame) -> DataFrame:
    """Compute recall@5 and recall@50 of the same person's other records, per platform."""
    # Materialise the input: the search scans each side several times and would rerun its joins.
    base = spill(records.select("record_id", "platform", "label", "embedding"))
    relevant_counts = (
        base.groupBy("label").agg((count("*") - 1).alias("mates")).filter("mates > 0")
    )
    search = Search(
        k=LOOKUP_NEIGHBOURS, keep=["platform", "label", "mates"], fetch=["label"]
    )
    is_relevant = expr("match_label = label AND match_id != record_id")
    hit_counts = (
        search.run(spill(skew_join(base, relevant_counts, ["label"], "inner")), base)
        .filter(is_relevant | (col("rank") == 1))
        .groupBy("record_id", "platform", "label", "mates")
        .agg(
            count_if(is_relevant & (col("rank") <= MASTER_NEIGHBOURS)).alias("near"),
            count_if(is_relevant).alias("found"),
        )
    )
    return hit_counts.groupBy("platform").agg(
        count("*").alias("n_queries"),
        avg(expr("near / mates")).alias(f"recall_at_{MASTER_NEIGHBOURS}"),
        avg(expr("found / mates")).alias(f"recall_at_{LOOKUP_NEIGHBOURS}"),
        count_if(col("found") == 0).alias("n_lost"),
    )


def compute_bcubed_scores(members: DataFrame) -> DataFrame:
    """Return one row with the B-cubed precision and recall of ``person_id`` against ``label``."""
    contingency = members.dropna(subset=["label"]).groupBy("person_id", "label").count()
    is_person = col("person_id").isNotNull()
    group_stats = contingency.groupingSets(
        [["person_id"], ["label"]], "person_id", "label"
    ).agg(
        F.sum("count").alias("size"),
        expr("sum(pow(count, 2)) / sum(count)").alias("score"),
        (count("*") > 1).alias("divided"),
    )
    n_labelled = _sum_or_zero(when(is_person, col("size")))
    return group_stats.agg(
        n_labelled.alias("n_labelled"),
        try_divide(F.sum(when(is_person, col("score"))), n_labelled).alias(
            "mean_precision"
        ),
        try_divide(F.sum(when(~is_person, col("score"))), n_labelled).alias(
            "mean_recall"
        ),
        count_if(is_person & col("divided")).alias("n_mixed_persons"),
        count_if(~is_person & col("divided")).alias("n_split_labels"),
    )


def evaluate_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Count the cross-platform candidate pairs and true pairs retained by each blocking key.

    Pairs are never materialised: a block's count is its total pairs minus its same-platform pairs.
    """
    deduped = profiles.distinct()
    normalized = deduped.withColumns(
        {name: normalize_or_null(name) for name in BLOCKING_KEYS}
    )
    unpivoted = normalized.unpivot(
        ["platform", "original_figure"], list(BLOCKING_KEYS), "attribute", "key"
    )
    unpivoted = unpivoted.dropna(subset=["key"])
    is_labelled = col("original_figure").isNotNull()
    blocks = _count_cross_platform_pairs(unpivoted, "attribute", "key")
    true_counts = _count_cross_platform_pairs(
        unpivoted.filter(is_labelled), "attribute", "key", "original_figure"
    )
    true_total = _count_cross_platform_pairs(
        deduped.filter(is_labelled), "original_figure"
    ).agg(F.sum("pairs"))
    attributes = profiles.sparkSession.range(1).select(
        explode(lit(list(BLOCKING_KEYS)))
    )
    return (
        blocks.select("attribute", "size", "pairs")
        .unionByName(
            true_counts.selectExpr("attribute", "pairs AS kept"),
            allowMissingColumns=True,
        )
        .unionByName(attributes.toDF("attribute"), allowMissingColumns=True)
        .groupBy("attribute")
        .agg(
            count("size").alias("n_blocks"),
            coalesce(F.max("size"), lit(0)).alias("largest_block"),
            _sum_or_zero(col("pairs")).alias("n_pairs"),
            _sum_or_zero(col("kept")).alias("n_true_pairs"),
        )
        .withColumn("completeness", try_divide("n_true_pairs", true_total.scalar()))
    )


def _count_cross_platform_pairs(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys, "platform")
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("size"), F.sum(_pair_count("count")).alias("within"))
        .withColumn("pairs", _pair_count("size") - col("within"))
    )


def _pair_count(count_column: str) -> Column:
    return expr(f"{count_column} * ({count_column} - 1) div 2")


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
