"""Constrained clustering in which a record has at most one match on each platform."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    collect_set,
    explode,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
)

from samefolk.model import MATCH_DISTANCE
from samefolk.operators.components import spanning_links, with_component
from samefolk.operators.greedy import merge_greedily
from samefolk.operators.skew import skew_join
from samefolk.sources.scratch import checkpoint


def group_one_per_platform(
    records: DataFrame, threshold: float = MATCH_DISTANCE
) -> DataFrame:
    """Assign ``group_id`` by greedily merging groups that share no platform, closest first."""
    candidates = _assign_components(records, threshold).withColumn(
        "arena", col("component").cast("string")
    )
    return (
        merge_greedily(candidates, threshold)
        .groupBy("group_id")
        .agg(collect_list(struct("record_id", "platform")).alias("members"))
        .selectExpr(
            "inline(members)", "group_id", "bigint(size(members)) AS platform_count"
        )
    )


def match_one_to_one(
    records: DataFrame, threshold: float = MATCH_DISTANCE
) -> DataFrame:
    """Greedily match records one-to-one for each pair of platforms, closest first.

    This applies the rule of ``group_one_per_platform`` to two platforms at a time.
    """
    members = _assign_components(records, threshold)
    component_platforms = members.groupBy("component").agg(
        collect_set("platform").alias("platforms")
    )
    blocking_key = to_json(struct("component", sort_array(array("platform", "other"))))
    candidates = (
        skew_join(members, component_platforms, ["component"])
        .withColumn("other", explode(array_remove("platforms", col("platform"))))
        .select(blocking_key.alias("arena"), "record_id", "platform", "embedding")
    )
    return (
        merge_greedily(checkpoint(candidates), threshold)
        .dropna(subset=["distance"])
        .groupBy("arena", "group_id")
        .agg(
            min_by("record_id", "platform").alias("record_a"),
            max_by("record_id", "platform").alias("record_b"),
            F.min("platform").alias("platform_a"),
            F.max("platform").alias("platform_b"),
            F.min("distance").alias("distance"),
        )
        .drop("arena", "group_id")
    )


def _assign_components(records: DataFrame, threshold: float) -> DataFrame:
    vectors = records.select("record_id", "platform", "embedding")
    return with_component(vectors, spanning_links(vectors, threshold))
