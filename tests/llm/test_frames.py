"""Tests for the shared DataFrame helpers under skew, where one key holds a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from samefolk.limits import BROADCAST_BYTES
from samefolk.llm.frames import (
    NARROW_ROW_BYTES,
    materialize_lookup_table,
    join_lookup,
    with_rank,
)
from tests.support import assert_same_rows, settings

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_uses_skew_join_for_null_hot_key(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, null, id) key", "uuid() load"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = join_lookup(df, col("key"), df.groupBy("key").count())
        assert sum(joined_df.toArrow()["count"].to_pylist()) == 20_000**2 + 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    for num_rows, should_broadcast in ((10, True), (11, False)):
        with settings(spark, {BROADCAST_BYTES.setting: 10 * NARROW_ROW_BYTES}):
            lookup_df = materialize_lookup_table(
                spark.range(num_rows).withColumn("value", lit(1))
            )
        joined_df = join_lookup(spark.range(99), col("id"), lookup_df)
        assert ("Broadcast" in get_physical_plan(joined_df)) == should_broadcast


def test_rank_across_partitions_matches_window_row_number(spark):
    df = spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 40), 7) key", "-id value"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        ranked_df = with_rank(df, "key", ["value"], "rank")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    assert_same_rows(ranked_df, df.withColumn("rank", row_number - 1))
