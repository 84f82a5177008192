"""Detect echoes: the same text posted on two platforms within 30 minutes.

Time is split into 30-minute buckets (``slot``), so a posting can only match in the same or an
adjacent bucket. Postings with the same account, text and bucket form a *burst*. Echoes are counted
by merging the timestamps of two bursts, without materializing pairs of postings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from samefolk.functions.identity import digest
from samefolk.functions.times import from_microseconds, to_microseconds
from samefolk.limits import TASK_ROWS
from samefolk.matching.signals import ACCOUNT_PAIR
from samefolk.model import ACCOUNT_KEY
from samefolk.operators.skew import skew_join, broadcast_if_few, find_hot_groups
from samefolk.sources.scratch import checkpoint

WINDOW_MICROSECONDS = 30 * 60 * 1_000_000


def to_time_bucketed_postings(posts: DataFrame) -> DataFrame:
    """Convert posts to postings: account key, ``text`` digest, ``time`` and time bucket ``slot``."""
    postings = posts.select(
        *ACCOUNT_KEY,
        digest("post").alias("text"),
        to_microseconds("date").alias("time"),
    )
    bucket_expr = (
        f"(time - pmod(time, {WINDOW_MICROSECONDS})) div {WINDOW_MICROSECONDS}"
    )
    return postings.withColumn("slot", expr(bucket_expr))


def filter_candidate_postings(
    existing_postings: DataFrame, new_postings: DataFrame
) -> DataFrame:
    """Return existing postings whose text matches a new posting in the same or an adjacent bucket."""
    min_bucket, max_bucket = new_postings.agg(
        F.min("slot") - 1, F.max("slot") + 1
    ).first()
    candidate_keys = new_postings.select(
        "text", explode(sequence(col("slot") - 1, col("slot") + 1))
    )
    # The range filter uses Parquet statistics to skip batches from other time periods.
    postings_in_range = existing_postings.filter(
        col("slot").between(min_bucket, max_bucket)
    )
    distinct_keys = broadcast_if_few(candidate_keys.toDF("text", "slot").distinct())
    return postings_in_range.join(distinct_keys, ["text", "slot"], "semi")


def count_echoes(new_postings: DataFrame, existing_postings: DataFrame) -> DataFrame:
    """Return ``n_echoes`` and ``first_date`` per account pair for echoes involving a new posting."""
    postings = new_postings.withColumn("is_new", lit(True)).unionByName(
        existing_postings.withColumn("is_new", lit(False))
    )
    postings = _split_large_bursts(postings)
    # Replicate each posting into the next bucket to find matches across bucket boundaries.
    replicated_postings = postings.withColumn(
        "away", explode(lit([False, True]))
    ).withColumn("slot", col("slot") + col("away").cast("int"))
    join_keys = ["text", "slot"]
    candidate_buckets = (
        replicated_postings.groupBy(*join_keys)
        .agg(
            collect_set("platform").alias("platforms"),
            bool_or("is_new").alias("changed"),
        )
        .filter("changed AND size(platforms) > 1")
    )
    bursts = checkpoint(
        skew_join(
            replicated_postings, candidate_buckets.drop("changed"), join_keys, "inner"
        )
        .withColumn("partner", explode(array_remove("platforms", col("platform"))))
        .groupBy(*join_keys, *ACCOUNT_KEY, "partner", "is_new", "away", "piece")
        .agg(collect_list("time").alias("times"))
        .drop("piece")
    )
    bursts_a = bursts.toDF(
        *join_keys, "platform_a", "alias_a", "platform_b", "new_a", "away_a", "times_a"
    )
    bursts_b = bursts.toDF(
        *join_keys, "platform_b", "alias_b", "platform_a", "new_b", "away_b", "times_b"
    )
    burst_pairs = (
        bursts_a.filter("platform_a < platform_b")
        .join(bursts_b, [*join_keys, "platform_a", "platform_b"])
        .filter("(new_a OR new_b) AND NOT (away_a AND away_b)")
        .withColumn("of_a", _count_pairs_in_window("times_a", "times_b"))
        .withColumn("of_b", _count_pairs_in_window("times_b", "times_a"))
    )
    first_date = from_microseconds(least("of_a.first", "of_b.first")).alias(
        "first_date"
    )
    echo_counts = burst_pairs.select(
        *ACCOUNT_PAIR, col("of_a.pairs").alias("n_echoes"), first_date
    )
    return sum_echo_counts(echo_counts).filter("n_echoes > 0")


def sum_echo_counts(counts: DataFrame) -> DataFrame:
    """Sum echo counts per account pair, keeping the earliest ``first_date``."""
    return counts.groupBy(*ACCOUNT_PAIR).agg(
        F.sum("n_echoes").alias("n_echoes"), F.min("first_date").alias("first_date")
    )


def _split_large_bursts(postings: DataFrame) -> DataFrame:
    """Add a ``piece`` salt to split bursts too large for one row; echo counts sum across pieces."""
    burst_keys = ["text", "slot", *ACCOUNT_KEY]
    limit = TASK_ROWS.of(postings)
    large_bursts = find_hot_groups(postings, burst_keys, limit)
    if large_bursts is None:
        return postings.withColumn("piece", lit(0))
    num_salts = coalesce(ceil(col("size") / limit), lit(1))
    postings_with_size = postings.join(large_bursts, burst_keys, "left")
    return postings_with_size.withColumn(
        "piece", pmod(xxhash64("time"), num_salts)
    ).drop("size")


def _count_pairs_in_window(left_col: str, right_col: str) -> Column:
    """Count timestamp ``pairs`` within the window and find the ``first`` matching left timestamp.

    Runs a sweep line over the sorted events, tracking the open windows around right timestamps.
    """

    def build_events_sql(times_col: str, offset: int, kind: int) -> str:
        return (
            f"transform({times_col}, t -> struct(t + {offset} AS time, {kind} AS kind))"
        )

    window_starts = build_events_sql(right_col, -WINDOW_MICROSECONDS, -1)
    window_ends = build_events_sql(right_col, WINDOW_MICROSECONDS, 1)
    return expr(f"""
        aggregate(
            sort_array(concat({window_starts}, {build_events_sql(left_col, 0, 0)}, {window_ends})),
            struct(0L AS windows, 0L AS pairs, bigint(null) AS first),
            (seen, event) -> struct(
                seen.windows - event.kind AS windows,
                seen.pairs + if(event.kind = 0, seen.windows, 0) AS pairs,
                coalesce(seen.first, if(event.kind = 0 AND seen.windows > 0, event.time, null))
                    AS first))
    """)
