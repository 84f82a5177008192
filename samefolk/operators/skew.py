"""Join and broadcast helpers that are safe under data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from samefolk.limits import BROADCAST_BYTES, BROADCAST_ROWS, MAX_TASKS, TASK_BYTES
from samefolk.sources.scratch import checkpoint

HOT_LOOKUP_ROWS = 256
ROWS_PER_REPLICA = 16
# Per-field overhead in a row, in addition to the value's own bytes.
FIELD_BYTES = 16


def find_hot_keys(key_sizes: DataFrame, threshold: int) -> DataFrame | None:
    """Return the rows of a per-key summary whose ``size`` exceeds ``threshold``, or None if none do.

    The result gets a broadcast hint only if its measured row count is within the broadcast limit;
    otherwise it uses a shuffle join like any other table.
    """
    hot_keys = key_sizes.filter(col("size") > threshold)
    broadcast_limit = BROADCAST_ROWS.of(key_sizes)
    collected = hot_keys.limit(broadcast_limit + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows > broadcast_limit:
        return checkpoint(hot_keys)
    return broadcast(key_sizes.sparkSession.createDataFrame(collected, hot_keys.schema))


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys and ``size`` of groups with more than ``threshold`` rows, or None."""
    return find_hot_keys(df.groupBy(*keys).agg(count("*").alias("size")), threshold)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data Spark underestimates, like nested text or search results."""
    return df.hint("merge")


def group_for_collect(df: DataFrame, *keys: str, size: int = 0) -> GroupedData:
    """Group rows for collection into arrays, where partial aggregation cannot reduce the data.

    The raw rows are shuffled and sorted once, and a join on the same keys reuses both steps. If
    their ``size`` in bytes is given, enough partitions are used to sort without spilling.
    """
    num_tasks = min(size // TASK_BYTES.of(df), MAX_TASKS)
    exceeds_default = num_tasks > int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned = (
        df.repartition(num_tasks, *keys) if exceeds_default else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).groupBy(*keys)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left equi-join whose hot keys adaptive query execution (AQE) can split.

    Spark splits a skewed join only if both sides come straight from a shuffle. A side that was
    just aggregated by the same keys does not, and would pin each hot key to one task. Packing the
    join keys into a struct forces a new shuffle on both sides.
    """
    value_columns = [column for column in lookup.columns if column not in keys]
    keyed_lookup = lookup.dropna(subset=list(keys)).select(
        struct(*keys).alias("_key"), *value_columns
    )
    return df.join(keyed_lookup, struct(*keys) == col("_key"), how).drop("_key")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *salt_columns: str
) -> DataFrame:
    """Left join to a lookup table with large rows, salting the keys that are hot in ``df``.

    AQE detects skew from a join's input size, so it misses that one input row here can produce
    gigabytes of output. Lookup rows for hot keys are therefore replicated across several salt
    values, and the matching rows of ``df`` are salted by a hash of ``salt_columns``.
    """
    hot_keys = find_hot_groups(df, keys, HOT_LOOKUP_ROWS)
    if hot_keys is None:
        return skew_join(df, never_broadcast(lookup), keys)
    num_salts = coalesce(ceil(sqrt(col("size") / ROWS_PER_REPLICA)), lit(1))
    left, right = (side.join(hot_keys, list(keys), "left") for side in (df, lookup))
    return skew_join(
        left.select(
            *df.columns, pmod(xxhash64(*salt_columns), num_salts).alias("_way")
        ),
        never_broadcast(
            right.select(
                *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_way")
            )
        ),
        [*keys, "_way"],
    ).drop("_way")


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if it is within the row limit."""
    checkpointed = checkpoint(df)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= BROADCAST_ROWS.of(df)
        else checkpointed
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table of strings and numbers measures within the broadcast byte limit."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    size_bytes = df.agg(
        F.sum(octet_length(row_text) + FIELD_BYTES * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES.of(df)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Checkpoint keys and hint a broadcast if they fit, to filter wide rows without a shuffle."""
    checkpointed = checkpoint(keys)
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed
