"""DataFrame transformations shared by several corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    xxhash64,
)

from samefolk.limits import BROADCAST_BYTES
from samefolk.sources.scratch import spill

NARROW_ROW_BYTES = 128


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if referenced repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible at scale."""
    return F.struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def hash_sampling_threshold(row_count: int, sample_size: int) -> int:
    """Return the 64-bit hash upper bound that selects about ``2 * sample_size`` of the rows."""
    return min(2**64 - 1, 2**65 * sample_size // max(row_count, 1)) - 2**63


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns with the same names."""
    struct_col = unique_column_name(df, "record")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, matching ``join_key`` to its first column and adding the others.

    ``lookup_df`` must have one row per key, with null treated as a regular key. A null-safe join
    gives each side its own shuffle, so adaptive query execution can split skewed keys in ``df``.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "found")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = df.join(packed_df, join_key.eqNullSafe(col(key_col)), "left")
    return with_struct_fields(joined_df, col(struct_col)).drop(key_col, struct_col)


def materialize_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table with a broadcast hint if it fits, or a sort-merge hint otherwise.

    Size is estimated from the row count, assuming only a few numeric values per row.
    """
    materialized_df = spill(lookup_df)
    can_broadcast = materialized_df.count() * NARROW_ROW_BYTES <= BROADCAST_BYTES.of(
        materialized_df
    )
    return (
        broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def with_rank(
    df: DataFrame, key_col: str, order_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a zero-based row number per key, ordered by ``order_cols`` and robust to key skew.

    Rows are range-partitioned, sorted and numbered within each partition. Offsets computed per
    key and partition then convert those numbers to per-key ranks. Ties are broken arbitrarily.
    """
    partition_col = unique_column_name(df, "task")
    offset_col = unique_column_name(df, "shift")
    sorted_df = df.repartitionByRange(key_col, *order_cols).sortWithinPartitions(
        key_col, *order_cols
    )
    # Materialize, because recomputation could sample different range partition boundaries.
    materialized_df = spill(
        sorted_df.withColumns(
            {
                rank_col: monotonically_increasing_id(),
                partition_col: spark_partition_id(),
            }
        )
    )
    group_key = F.struct(col(key_col).alias("key"), col(partition_col).alias("task"))
    stats_df = materialized_df.groupBy(group_key.alias("run")).agg(
        count("*").alias("n"), F.min(rank_col).alias("first")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("run.key").orderBy("run.task")
    ) - col("n")
    offsets_df = materialize_lookup_table(
        stats_df.select("run", (preceding_count - col("first")).alias(offset_col))
    )
    ranked_df = join_lookup(materialized_df, group_key, offsets_df).withColumn(
        rank_col, col(rank_col) + col(offset_col)
    )
    return ranked_df.drop(partition_col, offset_col)
