"""Build size-balanced shards using a fixed set of virtual slots and a slot-to-shard map.

A record's slot never changes. Rebalancing only updates the map, moving a few whole slots.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from samefolk.llm.frames import with_rank
from samefolk.sources.literals import literal_table
from samefolk.sources.versions import VersionedOutput

RECORD_OVERHEAD = 8
UNASSIGNED = -1

_SHARD_SORT_COLUMNS = ("virtual_slot", "doc_id", "text_hash")
_MAP_SCHEMA = (
    "virtual_slot int, shard int, bytes bigint, shards int, scattered array<bigint>"
)


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Add the columns used for sharding: ``size`` (text bytes plus 8) and ``text_hash``.

    Null text is treated as empty. Duplicate rows are each counted and go to the same shard. Texts
    are never split, so a very long one may make its shard the largest. Null ids are hashed like
    any other. Existing columns with these names are overwritten. An empty input produces a map of
    balanced, empty shards.
    """
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + RECORD_OVERHEAD
    return docs.withColumns({"size": size, "text_hash": xxhash64(text)})


@dataclass(frozen=True)
class ShardMap:
    """The shard that owns each virtual slot, and each slot's last measured size in bytes.

    Records are hashed into slots by text, so identical texts share a shard. The exception is hot
    keys, texts with so many duplicates that the shards cannot be balanced: ``scattered`` holds
    their hashes, and their records are hashed by ``doc_id`` instead.
    """

    shards: int
    owners: tuple[int, ...]
    weights: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls,
        records: DataFrame,
        num_shards: int,
        num_slots: int = 4_096,
        tolerance: float = 0.02,
    ) -> "ShardMap":
        """Build the initial map from the output of ``with_size_and_hash``.

        Choose ``num_slots`` well above any future ``num_shards``.

        Texts whose total bytes exceed the target shard size are treated as hot keys. If the largest
        shard still exceeds the target by more than ``tolerance``, all texts totalling more than
        that margin become hot keys too. The records are scanned up to four times, so materialize
        the required columns first for large inputs.
        """
        target_size = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
        text_sizes = records.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
        # Safe to collect: at most num_shards / tolerance texts can exceed this threshold.
        heavy_hitters = sorted(
            text_sizes.filter(col("bytes") > tolerance * target_size).collect()
        )
        oversized = tuple(
            text_hash for text_hash, size in heavy_hitters if size > target_size
        )
        plans = []
        for hot_keys in dict.fromkeys(
            [oversized, tuple(text_hash for text_hash, _ in heavy_hitters)]
        ):
            empty_map = cls(
                num_shards, (UNASSIGNED,) * num_slots, (0,) * num_slots, hot_keys
            )
            plans.append(empty_map.rebalanced(records, num_shards, tolerance))
            if max(plans[-1].loads()) <= (1 + tolerance) * target_size:
                break
        return min(plans, key=lambda shard_map: max(shard_map.loads()))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ShardMap":
        """Load a saved version of the map, defaulting to the latest."""
        rows = sorted(VersionedOutput(spark, folder).read(version).collect())
        _, owners, weights, shard_counts, hot_keys = zip(*rows)
        return cls(shard_counts[0], owners, weights, tuple(sorted(sum(hot_keys, []))))

    def save(self, spark: SparkSession, folder: str) -> int:
        """Save the map as the next version in ``folder`` and return the version number."""
        num_slots = len(self.owners)
        versions = VersionedOutput(spark, folder)
        rows = [
            (
                slot,
                owner,
                weight,
                self.shards,
                [key for key in self.scattered if key % num_slots == slot],
            )
            for slot, (owner, weight) in enumerate(zip(self.owners, self.weights))
        ]
        versions.write(literal_table(spark, rows, _MAP_SCHEMA).coalesce(1))
        return versions.numbers()[-1]

    def rebalanced(
        self, records: DataFrame, num_shards: int, tolerance: float = 0.02
    ) -> "ShardMap":
        """Return a copy of the map rebalanced for the given records and shard count.

        No slots move if all shards are within ``tolerance`` of the target size. Otherwise each
        shard's excess slots are reassigned, largest first, to the least-loaded shard.
        """
        if not 0 < num_shards <= len(self.owners):
            raise ValueError(
                f"{len(self.owners)} slots cannot make {num_shards} shards"
            )
        bytes_by_slot = dict(records.groupBy(self._slot()).agg(F.sum("size")).collect())
        weights = tuple(bytes_by_slot.get(slot, 0) for slot in range(len(self.owners)))
        owners = tuple(
            owner if owner < num_shards else UNASSIGNED for owner in self.owners
        )
        current = replace(self, shards=num_shards, owners=owners, weights=weights)
        target_size = sum(weights) / num_shards
        is_balanced = all(
            abs(load - target_size) <= tolerance * target_size
            for load in current.loads()
        )
        if is_balanced and UNASSIGNED not in owners:
            return current
        return replace(current, owners=_rebalance_slots(owners, weights, num_shards))

    def loads(self) -> list[int]:
        """Return the size of each shard in bytes."""
        loads = [0] * self.shards
        for owner, weight in zip(self.owners, self.weights):
            if owner != UNASSIGNED:
                loads[owner] += weight
        return loads

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to ``with_size_and_hash`` output without a shuffle."""
        owners = expr(f"array({', '.join(map(str, self.owners))})")
        with_slots = records.withColumn("virtual_slot", self._slot())
        return with_slots.withColumn("shard", owners[col("virtual_slot")])

    def _slot(self) -> Column:
        is_hot_key = col("text_hash").isin(list(self.scattered))
        key = when(is_hot_key, xxhash64("doc_id")).otherwise(col("text_hash"))
        return pmod(key, len(self.owners)).cast("int")


def with_shard_position(
    sharded_df: DataFrame, output_col: str = "position"
) -> DataFrame:
    """Add each record's zero-based position within its shard, in ``write_shards`` order."""
    return with_rank(sharded_df, "shard", _SHARD_SORT_COLUMNS, output_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write ``<folder>/shard=<n>`` partitions, sorted by slot so one slot can be read and moved."""
    sort_cols = ("shard", *_SHARD_SORT_COLUMNS)
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _rebalance_slots(
    owners: Sequence[int], weights: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    target_size = sum(weights) / num_shards
    new_owners = list(owners)
    loads, slots_to_move = [0] * num_shards, []
    for slot in sorted(range(len(owners)), key=lambda slot: -weights[slot]):
        owner = owners[slot]
        if owner != UNASSIGNED and (
            not loads[owner] or loads[owner] + weights[slot] <= target_size
        ):
            loads[owner] += weights[slot]
        elif weights[slot]:
            slots_to_move.append(slot)
        else:
            # Assign empty slots round-robin so future records don't all go to the smallest shard.
            new_owners[slot] = slot % num_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_move:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], new_owners[slot]))
    return tuple(new_owners)
