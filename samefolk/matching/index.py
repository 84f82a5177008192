"""Approximate nearest-neighbour index for tables too large for exact search."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from samefolk.functions.identity import master_id
from samefolk.functions.vectors import cosine_distance
from samefolk.limits import VECTOR_COPIES
from samefolk.matching.masters import grade_columns
from samefolk.model import MATCH_DISTANCE, SERVICE_DIMENSIONS
from samefolk.operators.components import build_spanning_forests
from samefolk.operators.copies import limit_duplicates, build_duplicate_links
from samefolk.operators.hashing import DirectionHash
from samefolk.operators.neighbours import Scope, Search, keep_nearest
from samefolk.operators.skew import (
    skew_join,
    broadcast_if_small,
    find_hot_groups,
    never_broadcast,
)
from samefolk.operators.tiles import Tiling
from samefolk.sources.scratch import checkpoint, spill
from samefolk.sources.warehouse import Warehouse

TARGET_RECALL = 0.97
INDEX_TABLE = "vector_index"


@dataclass(frozen=True)
class VectorIndex:
    """Locality-sensitive hashing index that compares only records with overlapping ``buckets``.

    Reported distances are exact; the index can miss a pair but returns no false positives.
    Duplicate vectors are searched once, and skewed buckets are split and searched in full.
    """

    hashing: DirectionHash
    entries: DataFrame

    @classmethod
    def build(
        cls,
        records: DataFrame,
        warehouse: Warehouse | None = None,
        distance: float = MATCH_DISTANCE,
        recall: float = TARGET_RECALL,
        dimensions: int = SERVICE_DIMENSIONS,
    ) -> "VectorIndex":
        """Index records so that a pair at ``distance`` is found with probability ``recall``.

        If a warehouse is given, the index is persisted there and can be read with ``load``.
        """
        hashing = DirectionHash.sized_for(records.count(), dimensions, distance, recall)
        entries = records.withColumn("buckets", hashing.buckets("embedding"))
        if warehouse is None:
            return cls(hashing, checkpoint(entries))
        # Store the hash parameters as column metadata so they commit atomically with the entries.
        entries_with_metadata = entries.withMetadata("buckets", asdict(hashing))
        return cls(hashing, warehouse.replace(INDEX_TABLE, entries_with_metadata))

    @classmethod
    def load(cls, warehouse: Warehouse) -> "VectorIndex":
        """Load the latest index from the warehouse."""
        entries = warehouse.read(INDEX_TABLE)
        return cls(DirectionHash(**entries.schema["buckets"].metadata), entries)

    @classmethod
    def stored_for(cls, records: DataFrame, warehouse: Warehouse) -> "VectorIndex":
        """Load the stored index if its checksum matches ``records``; otherwise build a new one."""
        checksum = F.sum(xxhash64(*records.columns).cast("decimal(38)")).cast("string")
        metadata = {"checksum": records.agg(checksum).first()[0] or ""}
        if warehouse.versions(INDEX_TABLE).numbers():
            stored = cls.load(warehouse)
            if stored.entries.schema["record_id"].metadata == metadata:
                return stored
        return cls.build(records.withMetadata("record_id", metadata), warehouse)

    def search(self, queries: DataFrame, search: Search) -> DataFrame:
        """Find neighbours in the index for external query records."""
        hashed = limit_duplicates(queries, search.per).withColumn(
            "buckets", self.hashing.buckets("embedding")
        )
        query_entries = _explode_buckets(checkpoint(hashed))
        index_entries = (
            search.contenders(self.entries) if self._has_crowds() else self.entries
        )
        query_buckets = broadcast_if_small(query_entries.select("bucket").distinct())
        candidates = _explode_buckets(index_entries).join(
            query_buckets, "bucket", "semi"
        )
        return search.extend_to_copies(
            search.run_in_blocks(query_entries, candidates, "bucket"), queries
        )

    def neighbours(self, search: Search) -> DataFrame:
        """Find the neighbours of each indexed record, including self-matches."""
        if not self._has_crowds():
            return search.among_in_blocks(_explode_buckets(self.entries), "bucket")
        matches = search.among_in_blocks(
            _explode_buckets(search.contenders(self.entries)), "bucket"
        )
        return search.extend_to_copies(matches, self.entries)

    def nearest_others(self, k: int) -> DataFrame:
        """Return up to ``k`` neighbours of each indexed record, excluding self-matches."""
        matches = self.neighbours(Search(k=k + 1)).filter("match_id != record_id")
        return keep_nearest(matches, ["record_id"], k)

    def links(self, threshold: float) -> DataFrame:
        """Return the equivalent of ``spanning_links`` for the pairs found by the index."""

        def build_links(entries: DataFrame) -> DataFrame:
            bucketed = _explode_buckets(entries).select(
                "record_id", "embedding", "bucket"
            )
            return build_spanning_forests(
                Tiling.among_in_blocks(bucketed, "bucket"), threshold
            ).distinct()

        if not self._has_crowds():
            return build_links(self.entries)
        return build_links(limit_duplicates(self.entries)).union(
            build_duplicate_links(self.entries)
        )

    def _has_crowds(self) -> bool:
        """Check whether any vector has enough duplicates to skew a bucket in every hash table."""
        vectors = self.entries.select(xxhash64("embedding").alias("vector"))
        return (
            find_hot_groups(vectors, ["vector"], VECTOR_COPIES.of(vectors)) is not None
        )


def build_approximate_masters(
    records: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Build graded master records from approximate best matches."""
    return (
        find_approximate_best_matches(records, dimensions)
        .groupBy("master_id")
        .agg(*grade_columns())
    )


def find_approximate_best_matches(
    records: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Return the nearest record found by the index for each ``master_id`` and platform.

    If the index has no candidate on a platform, fall back to that platform's smallest record id.
    This mirrors exact search, which returns a match however distant it is.
    """
    probes = records.select(
        "record_id", "platform", "embedding", master_id().alias("master_id")
    )
    probes = _with_numeric_ids(probes)
    index = VectorIndex.build(probes, dimensions=dimensions)
    nearest = index.neighbours(Search(scope=Scope.EACH_PLATFORM))
    matches = never_broadcast(nearest).join(
        probes.select("record_id", "master_id"), "record_id"
    )
    min_ids = (
        probes.groupBy("platform")
        .agg(F.min("record_id"))
        .toDF("match_platform", "match_id")
    )
    fallbacks = index.entries.withColumn(
        "firsts", min_ids.agg(collect_list(struct("*"))).scalar()
    ).select("master_id", inline("firsts"), lit(float("inf")).alias("distance"))
    candidates = matches.select(*fallbacks.columns).union(fallbacks)
    best_matches = keep_nearest(candidates, ["master_id", "match_platform"])
    # Recompute distances: a best match may be closer to another record with the same master_id.
    vectors = probes.selectExpr(
        "record_id AS match_id", "own_id", "embedding AS match_embedding"
    )
    members = index.entries.select("master_id", "embedding")
    pairs = skew_join(
        members,
        skew_join(best_matches, vectors, ["match_id"], "inner"),
        ["master_id"],
        "inner",
    )
    return (
        pairs.withColumn("distance", cosine_distance("embedding", "match_embedding"))
        .groupBy("master_id", "match_platform", col("own_id").alias("match_id"))
        .agg(F.min("distance").alias("distance"))
        .withColumn("rank", lit(1).cast("bigint"))
    )


def _with_numeric_ids(records: DataFrame) -> DataFrame:
    """Assign order-preserving numeric surrogate keys, keeping the original ids in ``own_id``.

    Each candidate pair in each hash table holds two ids, and a number is far smaller than a digest.
    """
    sorted_records = records.repartitionByRange("record_id").sortWithinPartitions(
        "record_id"
    )
    renamed = sorted_records.withColumnRenamed("record_id", "own_id")
    return spill(renamed.withColumn("record_id", monotonically_increasing_id()))


def _explode_buckets(entries: DataFrame) -> DataFrame:
    return entries.withColumn("bucket", explode("buckets")).drop("buckets")
