"""Exact nearest-neighbour and distance joins using cosine distance.

Inputs must have a unique ``record_id`` and a valid ``embedding``. Ties are broken by the smaller
``record_id``.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    first,
    row_number,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from samefolk.functions.matrices import TICKS_PER_UNIT, to_ticks
from samefolk.limits import BROADCAST_BYTES
from samefolk.operators.copies import Census, limit_duplicates, with_canonical_id
from samefolk.operators.scoring import (
    SENTINEL_TICKS,
    find_close_rows,
    find_nearest_rows,
    find_candidate_rows,
)
from samefolk.operators.skew import skew_join, never_broadcast
from samefolk.operators.sweeps import Sweep, fits_in_task, tiles_among, tiles_between
from samefolk.operators.tiles import Kernel, Part, Tile, Tiling, get_max_part_rows

# Even a tiny Arrow table takes kilobytes, so cap the number buffered per top-k accumulator.
MAX_PENDING_TABLES = 16


class Scope(Enum):
    """Which records are searched for a query's ``k`` neighbours."""

    OVERALL = "among all records together"
    EACH_PLATFORM = "on every platform separately"
    OTHER_PLATFORMS = "on every platform but its own"


@dataclass(frozen=True)
class Search:
    """A nearest-neighbour join.

    Results have ``record_id``, ``match_id``, ``distance`` and ``rank`` (1-based), the query's
    ``keep`` columns, and the neighbour's ``fetch`` columns as ``match_<name>``. A per-platform
    search also returns ``match_platform``. Passing narrow columns through this way saves a join.

    ``sieve`` is a predicate that marks the tile results the caller may need. The others may be
    dropped before the shuffle, in which case they are excluded from ranking. Likewise, neighbours
    beyond the ``within`` distance may be omitted.
    """

    k: int = 1
    scope: Scope = Scope.OVERALL
    keep: Sequence[str] = ()
    fetch: Sequence[str] = ()
    sieve: Callable[[pa.Table], np.ndarray] | None = None
    within: float = math.inf

    def run(self, queries: DataFrame, base: DataFrame) -> DataFrame:
        """Find each query's nearest neighbours in ``base``."""
        query_stats = Census.of(queries)
        base_stats = query_stats if base is queries else Census.of(base)
        if not (query_stats.many_copies or base_stats.many_copies):
            return self._in_tiles(queries, base, (query_stats.rows, base_stats.rows))
        unique_queries = limit_duplicates(self._narrow(queries, self.keep), self.per)
        candidates = self.contenders(self._narrow(base, self.fetch))
        matches = self._in_tiles(
            unique_queries, candidates, (unique_queries.count(), candidates.count())
        )
        return self.extend_to_copies(matches, queries)

    def among(self, records: DataFrame) -> DataFrame:
        """Find each record's nearest neighbours with a self-join, including self-matches."""
        return self.run(records, records)

    def across(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Find each record's nearest neighbours in the other DataFrame, in both directions."""
        side_stats = Census.of(left), Census.of(right)
        max_rows = max(stats.rows for stats in side_stats)
        is_small = fits_in_task(max_rows, get_max_part_rows(left, max_rows))
        if any(stats.many_copies for stats in side_stats) or not is_small:
            return self.run(left, right).unionByName(self.run(right, left))
        sides = [self._narrow(df, [*self.keep, *self.fetch]) for df in (left, right)]
        tiling = Tiling.between(*sides, tuple(stats.rows for stats in side_stats))
        return self._best_of(tiling, self._both_ways, self._schema(*sides))

    def run_few(self, queries: DataFrame, base: DataFrame) -> DataFrame:
        """Like ``run``, but broadcast the queries if they fit, so ``base`` is only scanned."""
        sides = self._narrow(queries, self.keep), self._narrow(base, self.fetch)
        num_elements = sides[0].agg(F.sum(size("embedding"))).first()[0]
        if not num_elements or 8 * num_elements > BROADCAST_BYTES.of(base):
            return self.run(queries, base)
        broadcast_queries = base.sparkSession.sparkContext.broadcast(sides[0].toArrow())
        schema = self._schema(*sides).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_part = Part(broadcast_queries.value)
            for batch in batches:
                base_part = Part(pa.Table.from_batches([batch]).sort_by("record_id"))
                yield from pa.table(
                    self._winners(query_part, base_part), schema=arrow_schema
                ).to_batches()

        return self._merge(sides[1].mapInArrow(scan_partition, schema), repeats=False)

    def run_in_blocks(
        self, queries: DataFrame, base: DataFrame, block_key: str
    ) -> DataFrame:
        """Like ``run``, within blocks. A row in several blocks is compared in each of them."""
        sides = self._narrow(queries, [block_key, *self.keep]), self._narrow(
            base, [block_key, *self.fetch]
        )
        tiling = Tiling.between_in_blocks(*sides, block_key)
        return self._best_of(tiling, self._one_way, self._schema(*sides), repeats=True)

    def among_in_blocks(self, records: DataFrame, block_key: str) -> DataFrame:
        """Like ``run_in_blocks`` as a self-join, but shuffling half as much data."""
        projected = self._narrow(records, [block_key, *self.keep, *self.fetch])
        tiling = Tiling.among_in_blocks(projected, block_key)
        return self._best_of(
            tiling, self._both_ways, self._schema(projected, projected), repeats=True
        )

    def contenders(self, base: DataFrame, *keys: str) -> DataFrame:
        """Drop duplicate base rows (same vector and ``keys``) that cannot rank in the top ``k``."""
        return limit_duplicates(base, [*self.per, *keys], self.k)

    def extend_to_copies(
        self, matches: DataFrame, queries: DataFrame, *keys: str
    ) -> DataFrame:
        """Propagate each canonical query's ``matches`` to all of its duplicates."""
        canonical_matches = never_broadcast(
            matches.drop(*self.keep).withColumnRenamed("record_id", "original")
        )
        labelled = with_canonical_id(queries, [*self.per, *keys])
        id_mapping = labelled.select("original", "record_id", *self.keep)
        return skew_join(id_mapping, canonical_matches, ["original"], "inner").drop(
            "original"
        )

    @property
    def per(self) -> list[str]:
        """The columns that partition the search; each value is searched separately."""
        return [] if self.scope is Scope.OVERALL else ["platform"]

    @property
    def _match_names(self) -> dict[str, str]:
        aliases = {name: f"match_{name}" for name in (*self.per, *self.fetch)}
        return {"record_id": "match_id"} | aliases

    def _narrow(self, df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        return df.select(
            *dict.fromkeys(["record_id", "embedding", *self.per, *extra_columns])
        )

    def _schema(self, queries: DataFrame, base: DataFrame) -> StructType:
        query_fields = [queries.schema[name] for name in ("record_id", *self.keep)]
        match_fields = [
            StructField(alias, base.schema[name].dataType)
            for name, alias in self._match_names.items()
        ]
        return (
            StructType(query_fields + match_fields)
            .add("distance", "double")
            .add("rank", "long")
        )

    def _in_tiles(
        self, queries: DataFrame, base: DataFrame, sizes: tuple[int, int]
    ) -> DataFrame:
        sides = self._narrow(queries, self.keep), self._narrow(base, self.fetch)
        if base is queries and not fits_in_task(
            sizes[0], get_max_part_rows(base, sizes[0])
        ):
            sides = (self._narrow(base, [*self.keep, *self.fetch]),) * 2
        tiling = tiles_between(*sides, sizes)
        if isinstance(tiling, Sweep):
            matches = tiling.visit(self._running_winners, self._schema(*sides))
            return (
                matches
                if tiling.one_task_per_query
                else self._merge(matches, repeats=False)
            )
        if tiling.one_tile_per_query:
            return tiling.map(self._one_way, self._schema(*sides))
        return self._best_of(tiling, self._one_way, self._schema(*sides))

    def _best_of(
        self, tiling: Tiling, kernel: Kernel, schema: StructType, repeats: bool = False
    ) -> DataFrame:
        merge = partial(self._merge, repeats=repeats)
        return merge(tiling.map(kernel, schema, thin=merge))

    def _one_way(self, tile: Tile) -> Iterator[dict]:
        yield self._winners(tile.left, tile.right)

    def _both_ways(self, tile: Tile) -> Iterator[dict]:
        for queries, base in tile.both_ways():
            yield self._winners(queries, base)

    def _winners(self, queries: Part, base: Part) -> dict:
        results = []
        for _, query_idx, base_idx in self._contests(queries, base):
            ticks, positions = find_nearest_rows(
                queries.unit[query_idx], base.unit[base_idx], self.k
            )
            row, rank = np.indices(ticks.shape)
            results.append(
                np.stack([query_idx[row], base_idx[positions], ticks, rank]).reshape(
                    4, -1
                )
            )
        query_rows, match_rows, ticks, rank = np.hstack(results)
        columns = (
            {
                name: queries.table[name].take(query_rows)
                for name in ("record_id", *self.keep)
            }
            | {
                alias: base.table[name].take(match_rows)
                for name, alias in self._match_names.items()
            }
            | {"distance": ticks / TICKS_PER_UNIT, "rank": rank + 1}
        )
        if self.sieve is None:
            return columns
        table = pa.table(columns)
        return dict(zip(columns, table.filter(self.sieve(table)).columns))

    def _running_winners(self, tiles: Iterator[Tile]) -> Iterator[dict]:
        """Accumulate the top ``k`` over tiles with the same queries, pruning by running bounds."""
        max_ticks = to_ticks(np.clip(self.within, 0, SENTINEL_TICKS / TICKS_PER_UNIT))
        accumulators = defaultdict(
            lambda: _TopKAccumulator(len(queries), self.k, max_ticks)
        )
        for tile in tiles:
            queries, base = tile.left, tile.right
            match_columns = base.table.select(list(self._match_names))
            for platform, query_idx, base_idx in self._contests(queries, base):
                acc = accumulators[platform]
                rows, positions, ticks = find_candidate_rows(
                    queries.unit[query_idx],
                    base.unit[base_idx],
                    self.k,
                    acc.bounds[query_idx],
                )
                acc.enter(
                    query_idx[rows], ticks, match_columns.take(base_idx[positions])
                )
        for acc in accumulators.values():
            top_k, rank = acc.leaders()
            query_rows = top_k["_asker"]
            yield (
                {
                    name: queries.table[name].take(query_rows)
                    for name in ("record_id", *self.keep)
                }
                | {alias: top_k[name] for name, alias in self._match_names.items()}
                | {
                    "distance": top_k["_ticks"].to_numpy() / TICKS_PER_UNIT,
                    "rank": rank + 1,
                }
            )

    def _contests(self, queries: Part, base: Part) -> Iterator[tuple]:
        """Yield (platform or None, query indices, base indices) for each separate search."""
        all_queries = np.arange(len(queries))
        if self.scope is Scope.OVERALL:
            yield None, all_queries, np.arange(len(base))
            return
        for platform in base.table["platform"].unique():
            cross_platform_queries = np.flatnonzero(
                pc.not_equal(queries.table["platform"], platform)
            )
            base_idx = np.flatnonzero(pc.equal(base.table["platform"], platform))
            query_idx = (
                cross_platform_queries
                if self.scope is Scope.OTHER_PLATFORMS
                else all_queries
            )
            yield platform.as_py(), query_idx, base_idx

    def _merge(self, candidates: DataFrame, repeats: bool) -> DataFrame:
        partition_keys = ["record_id", *(f"match_{name}" for name in self.per)]
        if repeats and self.k > 1:
            # Duplicate pairs share a dense rank, so one shuffle both ranks and deduplicates them.
            window = Window.partitionBy(*partition_keys).orderBy("distance", "match_id")
            ranked = candidates.withColumn("rank", dense_rank().over(window))
            nearest = ranked.filter(col("rank") <= self.k).distinct()
            return nearest.withColumn("rank", col("rank").cast("bigint"))
        return keep_nearest(candidates, partition_keys, self.k)


class _TopKAccumulator:
    """Tracks the ``k`` nearest base rows seen so far for each query in a task.

    ``bounds`` holds each query's distance in ticks beyond which a row cannot enter the top ``k``.
    """

    def __init__(self, num_queries: int, k: int, max_ticks: int):
        self.bounds = np.full(num_queries, max_ticks)
        self._k = k
        self._entries: list[pa.Table] = []
        self._unjudged = 0

    def enter(
        self, query_idx: np.ndarray, ticks: np.ndarray, candidates: pa.Table
    ) -> None:
        """Buffer ``find_candidate_rows`` results; prune once there are enough to justify a sort."""
        entries = candidates.append_column("_asker", pa.array(query_idx))
        self._entries.append(entries.append_column("_ticks", pa.array(ticks)))
        self._unjudged += len(entries)
        capacity = self._k * len(self.bounds)
        if 2 * self._unjudged > capacity or len(self._entries) > MAX_PENDING_TABLES:
            self._tighten()
            if len(self._entries[0]) > 2 * capacity:
                self._entries = [self.leaders()[0]]

    def _tighten(self) -> None:
        """Lower each bound to the ``k``-th nearest row and drop rows beyond it, keeping ties."""
        entries = pa.concat_tables(self._entries)
        query_idx = entries["_asker"].to_numpy()
        ticks = entries["_ticks"].to_numpy()
        counts = np.bincount(query_idx, minlength=len(self.bounds))
        is_full = counts >= self._k
        kth_idx = counts.cumsum() - counts + self._k - 1
        self.bounds[is_full] = (
            np.sort(query_idx * SENTINEL_TICKS + ticks)[kth_idx[is_full]]
            % SENTINEL_TICKS
        )
        self._entries = [
            entries.filter(ticks <= self.bounds[query_idx]).combine_chunks()
        ]
        self._unjudged = 0

    def leaders(self) -> tuple[pa.Table, np.ndarray]:
        """Return the top-k base rows with ``_asker`` and ``_ticks``, and their 0-based ranks."""
        self._tighten()
        (entries,) = self._entries
        sort_key = pc.add(
            pc.multiply(entries["_asker"], SENTINEL_TICKS), entries["_ticks"]
        )
        order = [("_place", "ascending"), ("record_id", "ascending")]
        ranked = (
            entries.append_column("_place", sort_key)
            .sort_by(order)
            .drop_columns("_place")
        )
        query_idx = ranked["_asker"].to_numpy()
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        return ranked.filter(rank < self._k), rank[rank < self._k]


def keep_nearest(candidates: DataFrame, keys: Sequence[str], k: int = 1) -> DataFrame:
    """Keep the top ``k`` candidates per group by ``distance`` and ``match_id``, adding ``rank``.

    Spark also applies a ``row_number`` limit before the shuffle, so a hot group stays small.
    """
    window = Window.partitionBy(*keys).orderBy("distance", "match_id")
    ranked = candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.withColumn("rank", col("rank").cast("bigint"))


def find_close_pairs_in_tile(
    tile: Tile, below: float, spanning: bool = False
) -> Iterator[tuple]:
    """Run ``find_close_rows`` on a tile, yielding batches of left and right indices and ticks."""
    right = None if tile.mirrored else tile.right.unit
    return find_close_rows(tile.left.unit, right, to_ticks(below), spanning)


def find_close_pairs(records: DataFrame, below: float) -> DataFrame:
    """Return each pair of distinct records closer than ``below`` exactly once.

    Columns: ``record_a`` (the smaller id), ``record_b``, ``distance`` and ``same_platform``.
    """

    def kernel(tile: Tile) -> Iterator[dict]:
        for left, right, ticks in find_close_pairs_in_tile(tile, below):
            left_ids = tile.left.values("record_id")[left]
            right_ids = tile.right.values("record_id")[right]
            same_platform = (
                tile.left.values("platform")[left]
                == tile.right.values("platform")[right]
            )
            yield {
                "record_a": np.minimum(left_ids, right_ids),
                "record_b": np.maximum(left_ids, right_ids),
                "distance": ticks / TICKS_PER_UNIT,
                "same_platform": same_platform,
            }

    projected = records.select("record_id", "platform", "embedding")
    key_type = id_type(records)
    schema = f"record_a {key_type}, record_b {key_type}, distance double, same_platform boolean"
    return tiles_among(projected).map(kernel, schema)


def overall_rank(matches: DataFrame, base: DataFrame) -> DataFrame:
    """Compute each match's rank among all base rows, ordered by distance to its query.

    ``matches`` has the query's ``record_id`` and ``embedding``, ``match_id`` and ``distance``.
    Counting the rows ranked ahead of a match shows whether it is in the top k for any k, without
    materialising k neighbours. Each query is scored once for all of its (few) matches.
    Columns: ``record_id``, ``match_id``, ``overall_rank``.
    """

    def kernel(tile: Tile) -> Iterator[dict]:
        queries = tile.left
        base_ids = tile.right.values("record_id")
        match_lists = queries.table["matches"].combine_chunks()
        distances, match_ids = (
            np.asarray(field) for field in match_lists.flatten().flatten()
        )
        bounds = to_ticks(distances)
        counts = pc.list_value_length(match_lists).to_numpy()
        last_idx = np.cumsum(counts) - 1
        num_ahead = np.zeros(len(match_ids), np.int64)
        for query_idx, base_idx, ticks in find_close_rows(
            queries.unit, tile.right.unit, bounds[last_idx] + 1
        ):
            # Visit each query's matches from farthest to nearest, so fewer rows remain each step.
            for offset in range(counts.max()):
                idx = last_idx[query_idx] - offset
                is_ahead = (ticks < bounds[idx]) | (
                    (ticks == bounds[idx]) & (base_ids[base_idx] < match_ids[idx])
                )
                np.add.at(
                    num_ahead, idx[is_ahead & (base_ids[base_idx] != match_ids[idx])], 1
                )
                active = is_ahead & (offset + 1 < counts[query_idx])
                query_idx = query_idx[active]
                base_idx = base_idx[active]
                ticks = ticks[active]
        query_ids = np.repeat(queries.values("record_id"), counts)
        yield {"record_id": query_ids, "match_id": match_ids, "ahead": num_ahead}

    key_type = id_type(base)
    per_query = matches.groupBy("record_id").agg(
        first("embedding").alias("embedding"),
        sort_array(collect_list(struct("distance", "match_id"))).alias("matches"),
    )
    tiling = tiles_between(per_query, base.select("record_id", "embedding"))
    counts = tiling.map(
        kernel, f"record_id {key_type}, match_id {key_type}, ahead bigint"
    )
    return counts.groupBy("record_id", "match_id").agg(
        (F.sum("ahead") + 1).alias("overall_rank")
    )


def id_type(df: DataFrame, column: str = "record_id") -> str:
    """Return the SQL type of an id column, which may be numeric or string."""
    return df.schema[column].dataType.simpleString()
