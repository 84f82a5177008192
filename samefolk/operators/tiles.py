"""Exact vector comparisons, split into tiles of bounded size.

Rows are hash-partitioned by id into *parts*, and a *tile* is a pair of parts to compare. The hash
ignores content, so tiles stay balanced however skewed the vectors or platforms are. A kernel
reduces its tile to what the caller needs, such as nearest neighbours or counts: only vectors and
these results are shuffled, never the pairs.

With blocking, only rows that share a blocking key are compared. Most blocks then fit in a single
tile, and only the oversized ones are split into parts.

Each row is replicated to every tile of its part. Large sets of tiles run in successive *waves*,
so that the shuffle at any one time stays a bounded multiple of the input size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.functions.matrices import to_unit_matrix
from samefolk.limits import MAX_TASKS, TASK_BYTES, TILE_BYTES, TILE_ROWS, WAVE_COPIES
from samefolk.operators.skew import find_hot_groups
from samefolk.sources.scratch import AppendOnlyCheckpoint, RollingCheckpoint

# Below this many pairs, starting another task costs more than it saves.
MIN_TILE_PAIRS = 4_000_000
# Up to this many vectors fit in a task at any typical dimension, so the size check is skipped.
SIZE_CHECK_THRESHOLD_ROWS = 8_192
OUTPUT_BATCH_ROWS = 50_000
# Each table has kilobytes of overhead regardless of row count, so their number is capped too.
OUTPUT_BATCH_TABLES = 512
# Cost of replicating a query relative to a base row, as each replica also adds candidates to merge.
QUERY_COST = 5
# Parts of a split block are kept small, to stay comparable in size to the unsplit blocks.
BLOCK_PARTS_PER_TILE = 8

_LEFT, _RIGHT, _BOTH, _PAIR = range(4)


class Part:
    """One side of a tile, sorted by ``record_id``."""

    def __init__(self, table: pa.Table):
        self.table = table
        self._values: dict[str, np.ndarray] = {}

    def __len__(self) -> int:
        return self.table.num_rows

    @cached_property
    def unit(self) -> np.ndarray:
        """The ``embedding`` column as a matrix of L2-normalised rows."""
        return to_unit_matrix(self.table["embedding"])

    def values(self, column: str) -> np.ndarray:
        """Return a column as a NumPy array."""
        if column not in self._values:
            self._values[column] = self.table[column].to_numpy()
        return self._values[column]

    def split(self, column: str) -> dict[object, "Part"]:
        """Group the part's rows by the values of a non-null column."""
        keys = self.table[column]
        return {
            key.as_py(): Part(self.table.filter(pc.equal(keys, key)))
            for key in keys.unique()
        }


@dataclass(frozen=True)
class Tile:
    """Two parts to compare. They are the same object when a part is compared with itself."""

    left: Part
    right: Part
    pairs: pa.Table | None

    @property
    def mirrored(self) -> bool:
        """Whether a part is compared with itself, so that every pair occurs in both orders."""
        return self.left is self.right

    def both_ways(self) -> list[tuple[Part, Part]]:
        """Return the (queries, base) orderings that cover each ordered pair in the tile once."""
        forward = [(self.left, self.right)]
        return forward if self.mirrored else [*forward, (self.right, self.left)]


Kernel = Callable[[Tile], Iterable[dict]]


@dataclass(frozen=True)
class Tiling:
    """Rows assigned to their tiles, ready for a kernel."""

    placed: DataFrame
    waves: "_Waves"
    left_columns: list[str]
    right_columns: list[str]
    one_tile_per_query: bool = False

    @classmethod
    def between(
        cls,
        queries: DataFrame,
        base: DataFrame,
        row_counts: tuple[int, int] | None = None,
    ) -> "Tiling":
        """Build tiles that compare every query (left) with every base row (right) exactly once.

        Pass the query and base ``row_counts``, if known, to avoid counting them again.
        """
        query_parts, base_parts = _choose_grid_shape(
            queries, *(row_counts or (queries.count(), base.count()))
        )
        tiled = _assign_grid_tiles(queries, base, lit(query_parts), lit(base_parts))
        waves = _Waves.of_tiles(
            tiled, query_parts * base_parts, copies=min(query_parts, base_parts)
        )
        return cls(tiled, waves, queries.columns, base.columns, base_parts == 1)

    @classmethod
    def among(
        cls, df: DataFrame, num_rows: int | None = None, pairs: DataFrame | None = None
    ) -> "Tiling":
        """Build self-join tiles that cover each row pair exactly once: half the work of ``between``.

        Each of ``pairs`` (``record_a``, ``record_b``) is routed to the tile that compares its rows.
        """
        num_parts = _choose_triangle_parts(
            df, df.count() if num_rows is None else num_rows
        )
        num_parts_col = lit(num_parts)
        tiled = _assign_triangle_tiles(df, num_parts_col)
        if pairs is not None:
            tile_id = _triangle_tile_id(
                _hash_bucket(num_parts_col, "record_a"),
                _hash_bucket(num_parts_col, "record_b"),
            )
            tagged_pairs = pairs.withColumns({"_tile": tile_id, "_side": lit(_PAIR)})
            tiled = tiled.unionByName(tagged_pairs, allowMissingColumns=True)
        waves = _Waves.of_tiles(df, num_parts * (num_parts + 1) // 2, copies=num_parts)
        return cls(tiled, waves, df.columns, df.columns)

    @classmethod
    def between_in_blocks(
        cls, queries: DataFrame, base: DataFrame, block_key: str
    ) -> "Tiling":
        """Like ``between``, but within each value of the non-null ``block_key`` column."""
        block_sizes = _BlockSizes.of(
            queries.select(block_key).union(base.select(block_key)), block_key
        )
        num_parts = col("_parts")
        tiled = _assign_grid_tiles(
            block_sizes.with_parts(queries),
            block_sizes.with_parts(base),
            num_parts,
            num_parts,
        )
        return cls(
            tiled.drop("_parts"),
            block_sizes.waves(tiled),
            queries.columns,
            base.columns,
        )

    @classmethod
    def among_in_blocks(
        cls,
        df: DataFrame,
        block_key: str,
        part_rows: int | None = None,
        size_bytes: int = 0,
    ) -> "Tiling":
        """Like ``among``, but within each value of the non-null ``block_key`` column.

        If the input's ``size_bytes`` is given, enough tasks are used to sort it without spilling.
        """
        block_sizes = _BlockSizes.of(df, block_key, part_rows)
        tiled = _assign_triangle_tiles(block_sizes.with_parts(df), col("_parts"))
        return cls(
            tiled.drop("_parts"),
            block_sizes.waves(df, size_bytes),
            df.columns,
            df.columns,
        )

    @property
    def id_type(self) -> str:
        """The SQL type of ``record_id``."""
        return dict(self.placed.dtypes)["record_id"]

    def map(
        self,
        kernel: Kernel,
        schema: StructType | str,
        thin: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run the kernel on each tile with rows on both sides.

        The kernel yields batches of named columns, which are streamed to the output. ``thin`` is
        applied between waves to prune results that can no longer affect the outcome.
        """
        schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        columns = (self.left_columns, self.right_columns)

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = _unpack(pa.Table.from_batches(batches), *columns)
            if len(tile.left) and len(tile.right):
                yield from coalesce_batches(
                    pa.table(result, schema=arrow_schema) for result in kernel(tile)
                )

        wave_results = (
            tiles.applyInArrow(run_kernel, schema)
            for tiles in self.waves.deal(self.placed)
        )
        if self.waves.count == 1:
            return next(wave_results)
        if thin is None:
            output = AppendOnlyCheckpoint(self.placed.sparkSession)
            return [output.add(result) for result in wave_results][-1]
        state = RollingCheckpoint()
        accumulated = state.keep(thin(next(wave_results)))
        for result in wave_results:
            accumulated = state.keep(thin(accumulated.unionByName(result)))
        return accumulated


def choose_task_count(df: DataFrame, min_tasks: int = 0) -> int:
    """Choose the task count for a compute-heavy stage, which AQE would size by bytes alone."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        MAX_TASKS,
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, min_tasks),
    )


def _unpack(table: pa.Table, left_columns: list[str], right_columns: list[str]) -> Tile:
    sides = table["_side"].to_numpy()

    def extract_part(side: int, columns: list[str]) -> Part:
        indices = np.flatnonzero(sides == side)
        sorted_indices = indices[
            pc.sort_indices(table["record_id"].take(indices)).to_numpy()
        ]
        return Part(table.select(columns).take(sorted_indices))

    if _BOTH in sides:
        left = right = extract_part(_BOTH, left_columns)
    else:
        left = extract_part(_LEFT, left_columns)
        right = extract_part(_RIGHT, right_columns)
    return Tile(left, right, table.filter(sides == _PAIR) if _PAIR in sides else None)


def coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine many small tables into larger record batches to reduce transfer overhead."""
    buffer, num_rows = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        num_rows += table.num_rows
        if num_rows >= OUTPUT_BATCH_ROWS or len(buffer) >= OUTPUT_BATCH_TABLES:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, num_rows = [], 0
    if num_rows:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _choose_tile_count(df: DataFrame, num_pairs: int) -> int:
    return max(
        1,
        min(
            df.sparkSession.sparkContext.defaultParallelism, num_pairs // MIN_TILE_PAIRS
        ),
    )


def get_max_part_rows(df: DataFrame, num_rows: int) -> int:
    """Return the row limit per part for ``num_rows`` rows; lower for high-dimensional vectors."""
    sample = (
        df.select(size("embedding")).first()
        if num_rows > SIZE_CHECK_THRESHOLD_ROWS
        else None
    )
    max_rows_by_bytes = TILE_BYTES.of(df) // (8 * sample[0]) if sample else math.inf
    return max(1, min(TILE_ROWS.of(df), max_rows_by_bytes))


def _choose_grid_shape(
    df: DataFrame, query_rows: int, base_rows: int
) -> tuple[int, int]:
    """Choose part counts per side that fit the size limit, use all cores and minimise shuffle."""
    max_part_rows = get_max_part_rows(df, max(query_rows, base_rows))
    num_tiles = _choose_tile_count(df, query_rows * base_rows)
    min_query_parts, min_base_parts = (
        max(1, math.ceil(n / max_part_rows)) for n in (query_rows, base_rows)
    )
    grids = [
        (max(min_query_parts, math.ceil(num_tiles / base_parts)), base_parts)
        for base_parts in range(min_base_parts, max(min_base_parts, num_tiles) + 1)
    ]
    return min(
        grids, key=lambda grid: grid[0] * base_rows + grid[1] * query_rows * QUERY_COST
    )


def _choose_triangle_parts(df: DataFrame, num_rows: int) -> int:
    parts_for_parallelism = math.isqrt(
        2 * _choose_tile_count(df, num_rows * num_rows // 2)
    )
    return max(
        math.ceil(num_rows / get_max_part_rows(df, num_rows)), parts_for_parallelism
    )


@dataclass(frozen=True)
class _BlockSizes:
    """Sizes of the blocks that are too large for one part."""

    block: str
    part_rows: int
    oversized: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, block_key: str, part_rows: int | None = None
    ) -> "_BlockSizes":
        part_rows = part_rows or math.ceil(TILE_ROWS.of(df) / BLOCK_PARTS_PER_TILE)
        return cls(block_key, part_rows, find_hot_groups(df, [block_key], part_rows))

    def with_parts(self, df: DataFrame) -> DataFrame:
        if self.oversized is None:
            return df.withColumn("_parts", lit(1))
        with_sizes = df.join(self.oversized, self.block, "left")
        return with_sizes.withColumn("_parts", self._parts()).drop("size")

    def waves(self, df: DataFrame, size_bytes: int = 0) -> "_Waves":
        num_tiles, copies, num_parts = 0, 1, self._parts()
        if self.oversized is not None:
            num_tiles, copies = self.oversized.agg(
                F.sum(num_parts * num_parts), F.max(num_parts)
            ).first()
        num_waves = math.ceil(copies / WAVE_COPIES.of(df))
        split_block_tasks = num_tiles // num_waves // BLOCK_PARTS_PER_TILE**2
        num_tasks = choose_task_count(
            df, split_block_tasks + size_bytes // TASK_BYTES.of(df)
        )
        return _Waves(num_waves, num_tasks, self.block)

    def _parts(self) -> Column:
        return coalesce(ceil(col("size") / self.part_rows), lit(1))


def _assign_grid_tiles(
    queries: DataFrame, base: DataFrame, query_parts: Column, base_parts: Column
) -> DataFrame:
    left = _replicate_rows(queries, base_parts).withColumns(
        {
            "_tile": _hash_bucket(query_parts) * base_parts + col("_copy"),
            "_side": lit(_LEFT),
        }
    )
    right = _replicate_rows(base, query_parts).withColumns(
        {
            "_tile": col("_copy") * base_parts + _hash_bucket(base_parts),
            "_side": lit(_RIGHT),
        }
    )
    return left.unionByName(right, allowMissingColumns=True).drop("_copy")


def _assign_triangle_tiles(df: DataFrame, num_parts: Column) -> DataFrame:
    own_part = _hash_bucket(num_parts)
    other_part = col("_copy")
    side = (
        when(own_part < other_part, _LEFT)
        .when(own_part > other_part, _RIGHT)
        .otherwise(_BOTH)
    )
    tiled = _replicate_rows(df, num_parts).withColumns(
        {"_tile": _triangle_tile_id(own_part, other_part), "_side": side}
    )
    return tiled.drop("_copy")


def _hash_bucket(num_parts: Column, column: str = "record_id") -> Column:
    return pmod(xxhash64(column), num_parts)


def _replicate_rows(df: DataFrame, copies: Column) -> DataFrame:
    return df.withColumn("_copy", explode(sequence(lit(0), copies.cast("bigint") - 1)))


def _triangle_tile_id(part_a: Column, part_b: Column) -> Column:
    max_part = greatest(part_a, part_b)
    return shiftright(max_part * (max_part + 1), 1) + least(part_a, part_b)


@dataclass(frozen=True)
class _Waves:
    """A round-robin assignment of tiles to ``count`` waves, each with ``tasks`` tasks."""

    count: int
    tasks: int
    block: str | None = None

    @classmethod
    def of_tiles(cls, df: DataFrame, num_tiles: int, copies: int) -> "_Waves":
        num_waves = math.ceil(copies / WAVE_COPIES.of(df))
        return cls(num_waves, math.ceil(num_tiles / num_waves))

    def deal(self, tiled: DataFrame) -> Iterator[GroupedData]:
        keys = [self.block, "_tile"] if self.block else ["_tile"]
        for wave in range(self.count):
            wave_rows = (
                tiled.filter(col("_tile") % self.count == wave)
                if self.count > 1
                else tiled
            )
            if self.block or self.tasks > MAX_TASKS:
                yield wave_rows.repartition(min(self.tasks, MAX_TASKS), *keys).groupBy(
                    *keys
                )
                continue
            # One tile per task; hash partitioning so few keys would collide and leave tasks idle.
            renumbered = wave_rows.withColumn(
                "_tile", expr(f"int(_tile DIV {self.count})")
            )
            yield renumbered.repartitionById(self.tasks, "_tile").groupBy(*keys)
