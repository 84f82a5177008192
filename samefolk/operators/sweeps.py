"""Exact vector comparisons between tables that do not fit in a single task's memory.

Replicating each row to all of its tiles makes the shuffle quadratic in the row count. A *sweep* is
a block nested loop join that shuffles each row once, into a small serialised part in the shared
directory. A task keeps one part in memory (``held``) and streams the other side's parts
(``passing``) one at a time, so its memory use is independent of the input size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.limits import limit_arrow_batch_size
from samefolk.operators.tiles import (
    Kernel,
    Part,
    Tile,
    Tiling,
    get_max_part_rows,
    coalesce_batches,
)
from samefolk.sources.scratch import checkpoint

# Smaller parts add no shuffle cost here and save memory, with diminishing returns.
PARTS_PER_TILE = 8
SMALL_PART_ROWS = 1_024
# Tables with at most this many parts are not worth serialising.
MAX_IN_MEMORY_PARTS = 2
# Spark numbers the rows of a partition in the lower bits of ``monotonically_increasing_id``.
_ROWS_PER_PARTITION = 1 << 33

SweepKernel = Callable[[Iterator[Tile]], Iterable[dict]]


def fits_in_task(num_rows: int, max_part_rows: int) -> bool:
    """Return whether ``num_rows`` rows fit in one task, given ``max_part_rows`` per tile side."""
    return (
        num_rows <= max_part_rows
        and _parts(num_rows, max_part_rows) <= MAX_IN_MEMORY_PARTS
    )


def tiles_among(
    df: DataFrame, num_rows: int | None = None, pairs: DataFrame | None = None
) -> "Tiling | Sweep":
    """Return ``Tiling.among`` if the input ``fits_in_task``, otherwise an equivalent sweep."""
    num_rows = df.count() if num_rows is None else num_rows
    max_part_rows = get_max_part_rows(df, num_rows)
    if fits_in_task(num_rows, max_part_rows):
        return Tiling.among(df, num_rows, pairs)
    num_parts, tasks_per_part = _plan_tasks(df, num_rows, max_part_rows)
    packed = _pack_partitions(df, num_parts, pairs)
    return Sweep(
        packed,
        packed,
        tasks_per_part,
        dict(df.dtypes)["record_id"],
        each_pair_once=True,
    )


def tiles_between(
    queries: DataFrame, base: DataFrame, row_counts: tuple[int, int] | None = None
) -> "Tiling | Sweep":
    """Return ``Tiling.between`` if each side ``fits_in_task``, otherwise an equivalent sweep."""
    row_counts = row_counts or (queries.count(), base.count())
    max_part_rows = get_max_part_rows(queries, max(row_counts))
    if fits_in_task(max(row_counts), max_part_rows):
        return Tiling.between(queries, base, row_counts)
    num_parts, tasks_per_part = _plan_tasks(queries, row_counts[0], max_part_rows)
    buffered = _pack_partitions(queries, num_parts)
    streamed = (
        buffered
        if base is queries
        else _pack_partitions(base, _parts(row_counts[1], max_part_rows))
    )
    return Sweep(buffered, streamed, tasks_per_part, dict(queries.dtypes)["record_id"])


@dataclass(frozen=True)
class Sweep:
    """Serialised parts, ready for a kernel. ``lanes`` is the number of tasks per ``held`` part."""

    held: DataFrame
    passing: DataFrame
    lanes: int
    id_type: str
    each_pair_once: bool = False

    @property
    def one_task_per_query(self) -> bool:
        """Whether all comparisons for a ``held`` row run in a single task."""
        return self.lanes == 1 and not self.each_pair_once

    def map(self, kernel: Kernel, schema: StructType | str) -> DataFrame:
        """Run the kernel on each tile, as ``Tiling.map`` does."""
        return self.visit(lambda tiles: chain.from_iterable(map(kernel, tiles)), schema)

    def visit(self, kernel: SweepKernel, schema: StructType | str) -> DataFrame:
        """Call ``kernel`` once per task, on tiles that all share the same left part."""
        schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from coalesce_batches(
                pa.table(result, schema=arrow_schema)
                for result in kernel(_iter_tiles(batches))
            )
            pa.default_memory_pool().release_unused()

        limit_arrow_batch_size(self.held)
        buffered = self.held.toDF("own", "held").hint("shuffle_replicate_nl")
        part_pairs = (
            self.passing.toDF("other", "passing")
            .coalesce(self.lanes)
            .crossJoin(buffered)
        )
        left_id, right_id = col("own"), col("other")
        if self.each_pair_once:
            # Use parity to alternate which part's task handles a pair, balancing the load.
            part_pairs = part_pairs.filter(
                (left_id == right_id)
                | ((left_id < right_id) == ((left_id + right_id) % 2 == 0))
            )
        is_first_row = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        return part_pairs.select(
            when(is_first_row, col("held")).alias("held"),
            "passing",
            ((left_id == right_id) & lit(self.each_pair_once)).alias("mirrored"),
        ).mapInArrow(run_kernel, schema)


def _parts(num_rows: int, max_part_rows: int) -> int:
    part_rows = max(
        max_part_rows // PARTS_PER_TILE, min(max_part_rows, SMALL_PART_ROWS)
    )
    return max(1, math.ceil(num_rows / part_rows))


def _plan_tasks(df: DataFrame, num_rows: int, max_part_rows: int) -> tuple[int, int]:
    """Choose the number of buffered parts and tasks per part that keep all cores busy throughout."""
    num_parts = _parts(num_rows, max_part_rows)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * num_parts <= num_cores:
        return num_parts, num_cores // num_parts
    return math.ceil(num_parts / num_cores) * num_cores, 1


def _pack_partitions(
    df: DataFrame, num_parts: int, pairs: DataFrame | None = None
) -> DataFrame:
    """Serialise each partition into one row, tagged with its partition id.

    The row holds the partition's records sorted by id, and the pairs whose ``record_a`` is among them.
    """
    columns = df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        table = pa.Table.from_batches(batch_list)
        pair_table = table.filter(table["_is_pair"]).drop_columns(columns)
        records = (
            table.filter(pc.invert(table["_is_pair"]))
            .select(columns)
            .sort_by("record_id")
        )
        if records.num_rows:
            yield pa.record_batch(
                {"part": [[_to_bytes(records), _to_bytes(pair_table)]]}
            )

    keyed = df.withColumns({"_key": col("record_id"), "_is_pair": lit(False)})
    if pairs is not None:
        tagged_pairs = pairs.withColumns(
            {"_key": col("record_a"), "_is_pair": lit(True)}
        )
        keyed = keyed.unionByName(tagged_pairs, allowMissingColumns=True)
    keyed = keyed.withColumn("_key", pmod(xxhash64("_key"), lit(num_parts)).cast("int"))
    packed = keyed.repartitionById(num_parts, "_key").mapInArrow(
        pack, "part array<binary>"
    )
    return checkpoint(packed.select(spark_partition_id().alias("number"), "part"))


def _to_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack_partition(part: pa.ListScalar) -> tuple[Part, pa.Table]:
    records, pairs = (
        pa.ipc.open_stream(payload.as_buffer()).read_all() for payload in part
    )
    return Part(records), pairs


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
    for batch in batches:
        for buffered, streamed, is_diagonal in zip(*batch.columns):
            if buffered.is_valid:
                left, left_pairs = _unpack_partition(buffered)
            right, right_pairs = (
                (left, left_pairs[:0])
                if is_diagonal.as_py()
                else _unpack_partition(streamed)
            )
            pairs = pa.concat_tables(
                [
                    _filter_pairs_by_target(left_pairs, right),
                    _filter_pairs_by_target(right_pairs, left),
                ]
            )
            yield Tile(left, right, pairs if pairs.num_rows else None)


def _filter_pairs_by_target(pairs: pa.Table, part: Part) -> pa.Table:
    if not pairs.num_rows:
        return pairs
    return pairs.filter(pc.is_in(pairs["record_b"], part.table["record_id"]))
