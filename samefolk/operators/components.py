"""Connected components of the record similarity graph."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samefolk.limits import TASK_ROWS
from samefolk.operators.copies import Census, limit_duplicates, build_duplicate_links
from samefolk.operators.neighbours import find_close_pairs_in_tile, id_type
from samefolk.operators.skew import skew_join
from samefolk.operators.sweeps import Sweep, tiles_among, tiles_between
from samefolk.operators.tiles import Part, Tile, Tiling, choose_task_count
from samefolk.sources.scratch import checkpoint, spill

LINKS_PER_MERGE = 1_000_000
COMPONENT_BATCH_ROWS = 1_024


def spanning_links(records: DataFrame, threshold: float) -> DataFrame:
    """Return links (``record_a``, ``record_b``) spanning the graph of pairs below ``threshold``.

    Each tile emits a spanning forest instead of all its pairs, so a cluster of near-identical
    records produces only one link per record per tile.
    """
    vectors = records.select("record_id", "embedding")
    stats = Census.of(records)
    if stats.many_copies:
        return build_spanning_forests(
            tiles_among(limit_duplicates(vectors)), threshold
        ).union(build_duplicate_links(vectors))
    return build_spanning_forests(tiles_among(vectors, stats.rows), threshold)


def spanning_links_except(
    records: DataFrame, threshold: float, excluded_pairs: DataFrame
) -> DataFrame:
    """Like ``spanning_links``, but with ``excluded_pairs`` removed from the graph."""
    vectors = records.select("record_id", "embedding")
    stats = Census.of(records)
    if not stats.many_copies:
        return build_spanning_forests(
            tiles_among(vectors, stats.rows, excluded_pairs), threshold
        )
    # A record in an excluded pair is no longer interchangeable with its duplicates.
    constrained_ids = excluded_pairs.selectExpr(
        "explode(array(record_a, record_b)) AS record_id"
    ).distinct()
    unconstrained = vectors.join(constrained_ids, "record_id", "anti")
    candidates = limit_duplicates(unconstrained).union(
        vectors.join(constrained_ids, "record_id", "semi")
    )
    return build_spanning_forests(
        tiles_among(candidates, pairs=excluded_pairs), threshold
    ).union(build_duplicate_links(unconstrained))


def spanning_links_between(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Like ``spanning_links``, but only for pairs with one record from each DataFrame."""
    sides = (df.select("record_id", "embedding") for df in (left, right))
    return build_spanning_forests(tiles_between(*sides), threshold)


def build_spanning_forests(tiling: Tiling | Sweep, threshold: float) -> DataFrame:
    """Return spanning forest links for each tile's close pairs, excluding ``tile.pairs``."""

    def build_tile_forest(tile: Tile) -> Iterator[dict]:
        ids, offset = tile.left.values("record_id"), 0
        if not tile.mirrored:
            ids, offset = np.concatenate([ids, tile.right.values("record_id")]), len(
                ids
            )
        close_pairs = find_close_pairs_in_tile(
            tile, threshold, spanning=tile.pairs is None
        )
        links = ((left, right + offset) for left, right, _ in close_pairs)
        allowed_links = (
            links if tile.pairs is None else _exclude_links(links, tile.pairs, ids)
        )
        roots = find_roots(len(ids), allowed_links)
        is_non_root = roots != np.arange(len(ids))
        yield {"record_a": ids[roots[is_non_root]], "record_b": ids[is_non_root]}

    key_type = tiling.id_type
    return tiling.map(build_tile_forest, f"record_a {key_type}, record_b {key_type}")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``record_id`` with its ``component``: the smallest id reachable from it.

    While the graph is large, contract every node into the neighbour with the lowest random
    priority. Each iteration removes a constant fraction of the nodes regardless of path length,
    and never adds links. Once the remaining graph fits in one task, finish with union-find.
    """
    links, max_links, levels = checkpoint(links), TASK_ROWS.of(links), []
    while links.count() > max_links:
        levels.append(spill(_select_leaders(links, seed=len(levels))))
        links = spill(_contract_graph(links, levels[-1]))
    key_type = id_type(links, "record_a")
    labels = links.coalesce(1).mapInArrow(
        _solve_components_locally, f"record_id {key_type}, component {key_type}"
    )
    if not levels:
        return labels
    for leaders in reversed(levels):
        leader_labels = skew_join(
            leaders, labels.withColumnRenamed("record_id", "leader"), ["leader"]
        )
        labels = spill(
            leader_labels.select(
                "record_id", coalesce("component", "leader").alias("component")
            )
        )
    min_ids = labels.groupBy("component").agg(F.min("record_id").alias("smallest"))
    with_min_id = skew_join(labels, min_ids, ["component"])
    return with_min_id.select("record_id", col("smallest").alias("component"))


def with_component(
    records: DataFrame, links: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add each record's component id as ``output_col``; unlinked records use their own id."""
    labels = checkpoint(connected_components(links)).withColumnRenamed(
        "component", output_col
    )
    return records.join(labels, "record_id", "left").withColumn(
        output_col, coalesce(output_col, "record_id")
    )


def map_components(
    records: DataFrame,
    func: Callable[[Part, list[slice]], dict],
    schema: str,
    keys: tuple[str, ...] = ("component",),
) -> DataFrame:
    """Apply ``func`` to batches of bounded-size components on the executors.

    ``func`` receives a batch of records and one slice per component, each sorted by record id.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(table: pa.Table) -> pa.Table:
        batch = Part(
            table.sort_by([(name, "ascending") for name in (*keys, "record_id")])
        )
        key_arrays = [batch.values(key) for key in keys]
        starts = 1 + np.flatnonzero(
            np.any([arr[1:] != arr[:-1] for arr in key_arrays], axis=0)
        )
        component_slices = list(map(slice, [0, *starts], [*starts, len(batch)]))
        return pa.table(func(batch, component_slices), schema=arrow_schema)

    num_batches = records.count() // COMPONENT_BATCH_ROWS + 1
    batched = records.withColumn("_bundle", pmod(xxhash64(*keys), lit(num_batches)))
    repartitioned = batched.repartition(
        min(num_batches, choose_task_count(records)), "_bundle"
    )
    return repartitioned.groupBy("_bundle").applyInArrow(process_batch, schema)


def _exclude_links(
    links: Iterable[tuple], excluded_pairs: pa.Table, ids: np.ndarray
) -> Iterator[tuple]:
    index_a, index_b = (
        pc.index_in(excluded_pairs[id_col], pa.array(ids))
        .fill_null(len(ids))
        .to_numpy()
        .astype(np.int64)
        for id_col in ("record_a", "record_b")
    )
    stride = len(ids) + 1
    excluded_keys = np.sort(
        np.concatenate([index_a * stride + index_b, index_b * stride + index_a])
    )
    for left, right in links:
        pair_keys = left * stride + right
        is_allowed = (
            excluded_keys.take(np.searchsorted(excluded_keys, pair_keys), mode="clip")
            != pair_keys
        )
        yield left[is_allowed], right[is_allowed]


def find_roots(num_nodes: int, links: Iterable[tuple]) -> np.ndarray:
    """Run union-find over batches of links and return each node's smallest connected index."""
    roots = np.arange(num_nodes)
    pending = []
    num_pending = 0
    for batch in links:
        pending.append(batch)
        num_pending += len(batch[0])
        if num_pending > LINKS_PER_MERGE:
            roots = _union_roots(roots, np.hstack(pending))
            pending = []
            num_pending = 0
    return _union_roots(roots, np.hstack(pending)) if pending else roots


def _union_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["record_a"], batch["record_b"]]) for batch in batches]
    if endpoints:
        ids, positions = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = _union_roots(np.arange(len(ids)), positions.reshape(2, -1))
        yield pa.record_batch({"record_id": ids, "component": ids[roots]})


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    node_a, node_b = (
        struct(xxhash64(lit(seed), id_col).alias("priority"), col(id_col).alias("id"))
        for id_col in ("record_a", "record_b")
    )
    candidates = links.select(
        explode(array("record_a", "record_b")).alias("record_id"),
        least(node_a, node_b).alias("offer"),
    )
    return candidates.groupBy("record_id").agg(F.min("offer")["id"].alias("leader"))


def _contract_graph(links: DataFrame, leaders: DataFrame) -> DataFrame:
    for id_col in ("record_a", "record_b"):
        links = links.join(leaders.toDF(id_col, f"{id_col}_leader"), id_col)
    leader_cols = ("record_a_leader", "record_b_leader")
    contracted = links.select(
        least(*leader_cols).alias("record_a"), greatest(*leader_cols).alias("record_b")
    )
    return contracted.filter("record_a != record_b").distinct()
