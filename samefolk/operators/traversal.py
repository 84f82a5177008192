"""Breadth-first search over the similarity graph, without materializing its edges.

Each step compares the frontier with the unvisited records, and keeps one link per newly visited
record. A component that fits in a tile is fully traversed inside one task, so long paths cost no
extra Spark jobs. Larger components advance one level per job across all executors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from samefolk.functions.matrices import (
    TICKS_PER_UNIT,
    pairwise_distance_ticks,
    to_ticks,
)
from samefolk.limits import TILE_ROWS
from samefolk.operators.components import map_components
from samefolk.operators.neighbours import id_type
from samefolk.operators.skew import find_hot_groups
from samefolk.operators.tiles import Part, Tile, Tiling
from samefolk.sources.scratch import AppendOnlyCheckpoint, spill

PAIRS_PER_BATCH = 1_000_000


def breadth_first_search(
    records: DataFrame, threshold: float, via_nearest: bool
) -> DataFrame:
    """Find the shortest path from each record to a start record in its component.

    ``records`` has ``record_id``, ``embedding``, ``component`` and ``is_start``. Among the linked
    records one hop closer to a start, the parent is the one with the smallest id, or the nearest
    if ``via_nearest`` is set. Returns the reachable records with ``component``, ``hops``,
    ``via_id``, ``via_distance`` and ``start_id``.
    """
    records = records.select("record_id", "embedding", "component", "is_start")
    large_components = find_hot_groups(records, ["component"], TILE_ROWS.of(records))
    if large_components is None:
        return _bfs_local(records, threshold, via_nearest)
    local_paths = _bfs_local(
        records.join(large_components, "component", "anti"), threshold, via_nearest
    )
    large_component_records = records.join(large_components, "component", "semi")
    return local_paths.unionByName(
        _bfs_distributed(large_component_records, threshold, via_nearest)
    )


def _expand_frontier(
    unvisited: np.ndarray, frontier: np.ndarray, threshold: float, via_nearest: bool
):
    """Return a mask of newly reached rows, their parents' frontier indices and distances in ticks."""
    threshold_ticks = to_ticks(threshold)
    batch_size = max(1, PAIRS_PER_BATCH // len(frontier))
    parents, ticks = np.empty((2, len(unvisited)), np.int64)
    for offset in range(0, len(unvisited), batch_size):
        distances = pairwise_distance_ticks(
            unvisited[offset : offset + batch_size], frontier
        )
        batch_parents = (
            distances.argmin(axis=1)
            if via_nearest
            else (distances < threshold_ticks).argmax(axis=1)
        )
        parents[offset : offset + batch_size] = batch_parents
        ticks[offset : offset + batch_size] = distances[
            np.arange(len(distances)), batch_parents
        ]
    is_linked = ticks < threshold_ticks
    return is_linked, parents[is_linked], ticks[is_linked]


def _bfs_local(records: DataFrame, threshold: float, via_nearest: bool) -> DataFrame:
    def traverse_components(batch: Part, components: list[slice]) -> dict:
        ids = batch.values("record_id")
        unit_vectors = batch.unit
        indices = np.arange(len(batch))
        hops = np.where(batch.values("is_start"), 0, -1).astype(np.int32)
        predecessors = indices.copy()
        roots = indices.copy()
        ticks = np.zeros(len(batch))
        for component in components:
            frontier, unvisited = (
                indices[component][hops[component] == state] for state in (0, -1)
            )
            while len(frontier) and len(unvisited):
                is_linked, parents, distances = _expand_frontier(
                    unit_vectors[unvisited],
                    unit_vectors[frontier],
                    threshold,
                    via_nearest,
                )
                parents = frontier[parents]
                frontier = unvisited[is_linked]
                unvisited = unvisited[~is_linked]
                hops[frontier], roots[frontier] = hops[parents] + 1, roots[parents]
                predecessors[frontier], ticks[frontier] = parents, distances
        is_visited = hops >= 0
        is_start = hops[is_visited] == 0
        return {
            "record_id": ids[is_visited],
            "component": batch.values("component")[is_visited],
            "hops": hops[is_visited],
            "via_id": pa.array(ids[predecessors[is_visited]], mask=is_start),
            "via_distance": pa.array(ticks[is_visited] / TICKS_PER_UNIT, mask=is_start),
            "start_id": ids[roots[is_visited]],
        }

    key_type = id_type(records)
    path_schema = f"via_id {key_type}, via_distance double, start_id {key_type}"
    return map_components(
        records,
        traverse_components,
        f"record_id {key_type}, component {key_type}, hops int, {path_schema}",
    )


def _bfs_distributed(
    records: DataFrame, threshold: float, via_nearest: bool
) -> DataFrame:
    """Run BFS across executors, writing the vectors once and appending only new links per level."""

    def find_candidate_links(tile: Tile) -> Iterator[dict]:
        is_linked, parents, ticks = _expand_frontier(
            tile.left.unit, tile.right.unit, threshold, via_nearest
        )
        yield {
            "record_id": tile.left.values("record_id")[is_linked],
            "via_id": tile.right.values("record_id")[parents],
            "via_distance": ticks / TICKS_PER_UNIT,
            "start_id": tile.right.values("start_id")[parents],
        }

    key_type = id_type(records)
    schema = f"record_id {key_type}, via_id {key_type}, via_distance double, start_id {key_type}"
    sort_columns = (
        ["via_distance", "via_id"] if via_nearest else ["via_id", "via_distance"]
    )
    null_link = {
        "via_id": lit(None).cast(key_type),
        "via_distance": lit(None).cast("double"),
    }
    vectors = spill(records)
    link_checkpoint = AppendOnlyCheckpoint(records.sparkSession)
    hops = 0
    start_ids = vectors.filter("is_start").select("record_id")
    links = start_ids.withColumns(null_link | {"start_id": col("record_id")})
    unvisited_count = vectors.count()
    while True:
        visited = link_checkpoint.add(links.withColumn("hops", lit(hops)))
        frontier = visited.filter(col("hops") == hops).select("record_id", "start_id")
        frontier_count = frontier.count()
        unvisited_count = unvisited_count - frontier_count
        hops = hops + 1
        if not (frontier_count and unvisited_count):
            return visited.join(vectors.select("record_id", "component"), "record_id")
        embeddings = vectors.select("record_id", "embedding")
        sides = embeddings.join(visited, "record_id", "anti"), embeddings.join(
            frontier, "record_id"
        )
        links = (
            Tiling.between(*sides, (unvisited_count, frontier_count))
            .map(find_candidate_links, schema)
            .groupBy("record_id")
            .agg(F.min(struct(*sort_columns, "start_id")).alias("link"))
            .select("record_id", "link.*")
        )
