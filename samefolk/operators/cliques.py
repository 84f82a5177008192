"""Partition connected components into cliques: groups with all distances below a threshold.

Assignment is first-fit: in id order, each record joins the earliest group in which it is close to
every member, or starts a new one. A group's first record fits no earlier group, so no two groups
can be merged. A component too large for one task is kept intact if a single pass shows that it is
a clique. Otherwise it is processed in sequential batches, and the existing groups that each
batch's records are eligible for are computed across all executors.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, lit

from samefolk.functions.matrices import pairwise_distance_ticks, to_ticks
from samefolk.limits import COMPONENT_ROWS
from samefolk.operators.components import map_components
from samefolk.operators.neighbours import id_type
from samefolk.operators.ordered import OrderedGroups
from samefolk.operators.scoring import iter_pairwise_ticks
from samefolk.operators.skew import skew_join, broadcast_if_few, find_hot_groups
from samefolk.operators.tiles import Part, Tile, Tiling
from samefolk.sources.scratch import AppendOnlyCheckpoint, spill

ROWS_PER_BATCH = 64


def assign_first_fit_cliques(records: DataFrame, threshold: float) -> DataFrame:
    """Return each ``record_id`` with its ``component`` and ``group_id`` (the clique's min id)."""
    records = records.select("record_id", "embedding", "component")
    max_rows = COMPONENT_ROWS.of(records)
    no_eligible_groups = lit(None).cast(f"array<{id_type(records)}>")
    large_components = find_hot_groups(records, ["component"], max_rows)
    if large_components is None:
        return _place(records.withColumn("fits", no_eligible_groups), threshold)
    small_df = records.join(large_components, "component", "anti").withColumn(
        "fits", no_eligible_groups
    )
    large_df = spill(records.join(large_components, "component", "semi"))
    non_cliques = broadcast_if_few(_find_non_clique_components(large_df, threshold))
    clique_records = large_df.join(non_cliques, "component", "anti").drop("embedding")
    group_ids = clique_records.groupBy("component").agg(
        F.min("record_id").alias("group_id")
    )
    resolved = _place(small_df, threshold).unionByName(
        skew_join(clique_records, group_ids, ["component"])
    )
    pending = spill(
        OrderedGroups.of(
            large_df.join(non_cliques, "component", "semi"),
            ["component"],
            ["record_id"],
        )
        .with_running_total("instalment", lit(1))
        .rows()
        .withColumn("instalment", ceil(col("instalment") / max_rows))
    )
    batch_checkpoint = AppendOnlyCheckpoint(records.sparkSession)
    assigned = None
    for batch_index in range(pending.agg(F.max("instalment")).first()[0] or 0):
        batch = pending.filter(col("instalment") == batch_index + 1).drop("instalment")
        if assigned is None:
            candidates = batch.withColumn("fits", no_eligible_groups)
        else:
            candidates = batch.join(
                _find_eligible_groups(batch, assigned, threshold), "record_id", "left"
            )
        assigned = batch_checkpoint.add(
            batch.join(_place(candidates, threshold).drop("component"), "record_id")
        )
    return (
        resolved
        if assigned is None
        else resolved.unionByName(assigned.drop("embedding"))
    )


def _find_non_clique_components(records: DataFrame, threshold: float) -> DataFrame:
    """Find components with a pair at least ``threshold`` apart. All others are already cliques."""

    def find_far_pair(tile: Tile) -> Iterator[dict]:
        threshold_ticks = to_ticks(threshold)
        if any(
            ticks.max() >= threshold_ticks
            for ticks in iter_pairwise_ticks(tile.left.unit, tile.right.unit)
        ):
            yield {"component": tile.left.values("component")[:1]}

    tiling = Tiling.among_in_blocks(records, "component")
    return tiling.map(find_far_pair, f"component {id_type(records)}").distinct()


def _find_eligible_groups(
    batch: DataFrame, assigned: DataFrame, threshold: float
) -> DataFrame:
    """For each batch record, find the groups whose members are all closer than ``threshold``."""

    def count_close_members(tile: Tile) -> Iterator[dict]:
        order = np.argsort(tile.right.values("group_id"))
        group_ids, starts = np.unique(
            tile.right.values("group_id")[order], return_index=True
        )
        ids = tile.left.values("record_id")
        member_vectors = tile.right.unit[order]
        for offset in range(0, len(ids), ROWS_PER_BATCH):
            distances = pairwise_distance_ticks(
                tile.left.unit[offset : offset + ROWS_PER_BATCH], member_vectors
            )
            counts = np.add.reduceat(
                distances < to_ticks(threshold), starts, axis=1, dtype=np.int64
            )
            row, group = np.nonzero(counts)
            yield {
                "record_id": ids[offset + row],
                "group_id": group_ids[group],
                "n": counts[row, group],
            }

    key_type = id_type(batch)
    close_counts = (
        Tiling.between_in_blocks(batch, assigned, "component")
        .map(
            count_close_members, f"record_id {key_type}, group_id {key_type}, n bigint"
        )
        .groupBy("record_id", "group_id")
        .agg(F.sum("n").alias("n"))
    )
    eligible = skew_join(
        close_counts, assigned.groupBy("group_id").count(), ["group_id"]
    ).filter("n = count")
    return eligible.groupBy("record_id").agg(collect_list("group_id").alias("fits"))


def _place(records: DataFrame, threshold: float) -> DataFrame:
    def assign_groups(batch: Part, component_slices: list[slice]) -> dict:
        ids = batch.values("record_id")
        eligible = batch.table["fits"].to_pylist()
        group_ids = [
            _assign_first_fit(ids[s], batch.unit[s], eligible[s], threshold)
            for s in component_slices
        ]
        return {
            "record_id": ids,
            "component": batch.values("component"),
            "group_id": np.concatenate(group_ids),
        }

    key_type = id_type(records)
    return map_components(
        records,
        assign_groups,
        f"record_id {key_type}, component {key_type}, group_id {key_type}",
    )


def _assign_first_fit(
    ids: np.ndarray, unit_vectors: np.ndarray, eligible_groups: list, threshold: float
) -> np.ndarray:
    """Assign group ids by filling one group at a time, which is equivalent to first-fit."""
    is_close = pairwise_distance_ticks(unit_vectors, unit_vectors) < to_ticks(threshold)
    group_ids = ids.copy()
    is_unassigned = np.ones(len(ids), bool)

    def fill_group(group_id, candidates: np.ndarray) -> None:
        while len(candidates):
            member, remaining = candidates[0], candidates[1:]
            group_ids[member], is_unassigned[member] = group_id, False
            candidates = remaining[is_close[member, remaining]]

    candidates_by_group = defaultdict(list)
    for position, eligible_ids in enumerate(eligible_groups):
        for group_id in eligible_ids or ():
            candidates_by_group[group_id].append(position)
    for group_id, positions in sorted(candidates_by_group.items()):
        fill_group(group_id, np.compress(is_unassigned[positions], positions))
    while len(unassigned := np.flatnonzero(is_unassigned)):
        fill_group(ids[unassigned[0]], unassigned)
    return group_ids
