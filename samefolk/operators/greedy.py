"""Greedy merging, closest pair first, into groups with at most one record per platform.

The algorithm is sequential, but connected components are independent, so those that fit in a task
are solved locally. Larger ones are first reduced by distributed steps that give exactly the same
result as the sequential algorithm. Duplicate vectors are grouped by row number. Groups that are
mutual nearest neighbours among the compatible groups are merged, which shrinks a spread-out
component in parallel. Finally, the algorithm is applied to the next *band*: as many of the closest
pairs as fit in one task. This makes progress in dense regions where all records share the same
few nearest neighbours.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from samefolk.functions.matrices import (
    TICKS_PER_UNIT,
    pairwise_distance_ticks,
    to_ticks,
)
from samefolk.functions.vectors import unit_vector
from samefolk.limits import COMPONENT_ROWS, TASK_ROWS
from samefolk.operators.components import map_components, spanning_links
from samefolk.operators.neighbours import id_type
from samefolk.operators.ordered import OrderedGroups
from samefolk.operators.scoring import find_nearest_rows
from samefolk.operators.skew import find_hot_groups
from samefolk.operators.tiles import Part, Tile, Tiling
from samefolk.sources.scratch import AppendOnlyCheckpoint, RollingCheckpoint, spill

PAIRS_PER_BATCH = 4_096
# Unit vectors equal to this many decimals are at distance 0 from each other, and at a positive
# distance from any vector that is at least DUPLICATE_MARGIN away from one of them.
DUPLICATE_DECIMALS = 7
DUPLICATE_MARGIN = 1e-8

_PAIR_ORDER = ("ticks", "record_a", "record_b")
_RESULT_COLUMNS = ("arena", "record_id", "platform", "group_id", "distance")


def merge_greedily(records: DataFrame, below: float) -> DataFrame:
    """Group records within each ``arena``, a string key for a set that no close pair crosses.

    Pairs closer than ``below`` are processed by distance, smaller id, then larger id. A pair merges
    its two groups if they share no platform. A record may appear in several arenas. Returns
    ``arena``, ``record_id``, ``platform``, ``group_id`` (the group's smallest id) and the
    ``distance`` of the group's last merge, which is null for an unmerged record.
    """
    max_rows = COMPONENT_ROWS.of(records)
    results = AppendOnlyCheckpoint(records.sparkSession)
    active = records.select(
        "arena",
        "record_id",
        "platform",
        "embedding",
        col("record_id").alias("group_id"),
        array("platform").alias("taken"),
        lit(None).cast("double").alias("distance"),
    )
    if (large := find_hot_groups(active, ["arena"], max_rows)) is None:
        return _merge_locally(active, below)
    state = RollingCheckpoint()
    small = active.join(large, "arena", "anti")
    active = state.keep(_group_duplicates(active.join(large, "arena", "semi")))
    while large is not None:
        band_merged = state.keep(_merge_next_band(active, large, below))
        merged = state.keep(_merge_mutual_nearest(band_merged, below))
        finished = results.add(merged.filter("not has_choice").select(*_RESULT_COLUMNS))
        active = merged.filter("has_choice").drop("has_choice")
        large = find_hot_groups(active, ["arena"], max_rows)
    return _merge_locally(small.unionByName(active), below).unionByName(finished)


def _merge_locally(records: DataFrame, below: float) -> DataFrame:
    def merge_arenas(part: Part, arenas: list[slice]) -> dict:
        group_ids = part.values("group_id").copy()
        distances = part.values("distance").copy()
        masks = _to_bitmasks(part.table["taken"].to_pylist())
        for rows in (arena for arena in arenas if arena.stop - arena.start > 1):
            groups, first_idx, inverse = np.unique(
                group_ids[rows], return_index=True, return_inverse=True
            )
            ticks = pairwise_distance_ticks(part.unit[rows], part.unit[rows])
            is_close = np.triu(ticks < to_ticks(below), 1)
            order = np.argsort(ticks[is_close], kind="stable")
            pairs = inverse[np.argwhere(is_close)[order]]
            roots, merge_dists = _merge_ordered_pairs(
                pairs, ticks[is_close][order], masks[rows][first_idx]
            )
            group_ids[rows] = groups[roots[inverse]]
            distances[rows] = np.where(
                np.isnan(merge_dists[inverse]), distances[rows], merge_dists[inverse]
            )
        updates = {
            "group_id": group_ids,
            "distance": pa.array(distances, from_pandas=True),
        }
        return {name: part.table[name] for name in _RESULT_COLUMNS} | updates

    key_type = id_type(records)
    schema = f"arena string, record_id {key_type}, platform string, group_id {key_type}, distance double"
    return map_components(records, merge_arenas, schema, keys=("arena",))


def _to_bitmasks(taken: Sequence[list[str]]) -> np.ndarray:
    """Encode each set of platforms as a bitmask with one bit per platform."""
    bits = {platform: 1 << i for i, platform in enumerate(set().union(*taken))}
    masks = [sum(bits[platform] for platform in platforms) for platforms in taken]
    return np.array(masks, np.int64 if len(bits) < 64 else object)


def _merge_ordered_pairs(
    pairs: np.ndarray, ticks: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily merge pairs of group indices in the given order.

    Returns each group's root (the smallest index in its merged group) and the distance of that
    group's last merge, or NaN. Pairs that can no longer merge are filtered out in batches.
    """
    roots = np.arange(len(masks))
    merge_dists = np.full(len(masks), np.nan)
    members = {}
    for start in range(0, len(pairs), PAIRS_PER_BATCH):
        pair_masks = masks[roots[pairs[start : start + PAIRS_PER_BATCH]]]
        for pair_idx in start + np.flatnonzero(
            (pair_masks[:, 0] & pair_masks[:, 1]) == 0
        ):
            root, child = sorted(roots[pairs[pair_idx]].tolist())
            if not masks[root] & masks[child]:
                masks[root] |= masks[child]
                child_members = members.pop(child, [child])
                members.setdefault(root, [root]).extend(child_members)
                roots[child_members], merge_dists[root] = (
                    root,
                    ticks[pair_idx] / TICKS_PER_UNIT,
                )
    return roots, merge_dists[roots]


def _merge_next_band(records: DataFrame, large: DataFrame, below: float) -> DataFrame:
    """Greedily merge the closest mergeable pairs in each of the ``large`` arenas.

    Each tile emits its closest pairs up to a quota. The band ends at the earliest cutoff of any
    truncated tile.
    """

    def find_candidates(tile: Tile) -> Iterator[dict]:
        left = tile.left
        right = tile.right
        quota = tile.left.values("share")[0]
        masks = _to_bitmasks(
            left.table["taken"].to_pylist() + right.table["taken"].to_pylist()
        )
        ticks = pairwise_distance_ticks(left.unit, right.unit)
        eligible = ((masks[: len(left), None] & masks[len(left) :]) == 0) & (
            ticks < to_ticks(below)
        )
        eligible = np.triu(eligible, 1) if tile.mirrored else eligible
        if truncated := np.count_nonzero(eligible) > quota:
            eligible &= ticks <= np.partition(ticks[eligible], quota)[quota]
        left_idx, right_idx = np.nonzero(eligible)
        pair_ids = (
            left.values("record_id")[left_idx],
            right.values("record_id")[right_idx],
        )
        sort_keys = dict(
            zip(
                _PAIR_ORDER,
                (ticks[eligible], np.minimum(*pair_ids), np.maximum(*pair_ids)),
            )
        )
        top_idx = np.lexsort([sort_keys[name] for name in reversed(_PAIR_ORDER)])[
            :quota
        ]
        sides = (("one", left, left_idx[top_idx]), ("other", right, right_idx[top_idx]))
        yield (
            {"arena": pa.repeat(left.table["arena"][0], len(top_idx))}
            | {name: values[top_idx] for name, values in sort_keys.items()}
            | {side: part.table["group_id"].take(rows) for side, part, rows in sides}
            | {
                f"{side}_taken": part.table["taken"].take(rows)
                for side, part, rows in sides
            }
            | {"is_last": truncated & (np.arange(len(top_idx)) == quota - 1)}
        )

    def merge_band(band: pa.Table) -> pa.Table:
        band = band.sort_by([(name, "ascending") for name in _PAIR_ORDER])
        band = band[: 1 + np.flatnonzero(band["is_last"]).min(initial=len(band))]
        group_ids = np.concatenate([band["one"].to_numpy(), band["other"].to_numpy()])
        groups, first_idx, inverse = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        platforms = pa.chunked_array(
            band["one_taken"].chunks + band["other_taken"].chunks
        ).take(first_idx)
        ticks = band["ticks"].to_numpy()
        masks = _to_bitmasks(platforms.to_pylist())
        roots, merge_dists = _merge_ordered_pairs(
            inverse.reshape(2, -1).T, ticks, masks
        )
        columns = {"group_id": groups, "united": groups[roots], "last": merge_dists}
        arena = pa.repeat(band["arena"][0], len(groups))
        return pa.table({"arena": arena} | columns).filter(~np.isnan(merge_dists))

    key_type = id_type(records)
    part_rows = COMPONENT_ROWS.of(records) // 2
    num_parts = ceil(col("size") / part_rows)
    tile_quota = ceil(2 * TASK_ROWS.of(records) / (num_parts * (num_parts + 1))).alias(
        "share"
    )
    hot_records = records.join(large, "arena").select(
        "arena", "record_id", "embedding", "group_id", "taken", tile_quota
    )
    pair_schema = f"""ticks bigint, record_a {key_type}, record_b {key_type}, one {key_type}, other {key_type},
        one_taken array<string>, other_taken array<string>, is_last boolean"""
    merges = (
        Tiling.among_in_blocks(hot_records, "arena", part_rows)
        .map(find_candidates, f"arena string, {pair_schema}")
        .groupBy("arena")
        .applyInArrow(
            merge_band,
            f"arena string, group_id {key_type}, united {key_type}, last double",
        )
    )
    updates = {
        "group_id": coalesce("united", "group_id"),
        "distance": coalesce("last", "distance"),
    }
    group_platforms = collect_list("platform").over(
        Window.partitionBy("arena", "group_id")
    )
    updated = records.join(merges, ["arena", "group_id"], "left").withColumns(updates)
    return updated.withColumn("taken", group_platforms).drop("united", "last")


def _group_duplicates(records: DataFrame) -> DataFrame:
    """Group records with the same direction, whose ties would otherwise resolve one pair per step.

    Their pairs sort first and in id order, which puts each platform's n-th record into the n-th
    group, provided that no record with a different direction is also at distance 0.
    """
    rounded = transform(
        "direction", lambda value: rint(value * 10**DUPLICATE_DECIMALS).cast("int")
    )
    quantized = spill(
        records.withColumn("direction", unit_vector("embedding")).withColumn(
            "direction", rounded
        )
    )
    representatives = spill(
        quantized.groupBy("direction").agg(
            F.min("record_id").alias("record_id"),
            min_by("embedding", "record_id").alias("embedding"),
        )
    )
    ambiguous_ids = spanning_links(representatives, DUPLICATE_MARGIN).select(
        explode(array("record_a", "record_b")).alias("record_id")
    )
    isolated = representatives.join(ambiguous_ids, "record_id", "anti").selectExpr(
        "direction", "record_id sample"
    )
    labelled = quantized.join(isolated, "direction", "left").drop("direction")
    labelled = spill(labelled.withColumn("sample", coalesce("sample", "record_id")))
    ordered_groups = OrderedGroups.of(
        labelled, ["arena", "sample", "platform"], ["record_id"]
    )
    group_window = Window.partitionBy("arena", "sample", "turn")
    updates = {
        "group_id": F.min("record_id").over(group_window),
        "taken": collect_list("platform").over(group_window),
        "distance": when(count("*").over(group_window) > 1, 0.0),
    }
    numbered = ordered_groups.with_running_total("turn", lit(1)).rows()
    return numbered.withColumns(updates).drop("sample", "turn")


def _merge_mutual_nearest(records: DataFrame, below: float) -> DataFrame:
    """Merge mutually nearest compatible groups; ``has_choice`` is false for finished groups."""

    def find_candidates(tile: Tile) -> Iterator[dict]:
        for queries, base in tile.both_ways():
            base_parts = base.split("taken")
            for query_platforms, query_part in queries.split("taken").items():
                for base_platforms, base_part in base_parts.items():
                    if set(query_platforms.split("\0")).isdisjoint(
                        base_platforms.split("\0")
                    ):
                        yield _find_closest_pairs(query_part, base_part, below)

    key_type = id_type(records)
    group_keys = ["arena", "group_id"]
    encoded = records.withColumn("taken", array_join(sort_array("taken"), "\0"))
    encoded = encoded.drop("platform", "distance")
    pair_schema = f"ticks bigint, record_a {key_type}, record_b {key_type}"
    nearest_pairs = (
        Tiling.among_in_blocks(encoded, "arena", COMPONENT_ROWS.of(records))
        .map(find_candidates, f"arena string, group_id {key_type}, {pair_schema}")
        .groupBy(*group_keys)
        .agg(F.min(struct(*_PAIR_ORDER)).alias("choice"))
    )
    joined = records.join(nearest_pairs, group_keys, "left")
    has_choice = col("choice").isNotNull()
    # At most two groups share a nearest pair; a group without one gets its own window partition.
    pair_window = Window.partitionBy(
        "arena", "choice", when(~has_choice, col("group_id"))
    )
    is_mutual = count("*").over(pair_window) > size("taken")
    return joined.withColumns(
        {
            "distance": when(is_mutual, col("choice.ticks") / TICKS_PER_UNIT).otherwise(
                col("distance")
            ),
            "taken": collect_list("platform").over(pair_window),
            "group_id": F.min("group_id").over(pair_window),
            "has_choice": has_choice,
        }
    ).drop("choice")


def _find_closest_pairs(queries: Part, base: Part, below: float) -> dict:
    ticks, positions = (
        column[:, 0] for column in find_nearest_rows(queries.unit, base.unit, 1)
    )
    is_close = ticks < to_ticks(below)
    pair_ids = (
        queries.values("record_id")[is_close],
        base.values("record_id")[positions[is_close]],
    )
    return {name: queries.values(name)[is_close] for name in ("arena", "group_id")} | {
        "ticks": ticks[is_close],
        "record_a": np.minimum(*pair_ids),
        "record_b": np.maximum(*pair_ids),
    }
