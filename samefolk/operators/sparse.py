"""An exact cosine similarity join for sparse unit vectors, such as weighted bags of words.

Candidates are generated by prefix filtering. A vector's *prefix* is its highest-weighted terms,
just enough to approximate its direction within half the allowed angular margin. Prefixes that
share no term are orthogonal, so their vectors cannot be close. Vectors are therefore blocked only
on their few prefix terms, while all terms contribute to the score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    count,
    explode,
    lit,
    pmod,
    size,
    transform,
)

from samefolk.functions.matrices import TICKS_PER_UNIT, to_ticks
from samefolk.limits import TILE_ROWS
from samefolk.operators.neighbours import id_type, keep_nearest
from samefolk.operators.tiles import Part, Tile, Tiling
from samefolk.sources.scratch import checkpoint

TERMS_PER_BATCH = 4_096
ROUNDING_MARGIN = 1e-6
# Prefix terms are hashed to one block per this many vectors, to avoid kernel calls on tiny groups.
VECTORS_PER_BLOCK = 16
# A sparse vector spans far more columns than a dense one, so fewer fit in a tile.
WIDTH_FACTOR = 64
# Size of one term and its weight.
TERM_BYTES = 16


def find_nearest_on_other_platforms(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find each vector's nearest neighbour on every other platform, if closer than ``threshold``.

    ``threshold`` is a cosine distance and must be less than 1. ``vectors`` has ``record_id``,
    ``platform``, and parallel arrays of 64-bit ``terms`` and L2-normalised ``weights``; terms
    unique to one vector may be omitted. Ids need only be unique within a platform, and ties go to
    the smaller id.
    Output columns: ``platform``, ``record_id``, ``match_platform``, ``match_id`` and ``distance``.
    """

    def kernel(tile: Tile) -> Iterator[dict]:
        ticks = to_ticks(1.0 - _compute_cosines(tile))
        for (queries, base), distances in zip(tile.both_ways(), (ticks, ticks.T)):
            query_platforms = queries.values("platform")
            base_platforms = base.values("platform")
            for platform in {*base_platforms}:
                columns = np.flatnonzero(base_platforms == platform)
                nearest = columns[distances[:, columns].argmin(axis=1)]
                min_ticks = distances[np.arange(len(queries)), nearest]
                is_match = (min_ticks < to_ticks(threshold)) & (
                    query_platforms != platform
                )
                yield {
                    "platform": query_platforms[is_match],
                    "record_id": queries.values("record_id")[is_match],
                    "match_platform": base_platforms[nearest[is_match]],
                    "match_id": base.values("record_id")[nearest[is_match]],
                    "distance": min_ticks[is_match] / TICKS_PER_UNIT,
                }

    with_prefix = checkpoint(
        vectors.withColumn("head", _select_prefix_terms(threshold))
    )
    replicated_terms = F.sum(size("head").cast("bigint") * size("terms"))
    num_vectors, num_terms = with_prefix.agg(count("*"), replicated_terms).first()
    num_blocks = num_vectors // VECTORS_PER_BLOCK + 1
    block_ids = array_distinct(
        transform("head", lambda term: pmod(term, lit(num_blocks)))
    )
    blocked = with_prefix.withColumn("block", explode(block_ids)).drop("head")
    key_type = id_type(vectors)
    part_rows = math.ceil(TILE_ROWS.of(vectors) / WIDTH_FACTOR)
    candidates = Tiling.among_in_blocks(
        blocked, "block", part_rows, (num_terms or 0) * TERM_BYTES
    ).map(
        kernel,
        f"platform string, record_id {key_type}, match_platform string, match_id {key_type}, distance double",
    )
    return keep_nearest(candidates, ["platform", "record_id", "match_platform"]).drop(
        "rank"
    )


def _select_prefix_terms(threshold: float) -> Column:
    max_suffix_mass = math.sin(math.asin(1.0 - threshold) / 2) ** 2 - ROUNDING_MARGIN

    @arrow_udf("array<bigint>")
    def extract_prefix(terms: pa.Array, weights: pa.Array) -> pa.Array:
        row_indices = np.asarray(pc.list_parent_indices(terms))
        mass = np.square(weights.flatten())
        ascending_order = np.lexsort((mass, row_indices))
        cumulative_mass = np.cumulative_sum(mass[ascending_order], include_initial=True)
        in_prefix = (
            cumulative_mass[1:]
            - cumulative_mass[np.searchsorted(row_indices, row_indices)]
            > max_suffix_mass
        )
        offsets = np.searchsorted(
            row_indices[in_prefix], np.arange(len(terms) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, terms.flatten().take(ascending_order[in_prefix])
        )

    return extract_prefix("terms", "weights")


def _entries(part: Part) -> tuple[np.ndarray, ...]:
    terms = part.table["terms"].combine_chunks()
    weights = part.table["weights"].combine_chunks()
    columns = pc.list_parent_indices(terms), terms.flatten(), weights.flatten()
    return tuple(map(np.asarray, columns))


def _compute_cosines(tile: Tile) -> np.ndarray:
    """Compute cosine similarities as dense products over terms shared by vectors in the tile."""
    sides = [_entries(part) for part, _ in tile.both_ways()]
    terms, counts = np.unique(
        np.concatenate([side[1] for side in sides]), return_counts=True
    )
    shared_terms = terms[counts > 1]
    cosines = np.zeros((len(tile.left), len(tile.right)))
    for start in range(0, len(shared_terms), TERMS_PER_BATCH):
        batch_terms = shared_terms[start : start + TERMS_PER_BATCH]
        matrices = []
        for (row, term, weight), num_rows in zip(sides, cosines.shape):
            column = np.searchsorted(batch_terms, term)
            in_batch = batch_terms.take(column, mode="clip") == term
            matrices.append(np.zeros((num_rows, len(batch_terms))))
            matrices[-1][row[in_batch], column[in_batch]] = weight[in_batch]
        cosines += matrices[0] @ matrices[-1].T
    return cosines
