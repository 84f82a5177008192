"""Near-duplicate detection for embeddings using a multi-pass sorted neighborhood search.

Each pass sorts the vectors by a random-hyperplane signature, which tends to place similar vectors
next to each other, and compares them within a sliding window. Verified pairs from all passes are
merged into connected components. Ranges of the sort order that are too dense for the window are
merged into dense components, each of which gets an exact search. Except for dense components and
large, loosely connected ones, the cost is linear in the number of vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from samefolk.limits import COMPONENT_ROWS
from samefolk.llm.batches import to_list_array, iter_key_runs
from samefolk.llm.frames import hash128, join_lookup, with_rank
from samefolk.operators.components import connected_components, find_roots
from samefolk.sources.scratch import AppendOnlyCheckpoint, RollingCheckpoint, spill

KEY_BITS = 64
STRIP_ROWS = 256

# Vectors sharing a signature prefix of this length are always compared, regardless of bucket size.
PREFIX_BITS = 24

LINK_SCHEMA = "record_a bigint, record_b bigint"

# The vectors are shuffled once per pass, so this bounds the shuffle files in use at a time.
PASSES_PER_WAVE = 2


@dataclass(frozen=True)
class SortedNeighborhoodConfig:
    """Number of sort passes, sliding window size and random seed for the search."""

    count: int = 12
    window: int = 256
    seed: int = 0

    def recall(self, cosine: float, num_rows: float = math.inf) -> float:
        """Return a lower bound on recall at this cosine similarity, for any data distribution.

        With ``num_rows``, return an estimate for that many uniformly distributed vectors per label.
        """
        shared_bits = min(math.log2(max(num_rows / self.window, 1)), PREFIX_BITS)
        return 1 - (1 - (1 - math.acos(cosine) / math.pi) ** shared_bits) ** self.count


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    passes: SortedNeighborhoodConfig = SortedNeighborhoodConfig(),
    count: bool = True,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if they have the same non-null ``label`` and ``embedding`` length, and a
    cosine similarity of at least ``min_cosine`` in double precision. Vectors that are null, empty
    or zero, or contain a null or non-finite value, are never linked. ``component_id`` is the
    minimum non-null id in the connected component, and ``kept`` marks the rows with that id.
    Duplicate rows count as separate vectors and link to each other. Other columns are dropped, and
    empty input produces empty output.

    A window covers only part of a large component, so dense components get an exact search for
    more links, and ``n_links`` is then counted exactly within each component. Both steps are
    quadratic for a large, loosely connected component. ``count=False`` omits ``n_links`` without
    changing the components.
    """
    key = when(_has_valid_label_and_embedding(), hash128("label", "embedding")).alias(
        "key"
    )
    grouped = (
        vectors.select("vec_id", "label", "embedding", key)
        .dropna(subset="key")
        .groupBy("key")
    )
    deduplicated = grouped.agg(
        first(hash128("label", size("embedding"))).alias("stratum"),
        first("embedding").alias("embedding"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("first_id"),
    )
    points = spill(deduplicated.withColumn("record_id", monotonically_increasing_id()))
    members = spill(
        points.join(_find_components(points, min_cosine, passes), "record_id")
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("first_id"))
    labeled = join_lookup(members.select("key", "component"), col("component"), min_ids)
    partial_stats = points.select("key", "first_id", "weight").unionByName(
        labeled, allowMissingColumns=True
    )
    agg_exprs = [F.min("first_id").alias("component_id")]
    if count:
        partial_stats = partial_stats.unionByName(
            _compute_neighbor_weights(members, min_cosine), allowMissingColumns=True
        )
        agg_exprs.insert(
            0, (coalesce(F.sum("reach"), F.sum("weight")) - 1).alias("n_links")
        )
    stats_by_key = partial_stats.groupBy("key").agg(*agg_exprs)
    result = join_lookup(vectors.select("vec_id", key), col("key"), stats_by_key)
    result = result.withColumn("component_id", coalesce("component_id", "vec_id")).drop(
        "key"
    )
    result = result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    return result.fillna({"n_links": 0}) if count else result


def _has_valid_label_and_embedding() -> Column:
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return col("label").isNotNull() & all_finite & exists("embedding", lambda x: x != 0)


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors of equal length, rescaling first to avoid overflow."""
    matrix = np.asarray(pc.list_flatten(embeddings), float).reshape(len(embeddings), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sort_keys(passes: SortedNeighborhoodConfig) -> Column:
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        signatures = np.empty((len(dims), passes.count), np.int64)
        for dim in np.unique(dims):
            hyperplanes = np.random.default_rng(passes.seed).normal(
                size=(passes.count, dim, KEY_BITS)
            )
            unit_vectors = _normalize_embeddings(embeddings.filter(dims == dim))
            for pass_index, normals in enumerate(hyperplanes):
                signatures[dims == dim, pass_index] = np.packbits(
                    unit_vectors @ normals > 0
                ).view(">i8")
        return to_list_array(signatures.ravel(), [passes.count] * len(dims)).cast(
            pa.list_(pa.int64())
        )

    return arrow_udf(compute_signatures, "array<bigint>")("embedding")


def _find_components(
    points: DataFrame, min_cosine: float, passes: SortedNeighborhoodConfig
) -> DataFrame:
    """Return the connected ``component`` of each linked ``record_id``."""
    links = _find_window_links(points, min_cosine, passes)
    components = connected_components(
        links.filter("verified").drop("verified").distinct()
    )
    if links.filter("NOT verified").isEmpty():
        return components
    components = spill(components)
    verified_links = components.filter("record_id != component").toDF(
        "record_a", "record_b"
    )
    dense_components = connected_components(
        verified_links.union(links.filter("NOT verified").drop("verified"))
    )
    dense_points = points.join(dense_components, "record_id").join(
        components.withColumnRenamed("component", "group"), "record_id", "left"
    )
    return connected_components(
        verified_links.union(
            _link_dense_components(dense_points, min_cosine)
        ).distinct()
    )


def _find_window_links(
    points: DataFrame, min_cosine: float, passes: SortedNeighborhoodConfig
) -> DataFrame:
    """Return the links found by the sliding window across all passes.

    ``verified`` links span the similar pairs. The rest connect dense ranges, similar or not.
    """
    checkpoint = RollingCheckpoint()
    signatures = _sort_keys(passes).alias("codes")
    hashed = checkpoint.keep(points.select("record_id", "stratum", "key", signatures))
    exploded = hashed.select("*", posexplode("codes").alias("turn", "code")).drop(
        "codes"
    )
    # Break ties between equal signatures differently in each pass.
    exploded = exploded.withColumn("key", xxhash64("turn", "key"))
    ranked = with_rank(exploded, "turn", ("stratum", "code", "key"), "rank")
    prefix = shiftright("code", KEY_BITS - PREFIX_BITS).cast("int").alias("prefix")
    ranks = collect_list(struct("turn", "rank", prefix))
    ranks_by_record = ranked.groupBy("record_id").agg(ranks.alias("places"))
    vectors = points.select("record_id", "stratum", "embedding")
    ranked_vectors = checkpoint.keep(vectors.join(ranks_by_record, "record_id"))

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        ids = block["record_id"].to_numpy()
        similar_links = _build_spanning_forest(
            ids, _iter_similar_pairs_in_window(block, min_cosine, passes.window)
        )
        dense_links = _build_spanning_forest(
            ids, _iter_dense_window_neighbors(block, min_cosine, passes.window)
        )
        verified = np.repeat([True, False], [len(similar_links), len(dense_links)])
        return pa.concat_tables([similar_links, dense_links]).append_column(
            "verified", pa.array(verified)
        )

    # Each block overlaps the next by one window, so no window is truncated at a block boundary.
    block_size = max(COMPONENT_ROWS.of(points), passes.window)
    primary_block = f"rank DIV {block_size}"
    overlap_block = f"(rank - {passes.window}) DIV {block_size}"
    block_ids = expr(
        f"array_distinct(array({primary_block}, greatest({overlap_block}, 0)))"
    )
    link_checkpoint = AppendOnlyCheckpoint(points.sparkSession)
    for first_pass in range(0, passes.count, PASSES_PER_WAVE):
        pass_batch = ranked_vectors.select(
            "record_id", "stratum", "embedding", inline("places")
        )
        pass_batch = pass_batch.filter(
            col("turn").between(first_pass, first_pass + PASSES_PER_WAVE - 1)
        )
        blocks = pass_batch.withColumn("block", explode(block_ids)).groupBy(
            "turn", "block"
        )
        links = link_checkpoint.add(
            blocks.applyInArrow(link_block, f"{LINK_SCHEMA}, verified boolean")
        )
    return links


def _build_spanning_forest(ids: np.ndarray, pairs: Iterator[tuple]) -> pa.Table:
    """Reduce index pairs to at most one link per id, preserving connectivity."""
    roots = find_roots(len(ids), pairs)
    has_parent = roots != np.arange(len(ids))
    return pa.table({"record_a": ids[roots[has_parent]], "record_b": ids[has_parent]})


def _iter_similar_pairs_in_window(
    block: pa.Table, min_cosine: float, window: int
) -> Iterator[tuple]:
    for start, end in iter_key_runs(
        *(field.to_numpy() for field in block["stratum"].flatten())
    ):
        unit_vectors = _normalize_embeddings(block["embedding"][start:end])
        for offset in range(0, len(unit_vectors), STRIP_ROWS):
            similarities = (
                unit_vectors[offset : offset + STRIP_ROWS]
                @ unit_vectors[offset : offset + STRIP_ROWS + window].T
            )
            left, right = np.nonzero(
                np.tril(np.triu(similarities >= min_cosine, 1), window)
            )
            yield left + start + offset, right + start + offset


def _iter_dense_window_neighbors(
    block: pa.Table, min_cosine: float, window: int
) -> Iterator[tuple]:
    """Yield adjacent index pairs within windows too dense to cover all likely matches.

    A window is dense if its endpoints share a signature prefix or could both match the same vector.
    """
    min_endpoint_cosine = math.cos(min(2 * math.acos(min_cosine), math.pi))
    for start, end in iter_key_runs(
        *(field.to_numpy() for field in block["stratum"].flatten())
    ):
        if end - start > window:
            unit_vectors = _normalize_embeddings(block["embedding"][start:end])
            prefixes = block["prefix"].to_numpy()
            is_dense = prefixes[start : end - window] == prefixes[start + window : end]
            is_dense |= (
                np.vecdot(unit_vectors[:-window], unit_vectors[window:])
                >= min_endpoint_cosine
            )
            left = start + np.flatnonzero(np.convolve(is_dense, np.ones(window)))
            yield left, left + 1


def _link_dense_components(dense_points: DataFrame, min_cosine: float) -> DataFrame:
    """Return links that, with each known ``group``, connect all similar pairs in a ``component``.

    The largest group in each dense component is already connected, so its internal pairs are
    skipped and a tightly clustered component needs no comparisons.
    """
    group = coalesce("group", "record_id").alias("group")
    members = spill(
        dense_points.select("component", "key", "embedding", "record_id", group)
    )
    group_sizes = members.groupBy("component", "group").count()
    largest_groups = group_sizes.groupBy("component").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    members = join_lookup(members, col("component"), largest_groups)
    members = members.withColumn("central", col("group") == col("largest.group"))

    def link_tiles(tiles: pa.Table) -> pa.Table:
        pairs = (
            np.add(np.nonzero(matches), [[left_slice.start], [right_slice.start]])
            for left_slice, right_slice, matches in _iter_tile_matches(
                tiles, min_cosine
            )
        )
        return _build_spanning_forest(tiles["record_id"].to_numpy(), pairs)

    return _map_tiles(members.drop("group", "largest"), link_tiles, LINK_SCHEMA)


def _compute_neighbor_weights(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return (``key``, ``reach``) rows that sum to the weight of each member and its neighbors.

    Members within half the threshold angle of the component's pivot all match each other, so they
    are counted without comparison. The rest are compared with their component in bounded tiles.
    """
    pivots = members.filter("record_id = component").selectExpr(
        "component", "embedding AS pivot"
    )
    half_angle_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    is_central = (
        _cosine_similarity("embedding", "pivot")
        .between(half_angle_cosine, 1 + 1e-9)
        .eqNullSafe(True)
    )
    members = join_lookup(members, col("component"), pivots).withColumn(
        "central", is_central
    )
    members = spill(
        members.select("component", "key", "embedding", "weight", "central")
    )
    central_members = members.filter("central").select("component", "key", "weight")
    central_totals = central_members.groupBy("component").agg(
        F.sum("weight").alias("reach")
    )
    central_weights = join_lookup(
        central_members, col("component"), central_totals
    ).select("key", "reach")
    schema = central_weights.schema.simpleString()
    return central_weights.union(
        _map_tiles(
            members,
            lambda tiles: _compute_tile_neighbor_weights(tiles, min_cosine),
            schema,
        )
    )


def _map_tiles(members: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Split pairwise comparisons into bounded tiles and apply ``kernel`` to sorted tile batches.

    Each pair of members in a ``component`` is compared in one tile, unless both are ``central``.
    """
    partition_size = COMPONENT_ROWS.of(members)
    component_stats = members.groupBy("component").agg(
        ceil(count_if("central") / partition_size).alias("inner_parts"),
        ceil(count_if(~col("central")) / partition_size).alias("outer_parts"),
        F.count("*").alias("rows"),
    )
    component_stats = spill(component_stats)

    # Hash-partition the members: central ones get negative partition ids, the rest non-negative.
    num_inner = col("inner_parts")
    num_outer = col("outer_parts")
    key_hash = xxhash64("key")
    partition_id = when(col("central"), -1 - pmod(key_hash, num_inner)).otherwise(
        pmod(key_hash, num_outer)
    )
    paired_partitions = sequence(
        when(col("central"), 0).otherwise(-num_inner), num_outer - 1
    )
    num_tiled_rows = (
        component_stats.filter(num_outer > 0)
        .agg(F.sum(col("rows") * (num_inner + num_outer)))
        .first()[0]
        or 0
    )
    with_stats = join_lookup(members, col("component"), component_stats).filter(
        num_outer > 0
    )
    tiled = with_stats.select(
        *members.columns, partition_id.alias("part"), explode(paired_partitions)
    )
    tiled = tiled.withColumns(
        {"low": least("part", "col"), "high": greatest("part", "col")}
    )
    batch_id = pmod(
        xxhash64("component", "low", "high"), lit(num_tiled_rows // STRIP_ROWS + 1)
    )
    batches = tiled.withColumn("bundle", batch_id).groupBy("bundle")
    sort_order = [(name, "ascending") for name in ("component", "low", "high", "part")]
    return batches.applyInArrow(lambda tiles: kernel(tiles.sort_by(sort_order)), schema)


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(
        dot(left_col, right_col),
        sqrt(dot(left_col, left_col)) * sqrt(dot(right_col, right_col)),
    )


def _iter_tile_matches(tiles: pa.Table, min_cosine: float) -> Iterator[tuple]:
    """Yield (low partition slice, high partition slice, match matrix) for each chunk of a tile."""
    partition_ids = tiles["part"].to_numpy()
    for start, end in iter_key_runs(
        *(tiles[name].to_numpy() for name in ("component", "low", "high"))
    ):
        unit_vectors = _normalize_embeddings(tiles["embedding"][start:end])
        is_diagonal = tiles["low"][start] == tiles["high"][start]
        left_end = np.searchsorted(
            partition_ids[start:end], tiles["low"][start].as_py(), "right"
        )
        right_start = 0 if is_diagonal else left_end
        for chunk_start in range(0, left_end, STRIP_ROWS):
            chunk_end = min(chunk_start + STRIP_ROWS, left_end)
            matches = (
                unit_vectors[chunk_start:chunk_end] @ unit_vectors[right_start:].T
                >= min_cosine
            )
            if is_diagonal:
                np.fill_diagonal(matches[:, chunk_start:], True)
            yield slice(start + chunk_start, start + chunk_end), slice(
                start + right_start, end
            ), matches


def _compute_tile_neighbor_weights(tiles: pa.Table, min_cosine: float) -> pa.Table:
    weights = tiles["weight"].to_numpy()
    neighbor_weights = np.zeros(len(tiles), np.int64)
    for left_slice, right_slice, matches in _iter_tile_matches(tiles, min_cosine):
        neighbor_weights[left_slice] += matches @ weights[right_slice]
        if left_slice.stop <= right_slice.start:
            neighbor_weights[right_slice] += weights[left_slice] @ matches
    return pa.table({"key": tiles["key"], "reach": neighbor_weights})
