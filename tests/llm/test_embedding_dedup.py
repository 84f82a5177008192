"""Tests for sorted-neighborhood deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from samefolk.limits import COMPONENT_ROWS
from samefolk.llm.embedding_dedup import SortedNeighborhoodConfig, find_near_duplicates
from samefolk.sources.literals import literal_table
from tests.llm.support import CONFLICTING_COLUMNS, bag, find_component_ids
from tests.support import settings


def table(spark, rows):
    vectors_df = literal_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    return vectors_df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def brute_force_dedup(rows):
    def normalize(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not all(map(math.isfinite, vector))
        ):
            return None
        return np.array(vector) / math.hypot(*vector) if any(vector) else None

    unit_vectors = [normalize(vector, label) for _, vector, label in rows]
    blocking_keys = [
        None if u is None else (row[2], len(u)) for row, u in zip(rows, unit_vectors)
    ]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    for key in set(blocking_keys) - {None}:
        indices = [
            index for index, row_key in enumerate(blocking_keys) if row_key == key
        ]
        matrix = np.array([unit_vectors[index] for index in indices])
        adjacency[np.ix_(indices, indices)] = matrix @ matrix.T >= 0.98
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    component_ids = find_component_ids(ids, adjacency.tolist())
    return [
        (i, int(n), root, i == root)
        for i, n, root in zip(ids, adjacency.sum(1), component_ids)
    ]


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    chain = [
        [math.cos(step / 7), math.sin(step / 7)] + [0.0] * 14 for step in range(25)
    ]
    vectors = [
        *centroids.tolist(),
        *(centroids + rng.normal(size=(40, 16)) * 0.2).tolist(),
        *(centroids[0] + rng.normal(size=(150, 16)) * 0.12).tolist(),
        *(
            centroids[1] + rng.normal(size=(90, 16)) * rng.uniform(0, 0.15, (90, 1))
        ).tolist(),
        *[centroids[2].tolist()] * 60,
        *chain,
        *[None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] + [1.0] * 15]
        * 2,
        *([scale, scale] for scale in (1.0, 1e200, 1e-200, -1.0)),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector, 1) for vec_id, vector in zip(ids, vectors)]
    rows += [
        (900, chain[0], 2),
        (901, chain[0], None),
        (902, chain[0], None),
        (None, chain[0], 1),
        rows[5],
    ]
    with settings(spark, {COMPONENT_ROWS.setting: "40"}):
        actual = find_near_duplicates(
            table(spark, rows), passes=SortedNeighborhoodConfig(window=40)
        ).collect()
    assert bag(actual) == bag(brute_force_dedup(rows))


def test_small_window_achieves_90_percent_recall(spark):
    rng, num_pairs = np.random.default_rng(2), 3_000
    originals, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[
        0
    ].transpose(2, 0, 1)
    duplicates = 0.981 * originals + math.sqrt(1 - 0.981**2) * orthogonal
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([originals, duplicates]).tolist())
    ]
    config = SortedNeighborhoodConfig(window=2)
    dropped_df = find_near_duplicates(
        table(spark, rows), passes=config, count=False
    ).filter("NOT kept")
    dropped = dropped_df.collect()
    assert all(row.component_id == row.vec_id - num_pairs for row in dropped)
    assert len(dropped) / num_pairs >= max(
        0.9, config.recall(0.981, 2 * num_pairs) - 0.02
    )
    assert SortedNeighborhoodConfig().recall(0.98, 10**9) >= 0.9


def test_star_shaped_cluster_forms_single_component(spark):
    rng = np.random.default_rng(3)
    num_duplicates = 20_000
    basis = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    orthogonal = rng.normal(size=(num_duplicates, 63)) @ basis[1:]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cluster = np.vstack(
        [basis[0], 0.981 * basis[0] + math.sqrt(1 - 0.981**2) * orthogonal]
    )
    vectors = np.vstack([cluster, rng.normal(size=(2 * num_duplicates, 64))])
    arrow_table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )
    actual = find_near_duplicates(
        spark.createDataFrame(arrow_table).withColumn("label", lit(0))
    )
    actual = sorted(map(tuple, actual.collect()))
    assert sum(row[2] != 0 for row in actual[: len(cluster)]) == 0
    match_counts = np.concatenate(
        [(chunk @ cluster.T >= 0.98).sum(1) for chunk in np.array_split(cluster, 80)]
    )
    assert actual[: len(cluster)] == [
        (i, n - 1, 0, i == 0) for i, n in enumerate(match_counts)
    ]
    assert actual[len(cluster) :] == [
        (i, 0, i, True) for i in range(len(cluster), len(vectors))
    ]


def test_multiple_dense_clusters_match_brute_force_across_blocks_and_tiles(spark):
    rng = np.random.default_rng(4)
    centroids = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    vectors = np.repeat(centroids, 600, axis=0) + rng.normal(size=(1_200, 32)) * 0.036
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors.tolist())]
    rows += rows[:20]
    with settings(spark, {COMPONENT_ROWS.setting: "64"}):
        actual = find_near_duplicates(
            table(spark, rows), passes=SortedNeighborhoodConfig(window=4)
        ).collect()
    assert bag(actual) == bag(brute_force_dedup(rows))


def test_diffuse_cluster_without_common_original_meets_minimum_recall(spark):
    rng, num_pairs = np.random.default_rng(5), 3_000
    originals, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 255, 2)))[
        0
    ].transpose(2, 0, 1)
    duplicates = 0.81 * originals + math.sqrt(1 - 0.81**2) * orthogonal
    # The shared first coordinate gives a cosine similarity of ~0.9 across pairs and 0.981 within each.
    vectors = np.insert(np.vstack([originals, duplicates]), 0, 3.0, axis=1)
    arrow_table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )
    labelled_df = spark.createDataFrame(arrow_table).withColumn("label", lit(0))
    config = SortedNeighborhoodConfig(window=2)
    dropped = (
        find_near_duplicates(labelled_df, passes=config, count=False)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.vec_id - num_pairs for row in dropped)
    assert len(dropped) / num_pairs >= config.recall(0.98) >= 0.93


def test_empty_input_has_no_duplicates(spark):
    result_df = find_near_duplicates(table(spark, []))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
