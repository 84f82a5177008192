"""Test lookups, stored master records, fuzzy alias matching and the vector index."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from samefolk.functions.identity import master_id
from samefolk.limits import TILE_ROWS
from samefolk.matching import incremental, queries
from samefolk.matching.index import INDEX_TABLE, VectorIndex
from samefolk.matching.records import read_records
from samefolk.operators.neighbours import Search
from samefolk.sources.warehouse import Warehouse
from tests.awkward_tables import START
from tests.brute_force import levenshtein
from tests.support import (
    Records,
    assert_same_rows,
    parametrize_inputs,
    read_rows,
    to_tuples,
    write_tables,
)

with_all_inputs = parametrize_inputs("sample", "awkward", "empty", "tight")

ORDERED_POSTS_SQL = """FROM activity WHERE alias IS NOT NULL ORDER BY date NULLS FIRST,
    post NULLS FIRST, likes NULLS FIRST, shares NULLS FIRST, comments NULLS FIRST"""

# Synthetic profiles with embeddings at angles from 0 to 90 degrees.
ANGLED_RECORDS = [
    ("Facebook", "AdaL", 1, 0),
    ("Twitter", "ada_t", 24, 7),
    ("Twitter", "ada_t2", 12, 5),
    ("Facebook", "ada_f2", 15, 8),
    ("LinkedIn", "ada_li", 4, 3),
    ("GitHub", "bob_gh", 3, 4),
    ("Instagram", "bob_ig", 0, 1),
    ("GitHub", "adal_without_direction", 0, 0),
]


@pytest.fixture(scope="module")
def fan(tmp_path_factory):
    vectors = [
        (record_id, platform, alias, "b", "e", "r", "c", [x, y] + [0] * 62, START)
        for record_id, (platform, alias, x, y) in enumerate(ANGLED_RECORDS)
    ]
    activity = [
        ("Twitter", "ada_t", post, 1, 2, 3, START) for post in ("two", "one", "one")
    ]
    tables = {"profile_vectors": vectors, "activity": activity}
    return write_tables(tmp_path_factory.mktemp("fan"), tables)


def test_merge_new_records_is_idempotent(spark, awkward, warehouse):
    records = read_records(spark, awkward).withColumn("master_id", master_id())
    existing = records.filter("platform != 'GitHub'")
    new = records.filter("platform = 'GitHub'")
    warehouse.replace(
        incremental.GRADES_TABLE,
        incremental.build_initial_masters(existing, "master_id"),
    )
    expected = to_tuples(incremental.build_initial_masters(records, "master_id"))
    for _ in range(2):
        assert_same_rows(
            incremental.merge_new_records(warehouse, existing, new), expected
        )


@parametrize_inputs("sample", "awkward", "empty")
def test_fuzzy_alias_matches(spark, folder):
    names = {
        (row["platform"], row["alias"]): regex.sub(
            r"[^\p{L}\p{N}]", "", row["alias"].lower()
        )
        for row in read_rows(folder, "profiles")
        if row["alias"] is not None
    }
    expected = [
        (*a, *b, edit_distance)
        for a, b in combinations(
            sorted(key for key in names if len(names[key]) >= 6), 2
        )
        if a[0] != b[0] and (edit_distance := levenshtein(names[a], names[b])) <= 2
    ]
    assert_same_rows(queries.fuzzy_alias_matches(spark, folder), expected)


@with_all_inputs
def test_approximate_search_has_correct_distances_and_high_recall(spark, folder):
    records = Records(folder)
    results = defaultdict(list)
    for query, neighbour, rank, distance in to_tuples(
        queries.approx_vector_search(spark, folder)
    ):
        assert query != neighbour and distance == pytest.approx(
            records.between(query, neighbour)
        )
        results[query].append((distance, neighbour, rank))
    hits = []
    for i, query in enumerate(records.ids):
        assert [row[2] for row in sorted(results[query])] == [1, 2, 3, 4, 5][
            : len(results[query])
        ]
        candidates = zip(records.distance[i], records.ids)
        nearest = sorted(pair for pair in candidates if pair[1] != query)
        returned_ids = {row[1] for row in results[query]}
        assert len(returned_ids) == len(results[query])
        hits += [
            record_id in returned_ids
            for distance, record_id in nearest[:5]
            if distance < 0.3
        ]
    assert sum(hits) >= 0.9 * len(hits)


def test_stored_index_has_high_recall_at_target_distance(spark, warehouse):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1_500, 64, 2))).Q.transpose(
        2, 0, 1
    )
    query_vectors = 0.7 * base + np.sqrt(1 - 0.7**2) * orthogonal
    schema = "record_id long, embedding array<double>"
    base_df, query_df = (
        spark.createDataFrame([*enumerate(rows.tolist())], schema)
        for rows in (base, query_vectors)
    )
    VectorIndex.build(base_df, warehouse)
    matches = VectorIndex.load(warehouse).search(query_df, Search(k=2))
    assert matches.count() == matches.select("record_id", "match_id").distinct().count()
    assert matches.filter(col("record_id") == col("match_id")).count() >= 0.94 * len(
        base
    )


def test_index_is_rebuilt_only_when_records_change(spark, sample, warehouse, tmp_path):
    records = read_records(spark, sample).select("record_id", "embedding")
    VectorIndex.stored_for(records, warehouse)
    reopened_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "later_run")
    VectorIndex.stored_for(records.repartition(3), reopened_warehouse)
    assert reopened_warehouse.versions(INDEX_TABLE).numbers() == [0]
    assert (
        VectorIndex.stored_for(records.limit(9), reopened_warehouse).entries.count()
        == 9
    )
