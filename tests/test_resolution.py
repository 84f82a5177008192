"""Test graph jobs against sequential reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np

from samefolk.limits import COMPONENT_ROWS, TASK_ROWS
from samefolk.model import ATTRIBUTES, PLATFORMS
from samefolk.operators import greedy
from samefolk.resolution import queries
from tests.awkward_tables import START, perturb_vector
from tests.brute_force import components
from tests.support import (
    Records,
    assert_same_rows,
    parametrize_inputs,
    settings,
    to_tuples,
    write_tables,
)

with_all_inputs = parametrize_inputs("sample", "awkward", "empty", "tight")


def expected_persons(records: Records) -> dict[int, int]:
    return components(
        (pair[1:] for pair in records.pairs(0.2)), range(len(records.ids))
    )


def iter_bfs_layers(records: Records, roots: list[int], threshold: float):
    """Yield (index, hops, previous-layer neighbours) for each newly reached record in BFS order."""
    visited, frontier, hops = set(roots), roots, 0
    while frontier:
        hops += 1
        parents_by_node = {
            node: [
                parent
                for parent in frontier
                if records.distance[node, parent] < threshold
            ]
            for node in range(len(records.ids))
            if node not in visited
        }
        frontier = [node for node, parents in parents_by_node.items() if parents]
        visited.update(frontier)
        yield from ((node, hops, parents_by_node[node]) for node in frontier)


@with_all_inputs
def test_link_paths(spark, folder):
    records = Records(folder)
    ids = records.ids
    root_by_node = expected_persons(records)
    roots = sorted(set(root_by_node.values()))
    expected = [(ids[root], ids[root], 0, None, None) for root in roots] + [
        (
            ids[node],
            ids[root_by_node[node]],
            hops,
            ids[min(parents)],
            records.distance[node, min(parents)],
        )
        for node, hops, parents in iter_bfs_layers(records, roots, 0.2)
    ]
    assert_same_rows(queries.link_paths(spark, folder), expected)


def reference_greedy_merge(records: Records) -> list[tuple]:
    clusters = [[i] for i in range(len(records.ids))]
    for _, a, b in records.pairs(0.3):
        if not {*records.platforms[clusters[a]]} & {*records.platforms[clusters[b]]}:
            for i in (merged := clusters[a] + clusters[b]):
                clusters[i] = merged
    return [
        (row["record_id"], row["platform"], records.ids[min(members)], len(members))
        for row, members in zip(records.rows, clusters)
    ]


@with_all_inputs
def test_one_per_platform_clusters(spark, folder):
    expected = reference_greedy_merge(Records(folder))
    assert_same_rows(queries.one_per_platform_clusters(spark, folder), expected)


def test_greedy_merge_converges_quickly_on_dense_cluster_with_hubs(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(4)
    calls = []
    original_merge = greedy._merge_next_band
    offsets = rng.uniform(0.01, 0.2, (500, 1)) * rng.normal(size=(500, 64))
    vectors = enumerate((rng.normal(size=64) + offsets).tolist())
    rows = [(n, PLATFORMS[n % 5], *[None] * 5, vector, START) for n, vector in vectors]
    folder = write_tables(tmp_path, {"profile_vectors": rows, "profiles": []})
    monkeypatch.setattr(
        greedy,
        "_merge_next_band",
        lambda *args: calls.append(1) or original_merge(*args),
    )
    with settings(spark, {COMPONENT_ROWS.setting: 200, TASK_ROWS.setting: 4_000}):
        actual = queries.one_per_platform_clusters(spark, folder)
    assert_same_rows(actual, reference_greedy_merge(Records(folder)))
    assert 1 < len(calls) <= 4


@with_all_inputs
def test_one_to_one_matching(spark, folder):
    records = Records(folder)
    candidates = []
    used_keys = set()
    expected = []
    for distance, *endpoints in records.pairs(0.3):
        a, b = sorted(
            (records.rows[i] for i in endpoints), key=lambda row: row["platform"]
        )
        candidates.append(
            (distance, a["record_id"], b["record_id"], a["platform"], b["platform"])
        )
    for distance, a, b, platform_a, platform_b in sorted(candidates):
        match_keys = {(a, platform_b), (b, platform_a)}
        if platform_a != platform_b and not match_keys & used_keys:
            used_keys |= match_keys
            expected.append((a, b, platform_a, platform_b, distance))
    assert_same_rows(queries.one_to_one_matching(spark, folder), expected)


@with_all_inputs
def test_split_clusters_have_bounded_diameter_and_cannot_be_merged(spark, folder):
    records = Records(folder)
    groups = defaultdict(list)
    rows = to_tuples(queries.split_chained_clusters(spark, folder))
    persons = [
        (records.ids[i], records.ids[root])
        for i, root in expected_persons(records).items()
    ]
    assert_same_rows([row[:2] for row in rows], persons)
    for record_id, person_id, group_id in rows:
        groups[person_id, group_id].append(records.at[record_id])
    for (_, group_id), members in groups.items():
        assert group_id == records.ids[min(members)]
        assert records.distance[np.ix_(members, members)].max() < 0.3
    for key_a, key_b in combinations(groups, 2):
        if key_a[0] == key_b[0]:
            assert records.distance[np.ix_(groups[key_a], groups[key_b])].max() >= 0.3


@with_all_inputs
def test_approximate_clusters_are_connected_and_retain_most_edges(spark, folder):
    records = Records(folder)
    person_by_record = dict(to_tuples(queries.approx_identity_clusters(spark, folder)))
    edges = [(records.ids[a], records.ids[b]) for _, a, b in records.pairs(0.2)]
    retained_edges = [
        (a, b) for a, b in edges if person_by_record[a] == person_by_record[b]
    ]
    assert person_by_record == components(retained_edges, records.ids)
    assert len(retained_edges) >= 0.95 * len(edges)


def test_golden_values_match_their_source_records(spark, awkward):
    records = Records(awkward)
    queries.golden_records(spark, awkward)
    for golden in spark.table("samefolk_golden_records.golden_records").collect():
        for name in ATTRIBUTES:
            source_id = golden[f"{name}_source"]
            expected = (
                None
                if source_id is None
                else records.rows[records.at[source_id]][name].strip()
            )
            assert golden[name] == expected


def test_long_chain_resolves_to_single_person(spark, tmp_path):
    rng = np.random.default_rng(5)
    vector = np.eye(64)[0]
    rows = []
    for record_id in range(2_000):
        rows.append((record_id, "GitHub", *[None] * 5, vector.tolist(), START))
        vector = perturb_vector(vector, rng, 0.199)
    paths = queries.link_paths(spark, write_tables(tmp_path, {"profile_vectors": rows}))
    expected = [(record_id, 0, record_id) for record_id in range(2_000)]
    assert_same_rows(paths.select("record_id", "person_id", "hops"), expected)


def test_golden_records_can_use_links_from_vector_index(spark, sample):
    cluster_sizes = (
        queries.approx_identity_clusters(spark, sample).groupBy("person_id").count()
    )
    golden = queries.golden_records(spark, sample, links="index")
    assert_same_rows(golden.select("person_id", "n_records"), cluster_sizes)
