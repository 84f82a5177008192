"""Test that single-precision prefiltering gives the same results as double-precision search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.functions.matrices import pairwise_distance_ticks
from samefolk.operators.scoring import QUERY_BATCH, find_close_rows, find_nearest_rows
from tests.brute_force import components


def crowded(seed: int, size: int, spread: float) -> np.ndarray:
    """Generate unit vectors clustered around random centroids, with noise scaled by ``spread``."""
    rng = np.random.default_rng(seed)
    vectors = rng.choice(rng.normal(size=(size // 20 + 2, 16)), size)
    vectors += spread * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


VECTOR_CLUSTERS = st.builds(
    crowded,
    st.integers(0, 999),
    st.integers(1, 700),
    st.sampled_from([0, 1e-5, 1e-4, 1e-2, 1]),
)


def collect_pairs(batches) -> set:
    return {pair for batch in batches for pair in zip(*batch)}


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(VECTOR_CLUSTERS, st.sampled_from([1, 2, 5, 50]))
def test_nearest_rows_match_full_sort(base, k):
    ticks, indices = find_nearest_rows(base[::3], base, k)
    distances = pairwise_distance_ticks(base[::3], base)
    assert np.array_equal(indices, np.argsort(distances, axis=1, kind="stable")[:, :k])
    assert np.array_equal(ticks, np.sort(distances, axis=1)[:, :k])


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(VECTOR_CLUSTERS, st.sampled_from([1, 10, 10**5, 3 * 10**8]))
def test_close_rows_match_full_scan(vectors, threshold):
    distances = pairwise_distance_ticks(vectors, vectors)
    expected = {(a, b, distances[a, b]) for a, b in np.argwhere(distances < threshold)}
    assert collect_pairs(find_close_rows(vectors, vectors, threshold)) == expected
    assert collect_pairs(find_close_rows(vectors, None, threshold)) == {
        p for p in expected if p[0] < p[1]
    }


def test_search_handles_multiple_query_batches():
    vectors = crowded(1, QUERY_BATCH + 77, 0.1)
    distances = pairwise_distance_ticks(vectors, vectors)
    assert np.array_equal(
        find_nearest_rows(vectors, vectors, 3)[0], np.sort(distances, axis=1)[:, :3]
    )
    close_pairs = {
        pair[:2] for pair in collect_pairs(find_close_rows(vectors, None, 10**7))
    }
    assert close_pairs == set(map(tuple, np.argwhere(np.triu(distances < 10**7, 1))))


@pytest.mark.parametrize("spread", [1e-3, 0.15, 0.25])
def test_spanning_pairs_preserve_connected_components(spread):
    rng = np.random.default_rng(2)
    vectors = rng.choice(rng.normal(size=(2, 16)), 1_200) + spread * rng.normal(
        size=(1_200, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    all_pairs, spanning_pairs = (
        {
            pair[:2]
            for pair in collect_pairs(
                find_close_rows(vectors, None, 2 * 10**7, spanning)
            )
        }
        for spanning in (False, True)
    )
    assert spanning_pairs <= all_pairs and components(spanning_pairs) == components(
        all_pairs
    )
    assert spread > 1e-3 or len(spanning_pairs) < len(all_pairs) / 3
