"""Test that random samples and estimates stay within their documented error bounds."""

from itertools import combinations

import numpy as np
import pytest

from samefolk.evaluation.distances import PERCENTS, estimate_distance_quantiles
from samefolk.evaluation.queries import approx_distance_quantiles
from tests.support import Records, assert_same_rows, parametrize_inputs, to_tuples

with_standard_inputs = parametrize_inputs("sample", "awkward", "empty")


def is_quantile(estimate: float, values: np.ndarray, probability: float) -> bool:
    lower_rank = np.mean(values < estimate - 1e-12)
    upper_rank = np.mean(values <= estimate + 1e-12)
    return lower_rank <= probability + 0.005 and upper_rank >= probability - 0.005


def check_quantiles(
    rows: list[tuple], unit_vectors: np.ndarray, platforms: np.ndarray
) -> None:
    pairs = list(combinations(sorted({*platforms}), 2))
    assert sorted(row[:3] for row in rows) == [
        (*pair, p) for pair in pairs for p in PERCENTS
    ]
    for a, b, percent, n_pairs, estimate in rows:
        distances = np.round(
            1 - unit_vectors[platforms == a] @ unit_vectors[platforms == b].T, 9
        )
        assert n_pairs == distances.size and is_quantile(
            estimate, distances, percent / 100
        )


@parametrize_inputs("sample", "awkward", "empty", "tight")
def test_distance_quantiles(spark, folder):
    records = Records(folder)
    rows = to_tuples(approx_distance_quantiles(spark, folder))
    check_quantiles(rows, records.unit, records.platforms)


def test_sampled_distance_quantiles_with_platform_skew_and_near_duplicates(spark):
    rng = np.random.default_rng(8)
    platforms = np.repeat(["Large", "Middling", "Tiny"], [9_000, 1_500, 3])
    vectors = rng.normal(size=(len(platforms), 6))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    records = spark.createDataFrame(
        [*zip(range(len(vectors)), platforms.tolist(), vectors.tolist())],
        "record_id long, platform string, embedding array<double>",
    )
    rows = to_tuples(estimate_distance_quantiles(records))
    check_quantiles(rows, vectors, platforms)
    assert_same_rows(estimate_distance_quantiles(records.repartition(5)), rows)
