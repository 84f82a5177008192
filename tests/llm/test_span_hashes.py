"""Test that vectorized span hashing matches hashing each span with the xxhash library."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from samefolk.llm.span_hashes import LONG_BYTES, MIN_GROUP, xxh64


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("spans_per_length", [1, MIN_GROUP])
def test_matches_xxhash_for_all_span_lengths(seed, spans_per_length):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, LONG_BYTES + 10, np.uint8)
    lengths = rng.permutation(np.arange(len(data) + 1).repeat(spans_per_length))
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        xxh64_intdigest(data[start : start + length], seed)
        for start, length in zip(starts, lengths)
    ]
    assert xxh64(data, starts, lengths, seed).tolist() == expected


@pytest.mark.parametrize("count", [0, MIN_GROUP])
def test_hashes_zero_length_spans_in_empty_buffer(count):
    zeros = np.zeros(count, np.int64)
    assert (
        xxh64(np.empty(0, np.uint8), zeros, zeros, 0).tolist()
        == [xxh64_intdigest(b"")] * count
    )
