"""Vectorized XXH64 over many short spans of one buffer, following the xxHash specification.

Spans of equal length need the same operations, so they are hashed together in NumPy. This avoids
a Python call per span, which costs many times more than the hash itself.
"""

import numpy as np
from xxhash import xxh64_intdigest

from samefolk.llm.batches import iter_key_runs

STRIPE_BYTES = 32
# Hash spans individually if they have at least LONG_BYTES bytes or fewer than MIN_GROUP share a length.
LONG_BYTES = 255
MIN_GROUP = 64

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each span of the byte array ``data``."""
    padded = data.tobytes() + bytes(8)
    # View the buffer as overlapping 64-bit integers, one starting at each byte offset.
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length_buckets = np.minimum(lengths, LONG_BYTES).astype(np.uint8)
    order = np.argsort(length_buckets, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for run_start, run_end in iter_key_runs(length_buckets[order]):
        group = order[run_start:run_end]
        length = int(length_buckets[order[run_start]])
        if length < LONG_BYTES and len(group) >= MIN_GROUP:
            hashes[group] = _hash_fixed_length_spans(lanes, starts[group], length, seed)
        else:
            spans = zip(starts[group].tolist(), lengths[group].tolist())
            hashes[group] = [
                xxh64_intdigest(padded[offset : offset + size], seed)
                for offset, size in spans
            ]
    return hashes


def _hash_fixed_length_spans(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    def init_accumulator(seed_offset: int) -> np.ndarray:
        return np.full(len(starts), (seed + seed_offset) % 2**64, np.uint64)

    stripes_end = length - length % STRIPE_BYTES
    state = init_accumulator(_P5)
    if stripes_end:
        accumulators = [
            init_accumulator(seed_offset) for seed_offset in (_P1 + _P2, _P2, 0, -_P1)
        ]
        for lane_index in range(stripes_end // 8):
            accumulators[lane_index % 4] = _xxh64_round(
                accumulators[lane_index % 4], lanes[starts + 8 * lane_index]
            )
        state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            state = (state ^ _xxh64_round(0, acc)) * _P1 + _P4
    state += length
    for offset in range(stripes_end, length - 7, 8):
        state = (
            _rotate_left(state ^ _xxh64_round(0, lanes[starts + offset]), 27) * _P1
            + _P4
        )
    if length % 8 >= 4:
        half_lane = lanes[starts + length // 8 * 8] & 0xFFFFFFFF
        state = _rotate_left(state ^ half_lane * _P1, 23) * _P2 + _P3
    for offset in range(length // 4 * 4, length):
        state = _rotate_left(state ^ (lanes[starts + offset] & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _xxh64_round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
