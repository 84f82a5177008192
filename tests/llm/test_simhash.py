"""Test SimHash deduplication against a brute-force, all-pairs Python reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from samefolk.llm import queries, simhash
from samefolk.sources.literals import literal_table
from tests.llm.support import (
    WORD_PATTERN,
    bag,
    documents,
    make_edge_case_rows,
    random_text,
    find_component_ids,
    read_stored_rows,
)
from tests.support import settings

ORIGINAL = random_text(1, 900)
ROWS = make_edge_case_rows(
    [
        ORIGINAL.upper(),
        *[ORIGINAL] * 30,
        *(f"{ORIGINAL} {random_text(n, n)}" for n in range(1, 40)),
    ]
) + [(None, ORIGINAL)]


def fingerprint(text, width=3):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else []
    shingles = [" ".join(words[i : i + width]) for i in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    adjacency = [
        [(left ^ right).bit_count() <= 2 for right in fingerprints]
        for left in fingerprints
    ]
    return list(zip(ids, fingerprints, find_component_ids(ids, adjacency)))


def test_duplicate_and_edge_case_groups_match_brute_force(spark):
    actual = simhash.near_duplicates(documents(spark, ROWS)).collect()
    unsigned = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    )
    expected = brute_force_dedup(ROWS)
    assert bag(unsigned) == bag(expected)
    assert len({value for _, value, component_id in expected if component_id == 0}) > 3


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_for_custom_shingle_widths(spark, width):
    rows = make_edge_case_rows(
        [None, " \tleading and trailing\r\n", random_text(2, 9_000, "абвгдежзик")]
    )
    actual = simhash.compute_fingerprints(documents(spark, rows), width).collect()
    unsigned = ((row.doc_id, row.fingerprint % 2**64) for row in actual)
    assert bag(unsigned) == bag(
        (doc_id, fingerprint(text, width)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "max_bits, bucket_rows", [(1, 256), (2, 256), (2, 16), (4, 16)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_bits, bucket_rows):
    rng, values = random.Random(max_bits), set()
    for base_value in (0, 2**64 - 1, rng.getrandbits(64)):
        for bit_positions in (range(64), [0, 20, 21, 31, 32, 42, 63], range(12)):
            bit_flips = (
                rng.sample(bit_positions, rng.randint(0, 4)) for _ in range(60)
            )
            values |= {
                base_value ^ sum(1 << bit for bit in flipped_bits)
                for flipped_bits in bit_flips
            }
    signed = sorted(value - (value >> 63 << 64) for value in values)
    fingerprints = literal_table(spark, zip(signed), "fingerprint bigint")
    with settings(spark, {simhash.BUCKET_ROWS.setting: str(bucket_rows)}):
        actual = simhash.find_similar_pairs(fingerprints, max_bits).collect()
    pairs = combinations(signed, 2)
    assert bag(actual) == bag(
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    a, b, c, d = (random_text(seed, 50) for seed in range(4))
    rows = [
        (3, a),
        (1, a.upper()),
        (None, a),
        (2, b),
        (2, b),
        (2, c),
        (None, d),
        (None, d),
    ]
    docs = documents(spark, [*rows, (5, None), (4, " "), (6, "")])
    deduplicated = simhash.deduplicate(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, a.upper()), (2, b), (2, c), (None, d), (4, " ")]
    assert bag(
        deduplicated.filter("_row = 'own'").select("doc_id", "text").collect()
    ) == bag(expected)


def test_deduplicate_handles_empty_input(spark):
    assert simhash.deduplicate(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(sample, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id, doc_id == component_id)
        for doc_id, value, component_id in brute_force_dedup(rows)
    ]
    assert bag(queries.simhash_duplicates(spark, sample).collect()) == bag(expected)
