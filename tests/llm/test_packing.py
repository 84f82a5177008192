"""Tests that histogram-based packing matches best-fit decreasing and preserves document tokens."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from samefolk.llm import packing, queries
from samefolk.llm.vocabulary import get_tokenizer_path
from tests.llm.support import bag, documents, make_edge_case_rows, read_stored_rows


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path("byte_bpe_50k.json")


def split_into_chunks(rows, tokenizer_path, capacity):
    reference = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def reference_best_fit(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def check_contiguous_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@given(st.lists(st.integers(1, 20), max_size=120))
def test_plan_matches_reference_best_fit(lengths):
    placements = [
        (
            step.first_sequence + row,
            step.first_offset + column * step.length,
            step.length,
        )
        for step in packing.plan(Counter(lengths), 20)
        for row, column in (
            divmod(n, step.each) for n in range(step.end_rank - step.first_rank)
        )
    ]
    assert check_contiguous_fills(placements) == reference_best_fit(lengths, 20)


def test_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**10 + length for length in range(1, 1_025)}
    assert len(packing.plan(histogram, 1_024)) < 10_000


def test_sequences_preserve_token_ids_for_edge_cases(spark, tokenizer):
    rows = make_edge_case_rows(
        [" a" * count for count in (62, 63, 64, 127, 128)] + ["same"] * 90
    )
    chunks_df = packing.tokenize_and_chunk(documents(spark, rows), tokenizer, 64, 2)
    conflicting_columns = {
        name: lit("own") for name in ("rank", "each", "offset", "_serial")
    }
    packed_df = packing.pack_chunks(chunks_df.withColumns(conflicting_columns), 64)
    actual = packed_df.collect()
    sequences = dict(row[:2] for row in packing.build_sequences(packed_df).collect())
    assert bag(row[:5] for row in actual) == bag(split_into_chunks(rows, tokenizer, 64))
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    fills = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == reference_best_fit([row.length for row in actual], 64)


def test_empty_input_produces_no_chunks(spark, tokenizer):
    assert packing.pack_chunks(
        packing.tokenize_and_chunk(documents(spark, []), tokenizer, 8, 2), 8
    ).isEmpty()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_packing_query_matches_reference_on_sample(spark, sample, tokenizer):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(sample, "documents")
    ]
    actual = queries.best_fit_packing(spark, sample).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in split_into_chunks(rows, tokenizer, 1_024)
    ]
    assert bag(row[:5] for row in actual) == bag(expected)
    fills = check_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == reference_best_fit([row.length for row in actual], 1_024)
