"""Tests for text, time, vector and identity column expressions."""

import math
import sys
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from samefolk.functions import text
from samefolk.functions.identity import assign_confidence_tier, master_id, row_digest
from samefolk.functions.times import from_microseconds, to_microseconds
from samefolk.functions.vectors import cosine_distance, is_valid_vector
from samefolk.model import ATTRIBUTES


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_whitespace_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


def test_tokens_are_alphanumeric_runs_without_unicode_normalization(spark):
    sentence = "Éa-b_2 e\N{COMBINING ACUTE ACCENT}x 🌱 #Мон ラオ"
    actual = evaluate(
        spark, text.tokens("t"), "t string", [(sentence,), ("",), (None,)]
    )
    assert actual == [["éa", "b", "2", "e", "x", "мон", "ラオ"], [], None]


def test_shingle_width_is_measured_in_code_points(spark):
    actual = evaluate(
        spark, text.shingles("t", 3), "t string", [("a🌱\nb",), ("🌱🌱",)]
    )
    assert actual == [["a🌱\n", "🌱\nb"], []]


def test_confidence_tier_distance_thresholds_are_exclusive(spark):
    cases = [(3, 0.199), (3, 0.2), (2, 0.0), (5, 0.3), (1, 0.0), (0, None)]
    tiers = evaluate(
        spark,
        assign_confidence_tier(col("n"), col("mean")),
        "n int, mean double",
        cases,
    )
    assert tiers == ["High", "Medium", "Medium", "Low", "Low", "Low"]


def test_master_id_ignores_field_boundaries_but_row_digest_preserves_them(spark):
    schema = ", ".join(f"{name} string" for name in ATTRIBUTES)
    rows = [
        ("ab", "c", None, None, None),
        ("a", "bc", "", "", ""),
        ("a", "bc", "", "", None),
    ]
    assert set(evaluate(spark, master_id(), schema, rows)) == {
        "900150983cd24fb0d6963f7d28e17f72"
    }
    assert len(set(evaluate(spark, F.hex(row_digest(ATTRIBUTES)), schema, rows))) == 3


def test_microsecond_conversion_round_trips(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    rows = [
        (timestamp,) for timestamp in [*timestamps, datetime(9999, 1, 1, 0, 0, 0, 7)]
    ]
    assert evaluate(spark, to_microseconds("t"), "t timestamp_ntz", rows)[0] == -1
    round_trip_matches = from_microseconds(to_microseconds("t")) == col("t")
    assert all(evaluate(spark, round_trip_matches, "t timestamp_ntz", rows))


def test_only_finite_nonzero_vectors_of_expected_length_are_valid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(vector,) for vector in [[0.0, -5e-324], *invalid_vectors]]
    assert (
        evaluate(spark, is_valid_vector("v", 2), "v array<double>", rows)
        == [True] + [False] * 7
    )


def test_cosine_distance_is_scale_invariant_and_propagates_nulls(spark):
    rows = [
        ([1e300, 0.0], [4e-300, 3e-300]),
        ([1.0, 0.0], [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    actual = evaluate(
        spark, cosine_distance("a", "b"), "a array<double>, b array<double>", rows
    )
    assert actual == pytest.approx([0.2, 2.0, None], abs=0)
