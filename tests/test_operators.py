"""Test the generic operators against single-machine reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number

from samefolk.limits import BROADCAST_ROWS, TASK_ROWS, TILE_ROWS
from samefolk.operators.components import connected_components
from samefolk.operators.hashing import DirectionHash
from samefolk.operators.ordered import OrderedGroups
from samefolk.operators.skew import skew_join, salted_join, find_hot_groups
from samefolk.operators.strings import (
    LONG_NAME_LENGTH,
    find_first_substring_match,
    find_similar_names,
)
from samefolk.operators.tiles import Tiling
from tests.brute_force import components, levenshtein
from tests.support import assert_same_rows, settings, to_tuples


@pytest.mark.parametrize("task_rows", [40, 100_000])
def test_connected_components_on_chain_star_and_random_edges(spark, task_rows):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1_500)] + [
        (5_000, n) for n in range(2_000, 3_000)
    ]
    edges += [(rng.randint(-400, -1), rng.randint(-400, -1)) for _ in range(200)] * 2
    with settings(spark, {TASK_ROWS.setting: task_rows}):
        actual = connected_components(
            spark.createDataFrame(edges, "record_a long, record_b long")
        )
    assert_same_rows(actual, list(components(edges).items()))


@pytest.mark.parametrize("block", [None, "block"])
@pytest.mark.parametrize("mirror", [False, True])
def test_tiles_are_bounded_and_cover_every_pair_once(spark, block, mirror):
    def emit_pairs(tile):
        for left, right in tile.both_ways() if mirror else [(tile.left, tile.right)]:
            for left_id in left.values("record_id"):
                size = [max(len(left), len(right))] * len(right)
                yield {
                    "a": [left_id] * len(right),
                    "b": right.values("record_id"),
                    "size": size,
                }

    df = spark.range(150).selectExpr("id AS record_id", "least(id div 10, 4) AS block")
    with settings(spark, {TILE_ROWS.setting: 200 if block else 25}):
        if mirror:
            tiling = Tiling.among_in_blocks(df, block) if block else Tiling.among(df)
        elif block:
            tiling = Tiling.between_in_blocks(df, df, block)
        else:
            tiling = Tiling.between(df, df)
    actual = to_tuples(tiling.map(emit_pairs, "a long, b long, size long"))
    ids = range(150)
    expected = [
        (a, b)
        for a in ids
        for b in ids
        if not block or min(a // 10, 4) == min(b // 10, 4)
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(row[2] for row in actual) < 45


def test_sliced_windows_match_native_windows(spark):
    df = spark.range(900).selectExpr(
        "if(id < 700, id % 2, id % 40) AS key",
        "nullif(if(id < 300, 5, id % 97), 3) AS value",
    )
    window = Window.partitionBy("key").orderBy("value")
    expected = df.select(
        "*",
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    with settings(spark, {TASK_ROWS.setting: 50}):
        groups = OrderedGroups.of(df, ["key"], ["value"])
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 75
    actual = (
        groups.with_running_total("seq", lit(1))
        .with_previous("before", col("value"))
        .with_next("after", col("value"))
    )
    assert_same_rows(actual.rows(), expected)


def test_skew_join_lets_aqe_split_skewed_partitions(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS load"
    )
    key_counts = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = skew_join(df, key_counts, ["key"])
        assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_broadcast_only_within_row_limit(spark):
    df = spark.range(100).selectExpr("id % 10 AS key")
    assert find_hot_groups(df, ["key"], 10) is None
    for row_limit, expect_broadcast in ((10, True), (9, False)):
        with settings(spark, {BROADCAST_ROWS.setting: row_limit}):
            plan = (
                find_hot_groups(df, ["key"], 9)
                ._jdf.queryExecution()
                .analyzed()
                .toString()
            )
        assert ("broadcast" in plan) == expect_broadcast


def test_find_similar_names_matches_brute_force_across_name_lengths(spark):
    rng, names = random.Random(5), set()
    for length in [
        1,
        2,
        3,
        6,
        7,
        12,
        *range(LONG_NAME_LENGTH - 3, LONG_NAME_LENGTH + 6),
        90,
    ]:
        name = "".join(rng.choices("abé𠀀", k=length))
        for _ in range(25):
            variant = name
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                suffix = variant[pos + rng.randint(0, 1) :]
                variant = variant[:pos] + rng.choice(["", "a", "𠀀"]) + suffix
            names.add(variant)
    candidates = (
        pair
        for pair in combinations(sorted(names), 2)
        if abs(len(pair[0]) - len(pair[1])) < 3
    )
    expected = [
        (a, b, distance) for a, b in candidates if (distance := levenshtein(a, b)) <= 2
    ]
    actual = find_similar_names(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    assert_same_rows(actual, expected)


def test_find_first_substring_match_agrees_with_full_scan(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab🌱", k=rng.randint(0, 14))) for _ in range(150)]
    needles = {"".join(rng.choices("ab🌱", k=rng.randint(1, 9))) for _ in range(400)}
    actual = find_first_substring_match(
        spark.createDataFrame(
            [(needle,) for needle in [*needles] * 2], "needle string"
        ),
        spark.createDataFrame(
            [*enumerate([*texts, None])], "record_id long, text string"
        ),
    )
    matches = {
        needle: [n for n, text in enumerate(texts) if needle in text]
        for needle in needles
    }
    assert_same_rows(
        actual, [(needle, ids[0]) for needle, ids in matches.items() if ids]
    )


def test_lsh_sized_for_billion_records_has_high_recall_and_few_false_positives(spark):
    lsh = DirectionHash.sized_for(10**9, dimensions=64, distance=0.2, recall=0.95)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(3).normal(size=(400, 64, 2))
    ).Q.T
    triples = zip(
        *(
            vectors.T.tolist()
            for vectors in (base, 0.8 * base + 0.6 * orthogonal, orthogonal)
        )
    )
    df = spark.createDataFrame(list(triples), ["one", "near", "far"])
    hashed = df.withColumns({name: lsh.buckets(name) for name in df.columns})
    collision_rate_exprs = [
        f"avg(int(arrays_overlap(one, {other})))" for other in ("near", "far")
    ]
    recall, false_positive_rate = hashed.selectExpr(*collision_rate_exprs).first()
    assert lsh.depth > 1 and recall >= 0.9 and false_positive_rate <= 0.01


def test_salted_join_matches_left_join_on_skewed_keys(spark):
    df = spark.range(3_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key"
    )
    lookup = spark.range(40).selectExpr("id AS key", "repeat('x', int(id)) AS load")
    expected = df.join(lookup, "key", "left").select("id", "key", "load")
    assert_same_rows(salted_join(df, lookup, ["key"], "id"), expected)
