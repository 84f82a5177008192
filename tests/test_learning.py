"""Test trained models against exact single-machine fits and held-out data."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, rand, xxhash64

from samefolk.learning import projections, queries, review_queue, word_model
from samefolk.learning.classifier import MatchClassifier, with_features
from samefolk.matching.records import read_records
from samefolk.sources.inputs import read_table, read_tables
from samefolk.sources.scratch import checkpoint
from tests.awkward_tables import START
from tests.support import (
    Records,
    area_under_curve,
    assert_same_rows,
    parametrize_inputs,
    read_rows,
    to_tuples,
    normalize_rows,
    write_tables,
)

CUTOFF = datetime(2024, 11, 1)
with_standard_inputs = parametrize_inputs("sample", "awkward", "empty")


def read_reviews(folder: str, ids) -> list[dict]:
    reviews = read_rows(folder, "match_reviews")
    return [row for row in reviews if row["record_a"] in ids and row["record_b"] in ids]


def read_vectors_by_id(folder: str) -> dict[int, dict]:
    return {row["record_id"]: row for row in read_rows(folder, "profile_vectors")}


@with_standard_inputs
def test_classifier_scores_all_reviews_since_cutoff(spark, folder):
    held_out = [
        row
        for row in read_reviews(folder, read_vectors_by_id(folder))
        if row["logged_at"] >= CUTOFF
    ]
    scored = to_tuples(queries.learn_match_classifier(spark, folder))
    assert sorted(row[0] for row in scored) == sorted(
        row["review_id"] for row in held_out
    )
    assert all(
        0 <= prob <= 1 and prediction == (prob >= 0.5) for _, prob, prediction in scored
    )


def test_classifier_is_accurate_on_held_out_labels(spark, sample):
    label_by_id = {
        row["review_id"]: row["is_match"] for row in read_rows(sample, "match_reviews")
    }
    scored = to_tuples(queries.learn_match_classifier(spark, sample))
    labelled = [
        (row[1], label_by_id[row[0]])
        for row in scored
        if label_by_id[row[0]] is not None
    ]
    probabilities, labels = zip(*labelled)
    assert area_under_curve(probabilities, labels) >= 0.92
    assert np.mean((np.array(probabilities) >= 0.5) == labels) >= 0.85


def test_features_are_symmetric_and_single_class_model_is_uninformative(spark, awkward):
    reviews, vectors = read_tables(spark, awkward, "match_reviews", "profile_vectors")
    swapped = reviews.selectExpr(
        "review_id", "record_b AS record_a", "record_a AS record_b"
    )
    examples = with_features(reviews, vectors)
    columns = ["review_id", "features"]
    assert_same_rows(
        examples.select(columns), with_features(swapped, vectors).select(columns)
    )
    single_class_model = MatchClassifier.fit(examples.filter("is_match"))
    assert to_tuples(examples.select(single_class_model.probability()).distinct()) == [
        (0.5,)
    ]


@with_standard_inputs
def test_review_queue_ranks_unique_unreviewed_pairs_by_information_gain(spark, folder):
    reviewed = {
        frozenset((r["record_a"], r["record_b"]))
        for r in read_rows(folder, "match_reviews")
    }
    queue = sorted(queries.select_pairs_for_review(spark, folder).collect())
    pairs = {frozenset((row.record_a, row.record_b)) for row in queue}
    assert len(pairs) == len(queue) == (60 if reviewed else 0) and not pairs & reviewed
    gains = [row.information_gain for row in queue]
    assert gains == sorted(gains, reverse=True)


def test_active_learning_outperforms_random_sampling(spark, sample):
    larger_folder = str(Path(sample).with_name("sf0.1"))
    reviews, vectors = read_tables(
        spark, larger_folder, "match_reviews", "profile_vectors"
    )
    labelled = (
        reviews.groupBy(*review_queue.PAIR_COLUMNS)
        .agg(F.max("is_match").alias("is_match"))
        .dropna()
    )
    bucket = pmod(xxhash64(*review_queue.PAIR_COLUMNS), lit(100))
    examples = checkpoint(
        with_features(labelled, vectors).withColumn("lot", bucket).coalesce(1)
    )
    train, pool, held_out = map(
        examples.filter, ("lot < 2", "lot BETWEEN 2 AND 59", "lot >= 60")
    )

    def compute_brier_score(new_examples) -> float:
        probability = MatchClassifier.fit(
            train.unionByName(new_examples).coalesce(1)
        ).probability()
        return held_out.agg(
            avg((probability - col("is_match").cast("int")) ** 2)
        ).first()[0]

    candidates = pool.select(*review_queue.PAIR_COLUMNS)
    labels = train.drop("features")
    queue = review_queue.select_most_informative_pairs(
        candidates, vectors, labels, 3, 20
    )
    baseline_scores = [
        compute_brier_score(pool.orderBy(rand(seed)).limit(60)) for seed in range(4)
    ]
    assert compute_brier_score(
        pool.join(queue, review_queue.PAIR_COLUMNS, "semi")
    ) < np.mean(baseline_scores)


@with_standard_inputs
def test_calibration_pools_adjacent_violators(spark, folder):
    records = Records(folder)
    reviews_by_distance = defaultdict(list)
    pools = []
    for row in read_reviews(folder, records.at):
        if row["is_match"] is not None:
            reviews_by_distance[
                records.between(row["record_a"], row["record_b"])
            ].append(row)

    def match_rate(pool):
        return np.mean([row["is_match"] for _, row in pool])

    for distance in sorted(reviews_by_distance):
        pools.append([(distance, row) for row in reviews_by_distance[distance]])
        while len(pools) > 1 and match_rate(pools[-2]) < match_rate(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    expected = [
        (row["review_id"], dist, match_rate(pool))
        for pool in pools
        for dist, row in pool
    ]
    assert_same_rows(queries.calibrate_match_probability(spark, folder), expected)


@with_standard_inputs
def test_linkage_weights_match_per_pair_em_fit(spark, folder):
    rows = read_vectors_by_id(folder)
    records = Records(folder)

    def compare_fields(a: dict, b: dict) -> list[bool]:
        alias_a, alias_b = ((row["alias"] or "").lower() for row in (a, b))
        field_values = [
            {(row[name] or "").strip().lower() for row in (a, b)}
            for name in ("email", "city")
        ]
        ids = a["record_id"], b["record_id"]
        return [
            any(alias_a[i : i + 6] in alias_b for i in range(len(alias_a) - 5)),
            *(len(values) == 1 and values != {""} for values in field_values),
            set(ids) <= records.at.keys() and records.between(*ids) < 0.3,
        ]

    pairs = {
        frozenset((r["record_a"], r["record_b"])) for r in read_reviews(folder, rows)
    }
    patterns = np.array(
        [compare_fields(*map(rows.get, pair)) for pair in pairs if len(pair) == 2],
        float,
    )
    m, u, prior = np.full(4, 0.9), np.full(4, 0.1), 0.1
    for _ in range(20 if pairs else 0):
        m_likelihood, u_likelihood = (
            (p**patterns * (1 - p) ** (1 - patterns)).prod(axis=1) for p in (m, u)
        )
        posterior = (
            prior * m_likelihood / (prior * m_likelihood + (1 - prior) * u_likelihood)
        )
        fitted = (
            np.average(patterns, 0, posterior),
            np.average(patterns, 0, 1 - posterior),
            posterior.mean(),
        )
        m, u, prior = (np.clip(value, 1e-6, 1 - 1e-6) for value in fitted)
    expected = (
        [*zip(["alias", "email", "city", "embedding"], m, u, [prior] * 4)]
        if pairs
        else []
    )
    assert_same_rows(queries.learn_linkage_weights(spark, folder), expected)


def test_match_projection_removes_low_rank_noise(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 64)).repeat(2, axis=0) + 0.4 * rng.normal(
        size=(1_200, 64)
    )
    vectors += 2 * rng.normal(size=(1_200, 3)) @ rng.normal(size=(3, 64))
    rows = [
        (n, "GitHub", *[None] * 5, vector, START)
        for n, vector in enumerate(vectors.tolist())
    ]
    reviews = [(n, n, n + 1, n % 2 == 0, START) for n in range(800)]
    folder = write_tables(tmp_path, {"profile_vectors": rows, "match_reviews": reviews})
    projected = [
        row[2]
        for row in sorted(to_tuples(queries.learn_match_projection(spark, folder)))
    ]

    def compute_held_out_auc(embeddings) -> float:
        normalized = normalize_rows(embeddings[802:])
        return area_under_curve(
            (normalized[:-1] * normalized[1:]).sum(axis=1), np.arange(397) % 2 == 0
        )

    assert (
        compute_held_out_auc(vectors) < 0.7 and compute_held_out_auc(projected) > 0.99
    )


@with_standard_inputs
def test_match_projection_maps_every_record(spark, folder):
    rows = sorted(to_tuples(queries.learn_match_projection(spark, folder)))
    assert [row[0] for row in rows] == Records(folder).ids
    assert np.isfinite([row[2] for row in rows]).all()


@parametrize_inputs("sample", "awkward")
def test_principal_components_match_numpy_svd(spark, folder):
    centred = Records(folder).unit - Records(folder).unit.mean(axis=0)
    expected = centred @ np.linalg.svd(centred).Vh[:16].T
    _, coordinates, residuals = zip(
        *sorted(to_tuples(queries.reduce_embeddings(spark, folder)))
    )
    signs = np.sign((expected * coordinates).sum(axis=0))
    assert np.allclose(coordinates, expected * signs, atol=1e-8)
    assert np.allclose(
        residuals, (centred**2).sum(axis=1) - (expected**2).sum(axis=1), atol=1e-8
    )


def test_reloaded_pca_model_outputs_zero_for_zero_variance_components(
    spark, awkward, warehouse
):
    records = read_records(spark, awkward).filter("alias IN ('ab', 'a', 'Mr ATuring')")
    projections.principal_components(records, 16).store(warehouse, "components")
    model = projections.Projection.load(warehouse, "components")
    actual = records.select(
        model.apply("embedding"), model.residual("embedding")
    ).collect()
    assert len(actual) == 3
    assert all(
        all(row[0][:2]) and not any(row[0][2:]) and row[1] == 0 for row in actual
    )


@parametrize_inputs("sample", "awkward")
def test_segments_are_deterministic_and_assign_most_records_to_nearest_centroid(
    spark, folder
):
    records = Records(folder)
    rows = sorted(to_tuples(queries.profile_segments(spark, folder)))
    ids, segments, distances = map(np.array, zip(*rows))
    centroids = [
        records.unit[segments == segment_id].mean(axis=0) for segment_id in range(20)
    ]
    centroid_distances = np.linalg.norm(records.unit[:, None] - centroids, axis=2)
    assert list(ids) == records.ids and max(Counter(segments).values()) <= len(ids) / 2
    assert np.allclose(
        distances, centroid_distances[np.arange(len(ids)), segments], atol=1e-8
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.9
    assert_same_rows(queries.profile_segments(spark, folder), rows)


def test_stored_word_vectors_embed_new_text_case_insensitively(
    spark, awkward, warehouse
):
    word_model.store(warehouse, read_table(spark, awkward, "activity"))
    rows = list(enumerate(["price bad", "BAD Price", "qqq"]))
    texts = spark.createDataFrame(rows, "n int, text string")
    lower, upper, unknown = (
        word_model.load(warehouse).encode(texts, ["n"]).orderBy("n").collect()
    )
    assert lower.encoded == upper.encoded and any(lower.encoded.total)
    assert unknown.encoded.tokens == 0
