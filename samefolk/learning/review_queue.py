"""Active learning: select the pairs whose labels are most informative for the match classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, sqrt

from samefolk.functions.matrices import to_matrix
from samefolk.functions.vectors import dot, scale_vector
from samefolk.learning.classifier import (
    FEATURES,
    PRIOR_STRENGTH,
    MatchClassifier,
    with_features,
)
from samefolk.matching.index import VectorIndex
from samefolk.matching.records import filter_usable_records
from samefolk.operators.moments import compute_moments, compute_whitening_matrix
from samefolk.operators.neighbours import id_type
from samefolk.operators.tiles import choose_task_count
from samefolk.resolution.persons import normalize_review_pairs
from samefolk.sources.literals import literal_table
from samefolk.sources.scratch import checkpoint

PAIR_COLUMNS = ["record_a", "record_b"]
SHORTLIST_SIZE = 10_000


def find_unreviewed_pairs(
    vectors: DataFrame, reviews: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return nearest-neighbour candidate pairs, excluding those already sent for review."""
    index = VectorIndex.build(
        filter_usable_records(vectors).select("record_id", "embedding")
    )
    candidates = (
        index.nearest_others(num_neighbours)
        .select("record_id", "match_id")
        .toDF(*PAIR_COLUMNS)
    )
    reviewed_pairs = normalize_review_pairs(reviews).select(*PAIR_COLUMNS).distinct()
    repartitioned_df = normalize_review_pairs(candidates).repartition(
        choose_task_count(candidates), *PAIR_COLUMNS
    )
    return repartitioned_df.distinct().join(reviewed_pairs, PAIR_COLUMNS, "anti")


def select_most_informative_pairs(
    candidates: DataFrame,
    vectors: DataFrame,
    reviews: DataFrame,
    num_batches: int,
    batch_size: int,
) -> DataFrame:
    """Return successive batches of candidate pairs, with each pair's ``information_gain`` in nats.

    A label is most informative when the model is uncertain about the pair and has seen few similar
    pairs (D-optimal design). The gain does not depend on the label's value, so each pair is chosen
    as if all previous selections were labelled. This keeps near-duplicates from filling a batch.

    Gains only decrease as pairs are selected, so greedy selection can run on a shortlist of top
    candidates. Once the best score falls below the shortlist cutoff, the full pool is rescored.
    """
    train_df = checkpoint(with_features(reviews.dropna(subset=["is_match"]), vectors))
    probability = MatchClassifier.fit(train_df).probability()
    weighted_features = scale_vector(
        "features", sqrt(expr("match_probability * (1 - match_probability)"))
    )

    def with_weighted_features(df: DataFrame) -> DataFrame:
        return df.withColumn("match_probability", probability).withColumn(
            "lesson", weighted_features
        )

    train_information = compute_moments(
        with_weighted_features(train_df), "lesson", len(FEATURES)
    ).products
    information_matrix = train_information + PRIOR_STRENGTH * np.eye(len(FEATURES))
    pool = checkpoint(
        with_weighted_features(with_features(candidates, vectors)).drop("features")
    )
    queue = []
    target_size = min(num_batches * batch_size, pool.count())
    while len(queue) < target_size:
        leverage = sum(
            dot("lesson", axis) ** 2
            for axis in compute_whitening_matrix(information_matrix)
        ).alias("novelty")
        ranked_df = pool.select("*", leverage).orderBy(desc("novelty"), *PAIR_COLUMNS)
        shortlist = ranked_df.limit(SHORTLIST_SIZE + target_size)
        _extend_review_queue(
            shortlist.toArrow(), information_matrix, queue, target_size
        )
    key_type = id_type(pool, "record_a")
    return literal_table(
        pool.sparkSession,
        (
            (i // batch_size + 1, i % batch_size + 1, *pair)
            for i, pair in enumerate(queue)
        ),
        f"""batch int, position int, record_a {key_type}, record_b {key_type}, match_probability double,
            information_gain double""",
    )


def _extend_review_queue(
    shortlist: pa.Table, information_matrix: np.ndarray, queue: list, target_size: int
) -> None:
    """Append at least one shortlisted pair to ``queue`` and update ``information_matrix`` in place."""
    pairs = list(zip(*(shortlist[column].to_pylist() for column in PAIR_COLUMNS)))
    weighted_features = to_matrix(shortlist["lesson"])
    queued_pairs = {entry[:2] for entry in queue}
    cutoff = -np.inf
    is_available = np.array([pair not in queued_pairs for pair in pairs])
    while len(queue) < target_size:
        leverage = np.where(
            is_available,
            np.square(
                weighted_features @ compute_whitening_matrix(information_matrix).T
            ).sum(axis=1),
            -1,
        )
        best_idx = leverage.round(9).argmax()
        if leverage[best_idx] < cutoff:
            return
        gain = round(float(np.log1p(leverage[best_idx])) / 2, 9)
        queue.append(
            (*pairs[best_idx], shortlist["match_probability"][best_idx].as_py(), gain)
        )
        information_matrix += np.outer(
            weighted_features[best_idx], weighted_features[best_idx]
        )
        is_available[best_idx], cutoff = False, shortlist["novelty"][-1].as_py()
