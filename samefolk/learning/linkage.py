"""Fellegi-Sunter agreement weights, estimated without labels by expectation-maximisation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, expr, lower

from samefolk.functions.text import normalize_or_null, shingles
from samefolk.functions.vectors import cosine_distance
from samefolk.learning.pairs import valid_embedding_or_null, join_pair_attributes
from samefolk.model import MATCH_DISTANCE
from samefolk.sources.literals import literal_table

COMPARISON_FIELDS = ("alias", "email", "city", "embedding")
ALIAS_SUBSTRING_LENGTH = 6
ITERATIONS = 20

# Initial EM estimates, and the clipping bounds that keep probabilities away from 0 and 1.
INITIAL_M = 0.9
INITIAL_U = 0.1
INITIAL_SHARE = 0.1
PROBABILITY_BOUNDS = (0.000001, 0.999999)


def count_agreement_patterns(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the ``count`` of pairs for each field agreement pattern (at most 16 rows)."""
    joined_df = join_pair_attributes(
        pairs,
        vectors,
        shingles(lower("alias"), ALIAS_SUBSTRING_LENGTH).alias("alias"),
        normalize_or_null("email").alias("email"),
        normalize_or_null("city").alias("city"),
        valid_embedding_or_null(),
    )
    agreements = {
        "alias": arrays_overlap("a.alias", "b.alias"),
        "email": expr("a.email = b.email"),
        "city": expr("a.city = b.city"),
        "embedding": cosine_distance("a.embedding", "b.embedding") < MATCH_DISTANCE,
    }
    return (
        joined_df.withColumns(agreements)
        .fillna(False, list(COMPARISON_FIELDS))
        .groupBy(*COMPARISON_FIELDS)
        .count()
    )


def estimate_linkage_weights(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Estimate each field's agreement probability for matches (``m``) and non-matches (``u``).

    The estimate depends only on the pattern counts, so the pairs are read only once.
    """
    patterns = np.array(
        sorted(count_agreement_patterns(pairs, vectors).collect()), dtype=float
    )
    estimates = []
    if len(patterns):
        m, u, match_share = _run_expectation_maximization(
            patterns[:, :-1] > 0, patterns[:, -1]
        )
        estimates = [
            (*weights, match_share) for weights in zip(COMPARISON_FIELDS, m, u)
        ]
    schema = "signal string, m double, u double, match_share double"
    return literal_table(pairs.sparkSession, estimates, schema)


def _run_expectation_maximization(
    agreements: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    m = np.full(len(COMPARISON_FIELDS), INITIAL_M)
    u = np.full(len(COMPARISON_FIELDS), INITIAL_U)
    match_share = INITIAL_SHARE
    for _ in range(ITERATIONS):
        p_match = match_share * np.where(agreements, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(agreements, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            counts * np.stack([p_match, p_non_match]) / (p_match + p_non_match)
        )
        m = np.clip(matches @ agreements / matches.sum(), *PROBABILITY_BOUNDS)
        u = np.clip(non_matches @ agreements / non_matches.sum(), *PROBABILITY_BOUNDS)
        match_share = np.clip(matches.sum() / counts.sum(), *PROBABILITY_BOUNDS)
    return m, u, float(match_share)
