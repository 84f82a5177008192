"""Train word vectors on the posts using reflective random indexing.

Each word is initialised with a random vector. An account's vector is the TF-IDF weighted sum of
its word vectors. Each word is then updated to the sum of the accounts that use it, so words used
by the same people get similar vectors (Cohen, Schvaneveldt and Widdows, 2010). Whitening removes
the components common to all words, and each vector is finally scaled by its IDF. Training takes a
few aggregations and joins, and the vocabulary never has to fit on one machine.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from samefolk.embedding.word_vectors import WordVectors
from samefolk.functions.matrices import weighted_sum_by_group, to_vectors
from samefolk.functions.vectors import (
    is_valid_vector,
    scale_vector,
    unit_vector,
    vector_sum,
)
from samefolk.matching.vocabulary import build_tfidf_vectors
from samefolk.operators.moments import (
    compute_moments,
    shrink_covariance,
    compute_whitening_matrix,
)
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

MODEL_TABLE = "word_vectors"
# One dimension per bit of the token hash, which supplies the signs of the initial random vector.
DIMENSIONS = 64
SHRINKAGE = 0.1


def train(activity: DataFrame) -> DataFrame:
    """Train word vectors (``token``, ``weights``) for words used by at least two accounts."""
    tfidf_df, vocabulary = build_tfidf_vectors(activity)
    contexts = checkpoint(
        tfidf_df.select("terms", "weights")
        .mapInArrow(_compute_context_updates, "term bigint, context array<double>")
        .groupBy("term")
        .agg(vector_sum("context", DIMENSIONS).alias("context"))
    ).filter(is_valid_vector("context", DIMENSIONS))
    moments = compute_moments(contexts, unit_vector("context"), DIMENSIONS)
    whitened = unit_vector(
        "context",
        axes=compute_whitening_matrix(shrink_covariance(moments.scatter, SHRINKAGE)),
    )
    weights = scale_vector(unit_vector(whitened), col("idf")).alias("weights")
    return contexts.join(vocabulary, "term").select("token", weights)


def store(warehouse: Warehouse, activity: DataFrame) -> None:
    """Train on the posts and overwrite the stored word vectors."""
    warehouse.replace(MODEL_TABLE, train(activity))


def load(warehouse: Warehouse) -> WordVectors:
    """Load the stored word vectors as a text embedder."""
    return WordVectors(warehouse.read(MODEL_TABLE), DIMENSIONS)


def _compute_context_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partial context vector per term for each batch of accounts."""
    for batch in batches:
        account_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
        weights = batch["weights"].flatten().to_numpy()
        terms, term_indices = np.unique(
            batch["terms"].flatten().to_numpy(), return_inverse=True
        )
        signs = 2.0 * (terms[:, None] >> np.arange(DIMENSIONS) & 1) - 1.0
        account_vectors = weighted_sum_by_group(
            account_indices, term_indices, weights, signs, batch.num_rows
        )
        contexts = weighted_sum_by_group(
            term_indices, account_indices, weights, account_vectors, len(terms)
        )
        yield pa.record_batch({"term": terms, "context": to_vectors(contexts)})
