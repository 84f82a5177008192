"""Nearest-centroid language identification on TF-IDF n-grams, with several centroids per class."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    floor,
    lit,
    log2,
    xxhash64,
)

from samefolk.limits import MODEL_BYTES
from samefolk.llm.batches import Kernel, apply_arrow_kernel, map_arrow_batches, slices
from samefolk.llm.frames import (
    hash_sampling_threshold,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from samefolk.llm.ngram_vectors import BUCKETS, NgramCounter, Vectors
from samefolk.sources.literals import literal_table
from samefolk.sources.versions import VersionedOutput

UNDETERMINED = "und"
CLUSTER_STEPS = 8

# Smaller clusters are more likely to be label noise than a variant of the language.
MIN_CLUSTER_SHARE = 0.05

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, n_ngrams bigint"


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized ``centroids`` and their ``languages``, sorted by language.

    ``usual`` maps each language to a baseline curve: ascending text sizes (log2 of the n-gram
    count) and the mean cosine similarity of training texts of each size to their nearest centroid.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    usual: Mapping[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model version from ``path``."""
        idf_row, *rows = sorted(
            VersionedOutput(spark, path).read().collect(), key=lambda row: row.place
        )
        return cls(
            np.frombuffer(idf_row.weights, "<f4"),
            tuple(row.lang for row in rows),
            np.array([np.frombuffer(row.weights, "<f4") for row in rows]),
            {row.lang: np.array(row.usual) for row in rows if row.usual},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new model version to ``path``: one IDF row, then one row per centroid."""
        curves = {lang: curve.tolist() for lang, curve in self.usual.items()}
        labeled_weights = zip([None, *self.languages], [self.idf, *self.centroids])
        rows = (
            (index, lang, weights.astype("<f4").tobytes(), curves.get(lang))
            for index, (lang, weights) in enumerate(labeled_weights)
        )
        schema = "place int, lang string, weights binary, usual array<array<double>>"
        VersionedOutput(spark, path).write(literal_table(spark, rows, schema))


def fit(
    docs: DataFrame, num_centroids: int = 4, max_examples: int = 1_000
) -> LanguageModel:
    """Train a model on the documents that contain letters and have a non-null ``lang``.

    Document frequencies and baseline similarities use all of these documents. Each language's
    centroids are fitted on a hash-based sample of at most ``max_examples`` documents.
    """
    labeled_docs = docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang", sanitized_text().alias("text"), xxhash64("doc_id", "text").alias("draw")
    )
    max_languages = MODEL_BYTES.of(docs) // (num_centroids * BUCKETS * 4)
    lang_stats = (
        labeled_docs.groupBy("lang")
        .agg(count("*"), F.min("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"over {max_languages} languages: raise {MODEL_BYTES.setting} for their model"
        )
    if not lang_stats:
        return LanguageModel(
            np.ones(BUCKETS, np.float32), (UNDETERMINED,), np.zeros((1, BUCKETS))
        )
    idf = _compute_idf(labeled_docs, sum(num_docs for _, num_docs, _ in lang_stats))
    thresholds = {
        lang: max(min_hash, hash_sampling_threshold(num_docs, max_examples))
        for lang, num_docs, min_hash in lang_stats
    }
    model = LanguageModel(
        idf, *_fit_centroids(labeled_docs, thresholds, idf, num_centroids, max_examples)
    )
    return replace(model, usual=_compute_baseline_similarities(labeled_docs, model))


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``rejected`` and ``n_ngrams``, based only on the text.

    ``lang_pred`` is the language of the nearest centroid, with ties broken by name, and ``score``
    is the cosine similarity to it. A text is ``rejected`` if it scores below ``min_score_ratio``
    times the baseline for its size; the baseline varies because short texts are far from every
    centroid. Text that is null or has no letters is labeled ``und``, scores 0 and is rejected. A
    model trained on no data predicts ``und`` for all texts but rejects only null or letterless ones.

    Each row is scored independently on its full text, so ids, duplicates and empty input need no
    special handling. Existing columns with the same names as the output columns are replaced.
    """
    return with_struct_fields(docs, _predict_language(model, min_score_ratio))


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Return the rows that ``identify_language`` does not reject, keeping the input schema."""
    prediction_col = unique_column_name(docs, "verdict")
    scored = docs.withColumn(prediction_col, _predict_language(model, min_score_ratio))
    return scored.filter(~col(prediction_col)["rejected"]).drop(prediction_col)


def _predict_language(model: LanguageModel, min_score_ratio: float) -> Column:
    def make_kernel() -> Kernel:
        counter = NgramCounter()
        centroid_labels = np.array(model.languages, object)

        def predict_batch(texts: pa.Array) -> dict:
            counts = counter.count(texts)
            num_ngrams = counts.sums(counts.values.astype(np.int64))
            similarities = counts.tf_idf(model.idf).dot(model.centroids)
            languages = np.where(
                num_ngrams > 0,
                centroid_labels[similarities.argmax(axis=1)],
                UNDETERMINED,
            )
            scores = similarities.max(axis=1).clip(0, 1).astype(float)
            baselines = np.zeros(len(texts))
            for language in set(languages) & set(model.usual):
                mask = languages == language
                baselines[mask] = np.interp(
                    np.log2(num_ngrams[mask]), *model.usual[language]
                )
            rejected = (num_ngrams == 0) | (scores < min_score_ratio * baselines)
            predictions = {
                "lang_pred": languages,
                "score": scores,
                "rejected": rejected,
            }
            return predictions | {"n_ngrams": num_ngrams}

        return predict_batch

    return apply_arrow_kernel(sanitized_text(), make_kernel, _PREDICTION_SCHEMA)


def _compute_idf(labeled_docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_docs_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        doc_counts = np.zeros(BUCKETS, np.int64)
        for chunk in slices(batch[0] for batch in batches):
            doc_counts += np.bincount(counter.count(chunk).buckets, minlength=BUCKETS)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = map_arrow_batches(
        labeled_docs.select("text"),
        count_docs_per_bucket,
        "bucket bigint, texts bigint",
    )
    total_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.bincount(
        total_counts["bucket"].to_numpy(), total_counts["texts"].to_numpy(), BUCKETS
    )
    idf = np.log((1 + num_docs) / (1 + doc_frequencies)) + 1
    return idf.astype(np.float32)


def _fit_centroids(
    labeled_docs: DataFrame,
    thresholds: Mapping[str, int],
    idf: np.ndarray,
    num_centroids: int,
    max_examples: int,
) -> tuple[tuple[str, ...], np.ndarray]:
    def cluster_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        vectors = []
        sample_hashes = []
        for batch in batches:
            lang, chunks = batch["lang"][:1], slices([batch["text"]])
            vectors += [
                pa.table(counter.count(texts).tf_idf(idf).columns()) for texts in chunks
            ]
            sample_hashes += batch["draw"].to_pylist()
        shuffled = Vectors.from_table(
            pa.concat_tables(vectors).take(np.argsort(sample_hashes))
        )
        centroids = _spherical_k_means(shuffled, num_centroids)
        yield pa.record_batch({"lang": lang, "centroids": [centroids.tobytes()]})

    threshold = create_map(
        *(lit(item) for pair in thresholds.items() for item in pair)
    )[col("lang")]
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = labeled_docs.filter(col("draw") <= threshold).withColumn(
        "turn", row_number
    )
    examples = sampled.filter(col("turn") <= max_examples)
    clustered = examples.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroids binary"
    )
    labeled_centroids = [
        (lang, centroid)
        for lang, centroid_bytes in sorted(clustered.collect())
        for centroid in np.frombuffer(centroid_bytes, np.float32).reshape(-1, BUCKETS)
    ]
    return tuple(lang for lang, _ in labeled_centroids), np.array(
        [centroid for _, centroid in labeled_centroids]
    )


def _spherical_k_means(vectors: Vectors, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids to shuffled, non-empty rows, seeding with the first ``k``."""
    num_rows = len(vectors.offsets) - 1

    def compute_centroids(
        cluster_ids: np.ndarray, selected_clusters: np.ndarray
    ) -> np.ndarray:
        flat_indices = vectors.spread(cluster_ids) * BUCKETS + vectors.buckets
        totals = np.bincount(flat_indices, vectors.values, (k + 1) * BUCKETS)
        sums = totals.reshape(-1, BUCKETS)[selected_clusters]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    centroids = compute_centroids(
        np.minimum(np.arange(num_rows), k), np.arange(min(num_rows, k))
    )
    for _ in range(CLUSTER_STEPS):
        assignments = vectors.dot(centroids).argmax(axis=1)
        cluster_sizes = np.bincount(assignments)
        meets_min_size = cluster_sizes >= min(
            MIN_CLUSTER_SHARE * num_rows, cluster_sizes.max()
        )
        centroids = compute_centroids(assignments, np.flatnonzero(meets_min_size))
    return centroids


def _compute_baseline_similarities(
    labeled_docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    correct_predictions = identify_language(labeled_docs, model).filter(
        "lang = lang_pred AND n_ngrams > 0"
    )
    log_size = log2("n_ngrams")
    means = (F.round(avg(column), 6) for column in (log_size, "score"))
    curves: dict[str, list] = {}
    for lang, _, *point in sorted(
        correct_predictions.groupBy("lang", floor(log_size)).agg(*means).collect()
    ):
        curves.setdefault(lang, [(0, 0)]).append(point)
    return {lang: np.transpose(curve) for lang, curve in curves.items()}
