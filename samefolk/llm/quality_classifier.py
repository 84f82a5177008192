"""Train a text quality classifier, a small set of weighted rules, on labelled documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from samefolk.llm.batches import apply_arrow_kernel
from samefolk.llm.frames import hash_sampling_threshold, sanitized_text
from samefolk.llm.repetition import WordBatch, count_bytes, compute_repetition_counts
from samefolk.llm.rule_ensemble import RuleEnsemble

# Each statistic is a ratio of two counts: (numerator, denominator).
STATISTICS = {
    "words": ("n_words", "one"),
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("stops", "n_words"),
    "commas_per_word": ("commas", "n_words"),
    "exclamations_per_word": ("exclamations", "n_words"),
    "digit_share": ("digits", "word_chars"),
    "short_word_share": ("short_words", "n_words"),
    "capitals_word_share": ("capitals_words", "n_words"),
    "letters_word_share": ("letters_words", "n_words"),
    "distinct_word_share": ("distinct_words", "n_words"),
    "dup_line_share": ("dup_line_chars", "line_chars"),
    "top_2gram_share": ("top_2gram_chars", "word_chars"),
    "dup_5gram_share": ("dup_5gram_chars", "word_chars"),
    "dup_10gram_share": ("dup_10gram_chars", "word_chars"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct of text-only features, all zero for null or empty text."""
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return docs.withColumn(
        "statistics",
        apply_arrow_kernel(sanitized_text(), lambda: _compute_statistics, schema),
    )


def fit(
    features_df: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a model on the output of ``with_statistics`` and the ``quality`` (0 or 1) in ``labels``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id. Null ids and
    other label values are ignored. Multiple labels for a document are resolved by majority vote,
    with ties resolved to 0.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (avg("quality") > 0.5).cast("int").alias("quality")
    )
    examples = features_df.select("doc_id", "statistics").join(
        majority_labels, "doc_id"
    )
    candidates = examples.filter(
        xxhash64("doc_id") <= hash_sampling_threshold(examples.count(), max_examples)
    )
    train_df = candidates.orderBy(xxhash64("doc_id"), "statistics").limit(max_examples)
    sample = train_df.select("quality", "statistics.*").toArrow()
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return RuleEnsemble.fit(features, sample["quality"].to_numpy())


def score(
    features_df: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text, even if null or empty, so ids, duplicates
    and empty inputs need no special handling. Existing columns with these names are overwritten.
    """
    scored = features_df.withColumn("score", model.probability(col("statistics")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch(texts)

    def count_matching_words(mask: pa.Array) -> np.ndarray:
        return words.per_text(mask.to_numpy(zero_copy_only=False)[words.codes])

    sorted_keys = np.sort(words.owners << 32 | words.codes)
    counts = compute_repetition_counts(words) | {
        "one": 1,
        "stops": count_bytes(texts, b".?"),
        "commas": count_bytes(texts, b",;:"),
        "exclamations": count_bytes(texts, b"!"),
        "digits": count_bytes(texts, b"0123456789"),
        "short_words": words.per_text(words.lengths <= 3),
        "capitals_words": count_matching_words(pc.utf8_is_upper(words.distinct)),
        "letters_words": count_matching_words(pc.utf8_is_alpha(words.distinct)),
        "distinct_words": words.per_text(np.diff(sorted_keys, prepend=-1) > 0),
    }
    return {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in STATISTICS.items()
    }
