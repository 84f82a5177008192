"""Test repetition counts against a Python reference and the rule ensemble on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from samefolk.llm import quality_classifier, quality_rules, queries, repetition
from samefolk.llm.rule_ensemble import RuleEnsemble
from samefolk.sources.literals import literal_table
from tests.llm.support import (
    WORD_PATTERN,
    bag,
    documents,
    make_edge_case_rows,
    random_text,
    uses_python_workers,
    read_stored_rows,
)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "few_words": random_text(1, 19),
    "repeat_words": " ".join([random_text(2, 12)] * 3),
    "dup_lines": "".join(
        f"{random_text(n, 3)}\nreadmoreaboutthishere\n" for n in range(12)
    ),
    "top_2gram": " ".join(
        f"purchase immediately {random_text(n, 3)}" for n in range(12)
    ),
    "dup_5gram": " ".join(f"{random_text(n % 6, 6)} {n}" for n in range(12)),
    "symbols": random_text(3, 40).replace(" ", " | "),
}


def plain_counts(text):
    words, text = WORD_PATTERN.findall(text or ""), text or ""
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    counts = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))),
    }
    for n in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        duplicate_counts = {
            ngram: count for ngram, count in Counter(ngrams).items() if count > 1
        }
        covered_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in duplicate_counts
            for offset in range(n)
        }
        if n < 5:
            top_chars = max(
                (
                    count * len("".join(ngram))
                    for ngram, count in duplicate_counts.items()
                ),
                default=0,
            )
            counts[f"top_{n}gram_chars"] = min(top_chars, counts["word_chars"])
        counts[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered_indices)
        if n == 8:
            counts["n_repeat_words"] = len(covered_indices)
    return counts


FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a a a a ", "bé ", "#", "\n", "\r\n", " ", "\x1c"]
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=5))
def test_batch_repetition_counts_match_reference(texts):
    actual = repetition.compute_repetition_counts(
        repetition.WordBatch(pa.array(["unused", *texts])[1:])
    )
    assert pa.table(actual).to_pylist() == list(map(plain_counts, texts))


def test_low_quality_texts_fail_expected_rules_and_prose_passes(spark):
    rows = make_edge_case_rows([*LOW_QUALITY_TEXTS.values(), random_text(4, 20)])
    docs = documents(spark, rows)
    actual = quality_rules.judge(docs).collect()
    assert bag((row.doc_id, row.text) for row in actual) == bag(rows)
    by_text = {row.text: row for row in actual}
    assert all(
        rule in by_text[text].failed_rules for rule, text in LOW_QUALITY_TEXTS.items()
    )
    for row in actual:
        assert plain_counts(row.text).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (
            not row.base_failed and row.text not in LOW_QUALITY_TEXTS.values()
        )
    filtered = quality_rules.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert filtered.filter("kept = 'own'").count() == sum(row.kept for row in actual)


def test_rejects_short_texts_with_consecutive_repeated_words(spark):
    # Synthetic texts in which each word appears three, four or five times in a row.
    repetitive_texts = [
        " ".join(f"word{n}" for n in range(40 // repeats) for _ in range(repeats))
        for repeats in (3, 4, 5)
    ]
    valid_text = f"{random_text(5, 4)}\n{random_text(6, 20)}\n{random_text(5, 4)}"
    docs = documents(
        spark,
        [(n, text, None) for n, text in enumerate([*repetitive_texts, valid_text])],
    )
    by_text = {row.text: row for row in quality_rules.judge(docs).collect()}
    assert [by_text[text].kept for text in repetitive_texts] == [False] * 3
    assert all("dup_2gram" in by_text[text].failed_rules for text in repetitive_texts)
    assert [row.text for row in quality_rules.filter_by_quality(docs).collect()] == [
        valid_text
    ]


def test_rules_retain_high_quality_sample_documents(spark, sample):
    by_id = {
        row.doc_id: row for row in queries.repetition_rules(spark, sample).collect()
    }
    for doc in read_stored_rows(sample, "documents"):
        assert (
            plain_counts(doc["text"]).items() <= by_id[doc["doc_id"]].asDict().items()
        )
    high_quality = [
        by_id[row["doc_id"]]
        for row in read_stored_rows(sample, "labels")
        if row["quality"] == 1
    ]
    assert sum(
        not row.kept and not row.base_failed for row in high_quality
    ) <= 0.02 * len(high_quality)


def test_ensemble_learns_conjunction_with_few_rules(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3_000) for name in "abcd"}
    true_labels = (features["a"] > 0.3) & (features["b"] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(3_000) < 0.05)).astype(int)
    train_features = {name: values[:2_000] for name, values in features.items()}
    model = RuleEnsemble.fit(train_features, noisy_labels[:2_000], penalty=0.01)
    assert (
        0 < len(model.weights) <= 12
        and RuleEnsemble.from_json(model.to_json()) == model
    )
    test_df = spark.createDataFrame(pa.table(features | {"truth": true_labels})[2_000:])
    scored = test_df.withColumn("score", model.probability(struct(*features)))
    assert scored.filter(
        "(score >= 0.7) = truth"
    ).count() >= 970 and not uses_python_workers(scored)


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows(
        [random_text(n, 40) + " ###" * 30 * (n % 2) for n in range(60)]
    )
    features = quality_classifier.with_statistics(documents(spark, rows))
    label_rows = [(n, 1 - n % 2) for n in range(50)] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (55, None),
        (56, 7),
    ]
    labels = literal_table(spark, label_rows, "doc_id bigint, quality int")
    actual = quality_classifier.score(
        features, quality_classifier.fit(features, labels)
    ).collect()
    assert bag((row.doc_id, row.text) for row in actual) == bag(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2 for row in actual if row.doc_id in range(60)
    )
    assert quality_classifier.fit(features, labels.limit(0)) == RuleEnsemble(0.0, {})


def test_empty_input_returns_empty_results(spark):
    features = quality_classifier.with_statistics(documents(spark, []))
    assert quality_classifier.score(features, RuleEnsemble(0.0, {})).isEmpty()
    assert quality_rules.judge(documents(spark, [])).isEmpty()


def test_classifier_accuracy_on_held_out_labels(spark, sample):
    by_id = {row.doc_id: row for row in queries.quality_scores(spark, sample).collect()}
    assert len(by_id) == len(read_stored_rows(sample, "documents"))
    held_out = [
        row
        for row in read_stored_rows(sample, "labels")
        if by_id[row["doc_id"]].held_out
    ]
    n_correct = sum(
        by_id[row["doc_id"]].predicted == row["quality"] for row in held_out
    )
    assert n_correct >= 0.93 * len(held_out)
