"""Tests for language identification on synthetic alphabets and held-out documents."""

import zlib

from samefolk.llm import language, queries
from tests.llm.support import (
    bag,
    documents,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
)

# One synthetic language uses two scripts, so a single centroid cannot represent it.
ALPHABETS = [("aa", "etaoinsh"), ("bb", "kzuyvwpq"), ("bb", "абвгдеик")]
TRAINING_ROWS = [
    (seed, random_text(seed, 20 + 5 * seed, alphabet), lang)
    for seed, (lang, alphabet) in enumerate(ALPHABETS * 20)
]


def test_identifies_known_languages_and_rejects_unknown(spark, tmp_path):
    invalid_rows = [
        (900, random_text(0, 99, "αβγδεζ"), None),
        (901, None, "cc"),
        (902, "123", "cc"),
    ]
    fitted_model = language.fit(
        documents(spark, TRAINING_ROWS + invalid_rows), max_examples=15
    )
    fitted_model.save(spark, str(tmp_path))
    model = language.LanguageModel.load(spark, str(tmp_path))
    assert set(model.languages) == {"aa", "bb"} and len(model.languages) > 2
    texts = [random_text(77, 60, alphabet) for _, alphabet in ALPHABETS]
    rows = make_edge_case_rows(
        [*texts, texts[0].upper(), random_text(77, 60, "αβγδεζ")]
    )
    docs_df = documents(spark, rows)
    actual = language.identify_language(docs_df, model).collect()
    assert bag((row.doc_id, row.text) for row in actual) == bag(rows)
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in actual}
    assert [predictions[i] for i in range(4)] == [
        (lang, False) for lang in ("aa", "bb", "bb", "aa")
    ]
    assert predictions[4][1]
    for row in actual:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and has_letters == (row.lang_pred in ("aa", "bb"))
        assert has_letters or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0,
            True,
        )
    filtered_df = language.filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.filter("score = 'own'").count() == sum(
        not row.rejected for row in actual
    )


def test_fit_learns_language_from_single_duplicated_row(spark):
    assert language.fit(
        documents(spark, TRAINING_ROWS[:1] * 500), max_examples=1
    ).languages == ("aa",)


def test_empty_model_rejects_only_texts_without_letters(spark):
    model = language.fit(documents(spark, []))
    assert language.identify_language(documents(spark, []), model).isEmpty()
    result_df = language.identify_language(
        documents(spark, [(1, "word"), (2, "42")]), model
    )
    predictions = result_df.select("doc_id", "lang_pred", "score", "rejected").collect()
    assert bag(predictions) == [(1, "und", 0, False), (2, "und", 0, True)]


def test_predicts_language_of_held_out_documents(spark, sample):
    expected_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(sample, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_stored_rows(sample, "labels")
        if row["quality"] == 1
    }
    actual = queries.language_id(spark, sample).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(
        row.rejected for row in actual if row.doc_id in high_quality_ids
    ) <= 0.01 * len(high_quality_ids)
