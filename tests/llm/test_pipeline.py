"""End-to-end tests for the corpus pipeline. All texts and the email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from samefolk.llm import bpe
from samefolk.llm.vocabulary import get_tokenizer_path
from samefolk.sources.scratch import spill
from tests.llm.support import EDGE_CASE_TEXTS, bag, documents, random_text

EMAIL_ADDRESS = "sal.tide@example.org"
CLEAN_ROWS = [(n, random_text(n, 80 + 20 * n), "aa") for n in range(30)] + [
    (30, random_text(30, 20_000), None)
]
PII_ROW = (None, f"{random_text(40, 200)} {EMAIL_ADDRESS}", "aa")
FOREIGN_LANGUAGE_ROW = (50, random_text(50, 100, "αβγδεζηθ"), None)
DUPLICATE_ROWS = [
    CLEAN_ROWS[3],
    (60, CLEAN_ROWS[4][1].upper(), "aa"),
    (61, CLEAN_ROWS[30][1] + " more", None),
]
LOW_QUALITY_ROWS = [
    (70 + n, text, "aa") for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50])
]


def test_each_stage_affects_only_its_target_rows(spark):
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            PII_ROW,
            FOREIGN_LANGUAGE_ROW,
            *DUPLICATE_ROWS,
            *LOW_QUALITY_ROWS,
        ],
    )
    results = [docs.withColumn("n_chars", length("text").cast("bigint"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(spill(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    quality_filtered, language_filtered, deduplicated, anonymized = (
        result.collect() for result in results[1:-1]
    )
    assert bag(row[:3] for row in quality_filtered) == bag(
        [*CLEAN_ROWS, PII_ROW, FOREIGN_LANGUAGE_ROW, *DUPLICATE_ROWS]
    )
    assert bag(row[:3] for row in language_filtered) == bag(
        [*CLEAN_ROWS, PII_ROW, *DUPLICATE_ROWS]
    )
    assert bag(row[:3] for row in deduplicated) == bag([*CLEAN_ROWS, PII_ROW])
    assert bag(row[:3] for row in anonymized if row.doc_id is not None) == bag(
        CLEAN_ROWS
    )
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in anonymized
    )
    pieces = (
        bpe.decode(results[-1], get_tokenizer_path("byte_bpe_50k.json"))
        .orderBy("piece")
        .collect()
    )
    for row in anonymized:
        assert (
            "".join(p.decoded for p in pieces if p.doc_id == row.doc_id)
            == row.text + "#"
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )
