"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input
columns, regardless of name. Every stage handles empty input and reads long texts untruncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from samefolk.llm import language, packing, pii, quality_rules, simhash
from samefolk.llm.corpus import read_documents
from samefolk.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from samefolk.llm.vocabulary import get_tokenizer_path
from samefolk.session import build_session
from samefolk.sources.scratch import RollingCheckpoint


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or symbol-heavy.

    Only the text is checked, so duplicate rows get the same result. Thresholds are inclusive.
    """
    return quality_rules.filter_by_quality(docs)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts matching no language.

    Null texts and texts without letters are dropped. Unlabelled rows are excluded from training
    but still filtered. If no row is labelled, every text containing a letter is kept. Duplicate
    rows get the same result.
    """
    return language.filter_identified_languages(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within Hamming distance 2.

    Each group keeps the row with the smallest id (nulls last). Exact duplicates collapse to one
    row, and all null, empty and blank texts are treated as a single group.
    """
    return simhash.deduplicate(docs, shingle_words=3, max_bits=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and update ``n_chars``, if present, for rewritten texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicates get the same output.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return pii.pseudonymise(
        docs, pii.get_secret_key(spark), report=None, length=length_column
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, then assign each chunk of token ids to a sequence.

    A null or empty text yields only the EOS token, and duplicate rows are packed separately.
    Chunks of equal length are placed in id order, nulls first.
    """
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
