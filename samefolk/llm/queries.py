"""Queries that run the corpus operators on full tables, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from samefolk.llm import (
    bpe,
    credentials,
    embedding_dedup,
    language,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from samefolk.llm.corpus import held_out, read_documents, read_table
from samefolk.llm.vocabulary import get_tokenizer_path
from samefolk.sources.scratch import spill
from samefolk.sources.versions import VersionedOutput
from samefolk.sources.warehouse import get_job_folder

SEQUENCE_TOKENS = 1_024
EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the credentials in every document, and count those of the three base kinds."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in credentials.BASE_RULES]
    return credentials.scan_for_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in every document with surrogates."""
    rewritten = pii.pseudonymise(_read_texts(spark, sf_dir), pii.get_secret_key(spark))
    return rewritten.withColumn("n_replaced", size("replacements").cast("bigint"))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.98 and select one per cluster."""
    return embedding_dedup.find_near_duplicates(read_table(spark, sf_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizers: str = "") -> DataFrame:
    """BPE-encode every document using a lexicon of frequent words, then decode it."""
    docs = _read_texts(spark, sf_dir)
    lexicon = bpe.Lexicon.compile(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizers)
    )
    return bpe.encode(docs, lexicon, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and run it on all of them."""
    docs = read_documents(spark, sf_dir)
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~held_out()))
    )
    prediction_cols = ("lang_pred", "score", "rejected")
    return predictions.select("doc_id", held_out().alias("held_out"), *prediction_cols)


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    clusters = simhash.near_duplicates(read_documents(spark, sf_dir))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def slot_sharding(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to size-balanced shards, with ``slot`` as the position within the shard.

    If the warehouse has a shard map from a previous run, it is rebalanced rather than rebuilt.
    """
    checksum = crc32(coalesce("text", lit("")))
    sized_docs = sharding.with_size_and_hash(read_table(spark, sf_dir, "documents"))
    records = spill(
        sized_docs.select("doc_id", "size", "text_hash", checksum.alias("text_crc32"))
    )
    folder = f"{get_job_folder(spark, 'slot_sharding')}/shard_map"
    if VersionedOutput(spark, folder).numbers():
        shard_map = sharding.ShardMap.load(spark, folder).rebalanced(records, shards)
    else:
        shard_map = sharding.ShardMap.plan(records, shards)
    version = shard_map.save(spark, folder)
    return sharding.with_shard_position(shard_map.assign(records), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(version).alias("map_version"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels of 75% of the documents and score all of them."""
    features_df = spill(
        quality_classifier.with_statistics(_read_texts(spark, sf_dir)).drop("text")
    )
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    scored = quality_classifier.score(
        features_df, quality_classifier.fit(features_df, labels)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def best_fit_packing(
    spark: SparkSession, sf_dir: str, tokenizers: str = ""
) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, splitting only oversized documents."""
    tokenizer = get_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    chunks = packing.tokenize_and_chunk(
        _read_texts(spark, sf_dir), tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the quality rules."""
    evaluated = quality_rules.judge(_read_texts(spark, sf_dir)).drop("text")
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return evaluated.select(*dict.fromkeys(leading_cols.split() + evaluated.columns))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")
