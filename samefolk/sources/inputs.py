"""Input table schemas, with batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.sources.files import HadoopFileSystem

MIN_TASK_BYTES = 100_000
SPLIT_BYTES = 64 << 20

_ATTRIBUTES_SCHEMA = (
    "alias string, bio string, email string, region string, city string"
)

SCHEMAS = {
    "entities": "figure string, field string",
    "profile_payloads": (
        "payload_id bigint, figure string, attempt int, payload string, received_at timestamp_ntz"
    ),
    "post_payloads": (
        "payload_id bigint, platform string, alias string, payload string, "
        "received_at timestamp_ntz"
    ),
    "load_lines": "line_id bigint, platform string, kind string, line string",
    "profiles": (
        "platform string, alias string, bio string, original_figure string, email string, "
        "region string, city string"
    ),
    "activity": (
        "platform string, alias string, post string, likes bigint, shares bigint, "
        "comments bigint, date timestamp_ntz"
    ),
    "profile_vectors": (
        f"record_id bigint, platform string, {_ATTRIBUTES_SCHEMA}, embedding array<double>, "
        "embedded_at timestamp_ntz"
    ),
    "profile_updates": (
        f"update_id bigint, change_type string, platform string, {_ATTRIBUTES_SCHEMA}, "
        "changed_at timestamp_ntz"
    ),
    "lookup_requests": (
        "request_id bigint, search_text string, top_k int, requested_at timestamp_ntz"
    ),
    "match_reviews": (
        "review_id bigint, record_a bigint, record_b bigint, is_match boolean, "
        "logged_at timestamp_ntz"
    ),
    "lookup_vectors": (
        "request_id bigint, embedding array<double>, top_k int, requested_at timestamp_ntz"
    ),
    "model_tokens": "token string, weights array<double>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing. Its first column must be an id.

    A table too small to give every core its own input split is repartitioned by that id.
    """
    df = read_table(spark, folder, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = HadoopFileSystem(spark, f"{folder}/{name}.parquet").size()
    num_partitions = min(parallelism, size_bytes // MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= parallelism * SPLIT_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0])


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects the plain path of a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
