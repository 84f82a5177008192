"""Corpus table readers and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from samefolk.sources.files import HadoopFileSystem

MIN_TASK_BYTES = 500_000
SMALLEST_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small for one file split per core."""
    docs = read_table(spark, input_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = HadoopFileSystem(spark, f"{input_dir}/documents.parquet").size()
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    if num_partitions < 2 or input_bytes >= num_cores * SMALLEST_SPLIT_BYTES:
        return docs
    return docs.repartition(num_partitions, "doc_id")


def held_out() -> Column:
    """Return whether a document is in the 25% held out from all training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
