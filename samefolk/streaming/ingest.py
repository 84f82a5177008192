"""Streaming ingestion of raw payloads and profile changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import DataStreamWriter

from samefolk.functions.identity import master_id
from samefolk.ingest import post_payloads, profile_payloads
from samefolk.ingest.profile_payloads import MAX_ATTEMPTS
from samefolk.model import ACCOUNT_KEY
from samefolk.profiles.updates import deciding_updates
from samefolk.sources.inputs import SCHEMAS
from samefolk.sources.warehouse import REJECTED_PARTITION, route
from samefolk.streaming.job import StreamJob
from samefolk.streaming.repeats import deduplicate_stream
from samefolk.streaming.tables import UpsertTable


class PostIngest(StreamJob):
    """Deduplicates post payloads and appends each to its platform or the rejected partition."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = post_payloads.judge(
            deduplicate_stream(stream_df, ["payload_id"])
        )
        routed_df = validated_df.withColumn(
            "route", route(rejected=col("outcome") != "kept")
        )
        sink = routed_df.writeStream.format("parquet").partitionBy("route")
        return sink.option("path", f"{self.folder}/posts")

    def result(self) -> DataFrame:
        accepted_df = self._stored().filter(col("route") != REJECTED_PARTITION)
        return accepted_df.select(*post_payloads.POST_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return the rejected payloads with their rejection reasons."""
        rejected_df = self._stored().filter(col("route") == REJECTED_PARTITION)
        return rejected_df.select(*post_payloads.REJECT_COLUMNS)

    def _stored(self) -> DataFrame:
        schema = (
            f"{SCHEMAS['post_payloads']}, post string, outcome string, route string"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/posts")


class ProfileAttempts(StreamJob):
    """Tracks each person's ingestion state: accepted, awaiting a retry, or requiring fallback."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "figure string, state string, n_attempts bigint, attempt int, payload_id bigint"
        self._states = UpsertTable(spark, f"{folder}/states", schema, ["figure"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        validated_df = profile_payloads.judge(
            stream_df.filter(profile_payloads.counts_as_attempt())
        )
        valid_attempt = when(col("status") == "valid", struct("attempt", "payload_id"))
        # Count distinct attempts with a bitmask to keep the aggregation state a fixed size.
        attempt_count = expr("bigint(bit_count(bit_or(shiftleft(1, attempt))))")
        state = (
            when(col("first").isNotNull(), "accepted")
            .when(col("n_attempts") == MAX_ATTEMPTS, "fallback")
            .otherwise("waiting")
        )
        return self._states.sink(
            validated_df.groupBy("figure")
            .agg(attempt_count.alias("n_attempts"), F.min(valid_attempt).alias("first"))
            .select("figure", state.alias("state"), "n_attempts", "first.*")
        )

    def result(self) -> DataFrame:
        return self._states.read()


class ProfileUpserts(StreamJob):
    """Maintains the current profile and master ID of every account.

    Deletes are retained as tombstones, so an older upsert that arrives late cannot undo them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "platform string, alias string, bio string, email string, region string, city string, "
            "master_id string, update_id bigint, changed_at timestamp_ntz, change_type string"
        )
        self._profiles = UpsertTable(spark, f"{folder}/profiles", schema, ACCOUNT_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._profiles.sink(
            deciding_updates(stream_df).withColumn("master_id", master_id())
        )

    def result(self) -> DataFrame:
        return (
            self._profiles.read().filter("change_type = 'upsert'").drop("change_type")
        )
