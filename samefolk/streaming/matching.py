"""Streaming jobs that match newly embedded profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from samefolk.matching.incremental import compute_master_upserts, build_initial_masters
from samefolk.matching.records import filter_usable_records
from samefolk.model import LINK_DISTANCE, MATCH_DISTANCE
from samefolk.operators.neighbours import Search
from samefolk.sources.scratch import spill
from samefolk.streaming.job import StreamJob
from samefolk.streaming.tables import AppendTable, UpsertTable

_RECORD_COLUMNS = ("record_id", "platform", "embedding")


class NewProfileDecisions(StreamJob):
    """Matches incoming records against a static ``base_df`` and labels each link, review or new."""

    def __init__(self, spark: SparkSession, folder: str, base_df: DataFrame):
        super().__init__(spark, folder)
        self._base = spill(base_df.select("record_id", "embedding"))
        schema = "record_id bigint, platform string, match_id bigint, distance double, decision string"
        self._decisions = AppendTable(spark, f"{folder}/decisions", schema)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            filter_usable_records(stream_df)
            .select(*_RECORD_COLUMNS)
            .writeStream.foreachBatch(self._take_in)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        decision = (
            when(col("distance") < LINK_DISTANCE, "link")
            .when(col("distance") < MATCH_DISTANCE, "review")
            .otherwise("new")
        )
        neighbours_df = Search().run_few(batch_df, self._base)
        matched_df = batch_df.drop("embedding").join(neighbours_df, "record_id", "left")
        self._decisions.append(matched_df.withColumn("decision", decision), batch_id)

    def result(self) -> DataFrame:
        return self._decisions.read()


class LiveMasters(StreamJob):
    """Maintains each record's best matches and confidence grade across all records seen so far."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        record_schema = "record_id bigint, platform string, embedding array<double>"
        master_schema = (
            "record_id bigint, winner_ids array<bigint>, platform_count bigint, "
            "avg_match_distance double, confidence_score string, "
            "winners array<struct<match_platform:string,match_id:bigint,distance:double>>"
        )
        self._records = AppendTable(spark, f"{folder}/records", record_schema)
        self._masters = UpsertTable(
            spark, f"{folder}/masters", master_schema, ["record_id"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            filter_usable_records(stream_df)
            .select(*_RECORD_COLUMNS)
            .writeStream.foreachBatch(self._take_in)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.append(batch_df, batch_id)
        new_df = self._records.batch(batch_id)
        existing_df = self._records.read(before=batch_id)
        if batch_id == 0:
            upserts_df = build_initial_masters(new_df, "record_id")
        else:
            upserts_df = compute_master_upserts(
                self._masters.read(before=batch_id), existing_df, new_df, "record_id"
            )
        self._masters.merge(upserts_df, batch_id)

    def result(self) -> DataFrame:
        return self._masters.read().drop("winners")
