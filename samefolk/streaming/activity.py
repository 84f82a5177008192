"""Streaming jobs over post activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter

from samefolk.embedding.job import embed_accounts
from samefolk.embedding.word_hashing import WordHashing
from samefolk.functions.identity import digest, row_digest
from samefolk.functions.text import trim_whitespace
from samefolk.matching.echoes import (
    count_echoes,
    to_time_bucketed_postings,
    sum_echo_counts,
    filter_candidate_postings,
)
from samefolk.model import ACCOUNT_KEY, ENGAGEMENT_COLUMNS
from samefolk.sources.scratch import checkpoint
from samefolk.streaming.job import StreamJob
from samefolk.streaming.repeats import deduplicate_stream
from samefolk.streaming.tables import AppendTable, UpsertTable


class DailyActivity(StreamJob):
    """Aggregates posts, distinct authors and engagement by platform and day, ignoring duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in ("n_posts", "n_accounts", *ENGAGEMENT_COLUMNS)
        )
        schema = f"platform string, day date, {metrics_ddl}"
        self._totals = UpsertTable(
            spark, f"{folder}/totals", schema, ["platform", "day"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Explode each row into a post hash and an author hash. A single deduplication keeps the
        # first daily occurrence of each, which turns the exact distinct count into a plain count.
        dedup_hashes = array(row_digest(stream_df.columns), digest("alias"))
        is_post = col("kind") == 0

        def sum_metric(name: str) -> Column:
            return coalesce(F.sum(when(is_post, col(name))), lit(0)).alias(name)

        exploded_df = stream_df.dropna(subset=["date"]).select(
            "platform",
            col("date").cast("date").alias("day"),
            *ENGAGEMENT_COLUMNS,
            posexplode(dedup_hashes).alias("kind", "sighting"),
        )
        dedup_key = ["platform", "day", "kind", "sighting"]
        return self._totals.sink(
            deduplicate_stream(exploded_df.filter("sighting IS NOT NULL"), dedup_key)
            .groupBy("platform", "day")
            .agg(
                count_if(is_post).alias("n_posts"),
                count_if(~is_post).alias("n_accounts"),
                *map(sum_metric, ENGAGEMENT_COLUMNS),
            )
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class AccountVectors(StreamJob):
    """Updates each account's word-hashing vector by adding the vector of its new posts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "platform string, alias string, n_posts bigint, embedding array<double>"
        )
        self._vectors = UpsertTable(spark, f"{folder}/vectors", schema, ACCOUNT_KEY)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.select(*ACCOUNT_KEY, "post")
            .dropna()
            .writeStream.foreachBatch(self._take_in)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        delta_df = checkpoint(embed_accounts(batch_df, WordHashing()))
        existing_df = self._vectors.read(before=batch_id).toDF(
            *ACCOUNT_KEY, "old_posts", "old_embedding"
        )
        affected_df = existing_df.join(
            delta_df.select(*ACCOUNT_KEY), list(ACCOUNT_KEY), "semi"
        )
        summed_embedding = zip_with(
            "embedding", "old_embedding", lambda new, old: new + old
        )
        totals = {
            "n_posts": col("n_posts") + coalesce("old_posts", lit(0)),
            "embedding": coalesce(summed_embedding, "embedding"),
        }
        self._vectors.merge(
            delta_df.join(affected_df, list(ACCOUNT_KEY), "left").withColumns(totals),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._vectors.read()


class CrossPosts(StreamJob):
    """Counts same-text posts within a time window for each cross-platform pair of accounts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        posting_schema = (
            "platform string, alias string, text binary, slot bigint, time bigint"
        )
        pair_schema = (
            "platform_a string, alias_a string, platform_b string, alias_b string"
        )
        self._postings = AppendTable(spark, f"{folder}/postings", posting_schema)
        self._echoes = AppendTable(
            spark,
            f"{folder}/echoes",
            f"{pair_schema}, n_echoes bigint, first_date timestamp_ntz",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        posts_df = (
            stream_df.select(*ACCOUNT_KEY, "post", "date")
            .dropna()
            .filter(trim_whitespace("post") != "")
        )
        postings_df = to_time_bucketed_postings(posts_df)
        return deduplicate_stream(
            postings_df, postings_df.columns
        ).writeStream.foreachBatch(self._take_in)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._postings.append(batch_df, batch_id)
        new_df = self._postings.batch(batch_id)
        candidates_df = filter_candidate_postings(
            self._postings.read(before=batch_id), new_df
        )
        self._echoes.append(count_echoes(new_df, candidates_df), batch_id)

    def result(self) -> DataFrame:
        return sum_echo_counts(self._echoes.read())
