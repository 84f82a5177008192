"""Entry points that run each streaming job over all available data in a folder of input tables.

With ``spark.samefolk.warehouse`` set, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from samefolk.functions.times import before
from samefolk.matching.records import read_records
from samefolk.sources.inputs import read_stream
from samefolk.sources.warehouse import get_job_folder
from samefolk.streaming.activity import AccountVectors, CrossPosts, DailyActivity
from samefolk.streaming.ingest import PostIngest, ProfileAttempts, ProfileUpserts
from samefolk.streaming.matching import LiveMasters, NewProfileDecisions


def stream_post_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest post payloads exactly once as they arrive, quarantining invalid ones."""
    job = PostIngest(spark, get_job_folder(spark, "stream_post_ingest"))
    return job.catch_up(read_stream(spark, sf_dir, "post_payloads"))


def stream_profile_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the state of each person's payload attempts: accepted, waiting or fallback."""
    job = ProfileAttempts(spark, get_job_folder(spark, "stream_profile_attempts"))
    return job.catch_up(read_stream(spark, sf_dir, "profile_payloads"))


def stream_profile_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of current profiles and their master IDs from the change stream."""
    job = ProfileUpserts(spark, get_job_folder(spark, "stream_profile_upserts"))
    return job.catch_up(read_stream(spark, sf_dir, "profile_updates"))


def stream_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily post and engagement totals per platform, ignoring duplicate rows."""
    job = DailyActivity(spark, get_job_folder(spark, "stream_daily_activity"))
    return job.catch_up(read_stream(spark, sf_dir, "activity"))


def stream_account_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each account's word-hashing vector as its posts arrive."""
    job = AccountVectors(spark, get_job_folder(spark, "stream_account_vectors"))
    return job.catch_up(read_stream(spark, sf_dir, "activity"))


def stream_cross_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect accounts on different platforms that publish the same text within 30 minutes."""
    job = CrossPosts(spark, get_job_folder(spark, "stream_cross_posts"))
    return job.catch_up(read_stream(spark, sf_dir, "activity"))


def stream_match_new_profiles(
    spark: SparkSession, sf_dir: str, new_since: str = "2024-12-01"
) -> DataFrame:
    """Match newly embedded profiles against existing ones and label each link, review or new."""
    is_existing = before("embedded_at", new_since)
    base_df = read_records(spark, sf_dir).filter(is_existing)
    job = NewProfileDecisions(
        spark, get_job_folder(spark, "stream_match_new_profiles"), base_df
    )
    return job.catch_up(
        read_stream(spark, sf_dir, "profile_vectors").filter(~is_existing)
    )


def stream_master_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each record's best matches and confidence grade as vectors arrive."""
    job = LiveMasters(spark, get_job_folder(spark, "stream_master_records"))
    return job.catch_up(read_stream(spark, sf_dir, "profile_vectors"))
