"""Profile jobs, each reading from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.model import PLATFORMS
from samefolk.profiles.nesting import (
    join_profiles_to_posts,
    find_hot_accounts,
    paginate_posts,
)
from samefolk.sources.inputs import read_table, read_tables
from samefolk.sources.warehouse import Warehouse


def join_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join profiles to their posts as flat rows, for tools that cannot read arrays."""
    profiles, activity = read_tables(spark, sf_dir, "profiles", "activity")
    return join_profiles_to_posts(profiles, activity)


def activity_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nest every account's posts in pages of bounded size, regardless of its post count."""
    return paginate_posts(
        read_table(spark, sf_dir, "activity").dropna(subset=["alias"])
    )
