"""Link accounts by email, alias and identical posts, without using embeddings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    length,
    row_number,
    size,
    struct,
)

from samefolk.functions.identity import digest
from samefolk.functions.text import normalize_name, normalize_email, trim_whitespace
from samefolk.model import ACCOUNT_KEY
from samefolk.operators.strings import find_similar_names
from samefolk.sources.scratch import checkpoint

ACCOUNT_PAIR = ("platform_a", "alias_a", "platform_b", "alias_b")
# Shorter names are within two edits of too many unrelated ones.
MIN_NAME_LENGTH = 6
# Text posted by more accounts than this is treated as boilerplate and ignored for linking.
MAX_AUTHORS = 10


def find_shared_emails(profiles: DataFrame) -> DataFrame:
    """Return one row per email address used by accounts on at least two platforms."""
    account_emails = (
        profiles.select(normalize_email("email").alias("address"), *ACCOUNT_KEY)
        .dropna()
        .distinct()
    )
    first_account = F.min(struct(*ACCOUNT_KEY))
    return (
        account_emails.groupBy("address")
        .agg(
            count("*").alias("n_accounts"),
            size(collect_set("platform")).cast("bigint").alias("n_platforms"),
            first_account["platform"].alias("first_platform"),
            first_account["alias"].alias("first_alias"),
        )
        .filter("n_platforms > 1")
    )


def find_similar_aliases(profiles: DataFrame) -> DataFrame:
    """Find cross-platform account pairs whose normalized aliases are within edit distance 2."""
    normalized = (
        profiles.select(*ACCOUNT_KEY)
        .distinct()
        .withColumn("name", normalize_name("alias"))
    )
    accounts = checkpoint(normalized.filter(length("name") >= MIN_NAME_LENGTH))
    names = accounts.select("name").distinct()
    symmetric_expr = "inline(array(struct(name_a, name_b), struct(name_b AS name_a, name_a AS name_b)))"
    pairs = find_similar_names(names).selectExpr(symmetric_expr, "edits")
    pairs = pairs.union(names.selectExpr("name", "name", "0"))
    # Pair platforms before accounts to avoid join fan-out from duplicate names on one platform.
    name_platforms = accounts.select("name", "platform").distinct()
    return (
        pairs.join(name_platforms.toDF("name_b", "platform_b"), "name_b")
        .join(accounts.toDF("platform_a", "alias_a", "name_a"), "name_a")
        .filter("platform_a < platform_b")
        .join(
            accounts.toDF("platform_b", "alias_b", "name_b"), ["name_b", "platform_b"]
        )
        .select(*ACCOUNT_PAIR, "edits")
    )


def shared_texts(activity: DataFrame, max_authors: int = MAX_AUTHORS) -> DataFrame:
    """Count the distinct non-boilerplate posts shared by each cross-platform account pair."""
    posts = activity.withColumn("post", trim_whitespace("post")).filter(
        "alias IS NOT NULL AND post != ''"
    )
    text_authors = posts.select(digest("post").alias("text"), *ACCOUNT_KEY).distinct()
    # max_authors + 1 rows are enough to detect boilerplate, so avoid shuffling or collecting more.
    author_rank = row_number().over(Window.partitionBy("text").orderBy(*ACCOUNT_KEY))
    return (
        text_authors.withColumn("place", author_rank)
        .filter(col("place") <= max_authors + 1)
        .groupBy("text")
        .agg(collect_list(struct(*ACCOUNT_KEY)).alias("authors"))
        .filter(size("authors").between(2, max_authors))
        .selectExpr("inline(authors) AS (platform_a, alias_a)", "authors")
        .selectExpr("platform_a", "alias_a", "inline(authors) AS (platform_b, alias_b)")
        .filter("platform_a < platform_b")
        .groupBy(*ACCOUNT_PAIR)
        .agg(count("*").alias("shared_texts"))
    )
