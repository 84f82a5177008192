"""Person-level aggregations. ``members`` are records with their ``person_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from samefolk.functions.text import trim_whitespace
from samefolk.functions.times import to_microseconds
from samefolk.model import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    ENGAGEMENT_COLUMNS,
    UNKNOWN_CITY,
    UNKNOWN_REGION,
)
from samefolk.operators.ordered import OrderedGroups
from samefolk.operators.skew import skew_join


def build_golden_records(members: DataFrame) -> DataFrame:
    """Build one row per person with each attribute's surviving value and its ``<name>_source``.

    The most frequent value survives, ignoring case and surrounding whitespace. The latest record
    breaks ties and supplies the spelling. Blanks and placeholders are excluded.
    """
    records = members.withColumn("platform_name", col("platform"))
    unpivoted = records.unpivot(
        ["person_id", "record_id", "embedded_at"],
        ["platform_name", *ATTRIBUTES],
        "field",
        "raw",
    ).withColumn("value", trim_whitespace("raw"))
    # Treat the platform as another attribute to get record and platform counts in the same pass.
    is_platform = col("field") == "platform_name"
    normalized_value = when(is_platform, col("raw")).otherwise(lower("value"))
    is_eligible = is_platform | ~normalized_value.isin(
        "", UNKNOWN_REGION.lower(), UNKNOWN_CITY.lower()
    )
    value_counts = (
        unpivoted.filter(is_eligible)
        .groupBy("person_id", "field", normalized_value.alias("choice"))
        .agg(
            count("*").alias("votes"),
            F.max(struct("embedded_at", "record_id", "value")).alias("latest"),
        )
    )
    surviving_values = value_counts.groupBy("person_id").agg(
        F.sum(when(is_platform, col("votes"))).alias("n_records"),
        count_if(is_platform).alias("platform_count"),
        *(
            F.max(when(col("field") == name, struct("votes", "latest"))).alias(name)
            for name in ATTRIBUTES
        ),
    )
    return surviving_values.selectExpr(
        "person_id",
        "n_records",
        "platform_count",
        *(f"{name}.latest.value AS {name}" for name in ATTRIBUTES),
        *(f"{name}.latest.record_id AS {name}_source" for name in ATTRIBUTES),
    )


def aggregate_engagement(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Sum posts and engagement per person, pre-aggregating by account before the join."""
    sum_columns = ("n_posts", *ENGAGEMENT_COLUMNS)
    aggs = [coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns] + [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    posts = activity.selectExpr(
        "*", "1 AS n_posts", "date AS first_date", "date AS last_date"
    )
    platform_sort_key = when(col("n_posts") > 0, struct(-col("n_posts"), "platform"))
    return (
        skew_join(
            _get_person_accounts(members),
            posts.groupBy(*ACCOUNT_KEY).agg(*aggs),
            ACCOUNT_KEY,
        )
        .groupBy("person_id", "platform")
        .agg(*aggs)
        .groupBy("person_id")
        .agg(*aggs, F.min(platform_sort_key)["platform"].alias("main_platform"))
    )


def build_timeline(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Number each person's dated posts as ``seq`` and add the seconds since the previous post."""
    dated_posts = activity.dropna(subset=["alias", "date"]).select(
        *ACCOUNT_KEY, "post", "date"
    )
    posts = skew_join(dated_posts, _get_person_accounts(members), ACCOUNT_KEY, "inner")
    gap_seconds = (to_microseconds("date") - to_microseconds("previous")) / 1_000_000
    return (
        OrderedGroups.of(posts, ["person_id"], ["date", *ACCOUNT_KEY, "post"])
        .with_running_total("seq", lit(1))
        .with_previous("previous", col("date"))
        .rows()
        .select(
            "person_id",
            "seq",
            *ACCOUNT_KEY,
            "post",
            "date",
            gap_seconds.alias("gap_seconds"),
        )
    )


def overlap(members: DataFrame) -> DataFrame:
    """For each platform pair, count the persons on each and on both, and compute the Jaccard index."""
    platform_set_counts = (
        members.groupBy("person_id")
        .agg(sort_array(collect_set("platform")).alias("own"))
        .groupBy("own")
        .count()
    )
    on_a, on_b = (
        array_contains("own", col(name)) for name in ("platform_a", "platform_b")
    )

    def count_persons(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        platform_set_counts.withColumn(
            "all", members.agg(collect_set("platform")).scalar()
        )
        .withColumn("platform_a", explode("all"))
        .withColumn("platform_b", explode("all"))
        .filter("platform_a < platform_b")
        .groupBy("platform_a", "platform_b")
        .agg(
            count_persons(on_a).alias("persons_a"),
            count_persons(on_b).alias("persons_b"),
            count_persons(on_a & on_b).alias("persons_both"),
        )
        .withColumn(
            "overlap", expr("persons_both / (persons_a + persons_b - persons_both)")
        )
    )


def _get_person_accounts(members: DataFrame) -> DataFrame:
    return members.select("person_id", *ACCOUNT_KEY).distinct()
