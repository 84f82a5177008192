"""Entity resolution jobs, each reading from a folder of input tables.

The ``links`` parameter selects how links are found: by ``exact`` search or by vector ``index``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size

from samefolk.functions.times import before
from samefolk.matching.records import read_records
from samefolk.model import ATTRIBUTES, MATCH_DISTANCE
from samefolk.operators.cliques import assign_first_fit_cliques
from samefolk.resolution import exclusive, persons, portraits
from samefolk.sources.inputs import read_table
from samefolk.sources.warehouse import Warehouse

RESOLVERS = {"exact": persons.resolve, "index": persons.resolve_by_index}


def identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve all records into persons and store the record-to-person mapping."""
    members = _resolve_members(spark, sf_dir).select(
        "record_id", "platform", "person_id"
    )
    platform_count = (
        size(collect_set("platform")).cast("bigint").alias("platform_count")
    )
    record_persons = persons.with_person_size(members, platform_count)
    return Warehouse.for_job(spark, "identity_clusters").replace(
        "record_persons", record_persons
    )


def approx_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve persons with a vector index, which may miss a few merges but adds no false ones."""
    return _resolve_members(spark, sf_dir, "index").select("record_id", "person_id")


def multi_signal_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve persons from vectors and shared emails, including rows without a usable vector."""
    members = persons.resolve_with_emails(read_table(spark, sf_dir, "profile_vectors"))
    return persons.with_person_size(members.select("record_id", "person_id"))


def reviewed_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve persons with human verdicts overriding vectors, and count the remaining conflicts."""
    reviews = read_table(spark, sf_dir, "match_reviews")
    members = persons.resolve_with_verdicts(read_records(spark, sf_dir), reviews)
    return members.select("record_id", "person_id", "person_size", "n_conflicts")


def person_id_changes(
    spark: SparkSession, sf_dir: str, new_since: str = "2024-12-01"
) -> DataFrame:
    """Store how new records changed each person: same, grown, merged or new."""
    records = read_records(spark, sf_dir).select(
        "record_id", "embedding", "embedded_at"
    )
    is_old = before("embedded_at", new_since)
    extended = persons.extend(
        persons.resolve(records.filter(is_old)), records.filter(~is_old)
    )
    warehouse = Warehouse.for_job(spark, "person_id_changes")
    return warehouse.replace("person_id_changes", persons.classify_id_changes(extended))


def link_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each record's assignment by its shortest path to the person's first record."""
    return persons.find_paths_to_first_record(_resolve_members(spark, sf_dir))


def split_chained_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split transitively merged persons into cliques with all pairs within the match distance."""
    members = _resolve_members(spark, sf_dir).withColumnRenamed(
        "person_id", "component"
    )
    return assign_first_fit_cliques(members, MATCH_DISTANCE).withColumnRenamed(
        "component", "person_id"
    )


def one_per_platform_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster records, closest first, with at most one profile per platform in each cluster."""
    return exclusive.group_one_per_platform(read_records(spark, sf_dir))


def one_to_one_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match records one-to-one for each pair of platforms."""
    return exclusive.match_one_to_one(read_records(spark, sf_dir))


def golden_records(spark: SparkSession, sf_dir: str, links: str = "exact") -> DataFrame:
    """Store one merged profile per person, with the source record of each value."""
    golden = portraits.build_golden_records(_resolve_members(spark, sf_dir, links))
    stored = Warehouse.for_job(spark, "golden_records").replace(
        "golden_records", golden
    )
    return stored.drop(*(f"{name}_source" for name in ATTRIBUTES))


def person_engagement(
    spark: SparkSession, sf_dir: str, links: str = "exact"
) -> DataFrame:
    """Aggregate each person's posts and engagement across all platforms."""
    activity = read_table(spark, sf_dir, "activity")
    return portraits.aggregate_engagement(
        _resolve_members(spark, sf_dir, links), activity
    )


def person_timeline(
    spark: SparkSession, sf_dir: str, links: str = "exact"
) -> DataFrame:
    """Merge each person's posts from all platforms into one ordered timeline."""
    activity = read_table(spark, sf_dir, "activity")
    return portraits.build_timeline(_resolve_members(spark, sf_dir, links), activity)


def platform_overlap(
    spark: SparkSession, sf_dir: str, links: str = "exact"
) -> DataFrame:
    """Count the persons shared by each pair of platforms."""
    return portraits.overlap(_resolve_members(spark, sf_dir, links))


def _resolve_members(
    spark: SparkSession, sf_dir: str, links: str = "exact"
) -> DataFrame:
    if links not in RESOLVERS:
        raise ValueError(f"links must be one of {', '.join(RESOLVERS)}, not {links!r}")
    return RESOLVERS[links](read_records(spark, sf_dir))
