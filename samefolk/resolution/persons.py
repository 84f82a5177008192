"""Persons as connected components of linked records. A person's id is its smallest record id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from samefolk.functions.text import normalize_email
from samefolk.matching.index import VectorIndex
from samefolk.matching.records import filter_usable_records
from samefolk.model import LINK_DISTANCE, MATCH_DISTANCE, SERVICE_DIMENSIONS
from samefolk.operators.components import (
    spanning_links,
    spanning_links_between,
    spanning_links_except,
    with_component,
)
from samefolk.operators.neighbours import Search
from samefolk.operators.skew import skew_join
from samefolk.operators.traversal import breadth_first_search
from samefolk.sources.scratch import checkpoint

# An address on more rows than this is treated as a shared mailbox and not used for linking.
MAX_ROWS_PER_EMAIL = 10
# Target recall of the index for pairs exactly at the link distance.
LINK_RECALL = 0.995


def resolve(records: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Add ``person_id`` using ``links``, or by default all pairs under the link distance."""
    if links is None:
        links = spanning_links(records, LINK_DISTANCE)
    return with_component(records, links, "person_id")


def resolve_by_index(
    records: DataFrame, dimensions: int = SERVICE_DIMENSIONS
) -> DataFrame:
    """Resolve persons with a vector index, which may miss a few links but adds no false ones."""
    vectors = records.select("record_id", "embedding")
    index = VectorIndex.build(vectors, None, LINK_DISTANCE, LINK_RECALL, dimensions)
    return resolve(records, index.links(LINK_DISTANCE))


def with_person_size(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add ``person_size`` and any further aggregates over the rows of each person."""
    totals = members.groupBy("person_id").agg(
        count("*").alias("person_size"), *extra_aggs
    )
    return skew_join(members, totals, ["person_id"])


def resolve_with_emails(
    vectors: DataFrame, max_rows: int = MAX_ROWS_PER_EMAIL
) -> DataFrame:
    """Resolve persons by vectors and low-frequency emails, including rows without a vector."""
    emails = vectors.select(
        "record_id", normalize_email("email").alias("address")
    ).dropna()
    personal_emails = (
        emails.groupBy("address")
        .agg(F.min("record_id").alias("record_a"), count("*").alias("rows"))
        .filter(col("rows").between(2, max_rows))
    )
    email_links = skew_join(emails, personal_emails, ["address"], "inner").select(
        "record_a", "record_id"
    )
    return resolve(
        vectors,
        spanning_links(filter_usable_records(vectors), LINK_DISTANCE).union(
            email_links
        ),
    )


def normalize_review_pairs(reviews: DataFrame) -> DataFrame:
    """Order each reviewed pair so that ``record_a`` is the smaller id, and drop self-pairs."""
    id_columns = ("record_a", "record_b")
    ordered = reviews.withColumns(
        {"record_a": least(*id_columns), "record_b": greatest(*id_columns)}
    )
    return ordered.filter("record_a != record_b")


def get_latest_verdicts(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` for each unordered pair of existing records."""
    verdicts = (
        normalize_review_pairs(reviews.dropna(subset=["is_match"]))
        .groupBy("record_a", "record_b")
        .agg(max_by("is_match", struct("logged_at", "review_id")).alias("is_match"))
    )
    for id_column in ("record_b", "record_a"):
        verdicts = verdicts.join(
            records.select(col("record_id").alias(id_column)), id_column, "semi"
        )
    return verdicts


def resolve_with_verdicts(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Resolve persons with human verdicts overriding vectors, adding ``n_conflicts`` per person.

    A conflict is a pair reviewed as a non-match that is still connected through other links.
    """
    verdicts = checkpoint(get_latest_verdicts(reviews, records))
    confirmed_pairs = verdicts.filter("is_match").drop("is_match")
    rejected_pairs = verdicts.filter("NOT is_match").drop("is_match")
    links = spanning_links_except(records, LINK_DISTANCE, rejected_pairs).unionByName(
        confirmed_pairs
    )
    members = resolve(records, links)
    assignments = members.select("record_id", "person_id")
    conflicts = (
        rejected_pairs.join(assignments.toDF("record_a", "person_id"), "record_a")
        .join(assignments.toDF("record_b", "person_id"), ["record_b", "person_id"])
        .groupBy(col("record_a").alias("record_id"))
        .count()
    )
    conflict_count = coalesce(F.sum("count"), lit(0)).alias("n_conflicts")
    return with_person_size(
        members.join(conflicts, "record_id", "left"), conflict_count
    ).drop("count")


def extend(old_members: DataFrame, new_records: DataFrame) -> DataFrame:
    """Incrementally resolve old and new records, without comparing pairs of old records again.

    The result also has ``old_person_id``, which is null for the new records.
    """
    existing_links = old_members.selectExpr(
        "person_id AS record_a", "record_id AS record_b"
    )
    links = (
        existing_links.filter("record_a != record_b")
        .union(spanning_links(new_records, LINK_DISTANCE))
        .union(spanning_links_between(old_members, new_records, LINK_DISTANCE))
    )
    old_records = old_members.withColumnRenamed("person_id", "old_person_id")
    return resolve(
        old_records.unionByName(new_records, allowMissingColumns=True), links
    )


def classify_id_changes(extended: DataFrame) -> DataFrame:
    """Classify the persons in the result of ``extend`` as new, merged, grown or same."""
    id_mappings = extended.groupBy("person_id", "old_person_id").agg(
        count("old_person_id").alias("old_size"), count("*").alias("records")
    )
    totals = id_mappings.groupBy("person_id").agg(
        F.sum("records").alias("new_size"), count("old_person_id").alias("old_persons")
    )
    change_type = (
        when(col("old_persons") == 0, "new")
        .when(col("old_persons") > 1, "merged")
        .when(col("new_size") > col("old_size"), "grown")
        .otherwise("same")
    )
    return (
        skew_join(id_mappings, totals, ["person_id"])
        .filter("old_person_id IS NOT NULL OR old_persons = 0")
        .select(
            "person_id",
            "old_person_id",
            "old_size",
            "new_size",
            change_type.alias("change"),
        )
    )


def find_paths_to_first_record(members: DataFrame) -> DataFrame:
    """Return each record's ``hops`` to its person's first record, and the next link on that path."""
    vertices = members.selectExpr(
        "*", "person_id AS component", "record_id = person_id AS is_start"
    )
    paths = breadth_first_search(vertices, LINK_DISTANCE, via_nearest=False)
    return paths.withColumnRenamed("component", "person_id").drop("start_id")


def propagate_labels(
    records: DataFrame, threshold: float = MATCH_DISTANCE
) -> DataFrame:
    """Assign each unlabelled record the ``label`` reachable in the fewest hops, as ``figure``.

    The first hop is a nearest-neighbour search of the labelled records. Later hops pass only
    through unlabelled ones, so labelled records are never compared with each other.
    """
    records = checkpoint(records.select("record_id", "embedding", "label"))
    unlabelled = records.filter("label IS NULL").drop("label")
    nearest = Search(fetch=["label"]).run(unlabelled, records.dropna(subset=["label"]))
    seeds = checkpoint(
        nearest.filter(col("distance") < threshold).selectExpr(
            "record_id", "match_id AS source_id", "match_label AS figure"
        )
    )
    components = with_component(unlabelled, spanning_links(unlabelled, threshold))
    vertices = components.join(seeds, "record_id", "left").withColumn(
        "is_start", col("source_id").isNotNull()
    )
    paths = breadth_first_search(vertices, threshold, via_nearest=True)
    labelled_paths = skew_join(
        paths, seeds.withColumnRenamed("record_id", "start_id"), ["start_id"]
    )
    assignments = unlabelled.select("record_id").join(
        labelled_paths, "record_id", "left"
    )
    return assignments.selectExpr(
        "record_id", "figure", "hops + 1 AS hops", "source_id"
    )
