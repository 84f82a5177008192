"""Incrementally update graded master records without repeating the search over existing records.

A master table in this module has a ``key`` (``master_id``, or ``record_id`` to grade each record
individually), its best matches and their distances in ``winners``, and the grade columns.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct, when

from samefolk.matching.masters import grade_columns, in_platform_order
from samefolk.operators.neighbours import Scope, Search, keep_nearest
from samefolk.sources.scratch import checkpoint
from samefolk.sources.warehouse import Warehouse

GRADES_TABLE = "master_grades"
_BEST_MATCH_COLUMNS = ("match_platform", "match_id", "distance")


def build_initial_masters(records: DataFrame, key: str) -> DataFrame:
    """Build the master table from a full search over ``records``."""
    return _grade_best_matches(_build_search(key).among(records), key)


def compute_master_upserts(
    masters: DataFrame, existing: DataFrame, new: DataFrame, key: str
) -> DataFrame:
    """Return the master rows to insert or update when ``new`` records are added to ``existing``.

    A stored best match can only be replaced by a pair that involves a new record. Each such pair
    is scored once, and only rows with a replaced or added best match are regraded.
    """
    search = _build_search(key)
    match_keys = [key, "match_platform"]
    matches = search.across(new, existing).unionByName(search.among(new))
    stored_matches = masters.select(key, inline("winners"))
    stored_best = stored_matches.select(
        *match_keys, struct("distance", "match_id").alias("held")
    )
    is_better = col("held").isNull() | (struct("distance", "match_id") < col("held"))
    improved = checkpoint(
        keep_nearest(matches, match_keys)
        .join(stored_best, match_keys, "left")
        .filter(is_better)
    )
    affected_matches = stored_matches.join(improved.select(key), key, "semi")
    candidates = improved.select(*stored_matches.columns).union(affected_matches)
    return _grade_best_matches(candidates, key)


def merge_new_records(
    warehouse: Warehouse, existing: DataFrame, new: DataFrame
) -> DataFrame:
    """Idempotently upsert the changes from new records into the stored master table."""
    masters = warehouse.read(GRADES_TABLE)
    upserts = checkpoint(compute_master_upserts(masters, existing, new, "master_id"))
    unchanged = masters.join(upserts.select("master_id"), "master_id", "anti")
    return warehouse.replace(GRADES_TABLE, unchanged.unionByName(upserts))


def with_change_type(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add a ``change`` column (``new``, ``changed`` or ``same``) relative to ``previous``."""
    previous_winners = previous.select("master_id", col("winner_ids").alias("before"))
    change_type = (
        when(col("before").isNull(), "new")
        .when(col("before") != col("winner_ids"), "changed")
        .otherwise("same")
    )
    return (
        current.join(previous_winners, "master_id", "left")
        .withColumn("change", change_type)
        .drop("before")
    )


def _build_search(key: str) -> Search:
    return Search(scope=Scope.EACH_PLATFORM, keep=[] if key == "record_id" else [key])


def _grade_best_matches(candidates: DataFrame, key: str) -> DataFrame:
    best_matches = keep_nearest(
        candidates.select(key, *_BEST_MATCH_COLUMNS), [key, "match_platform"]
    )
    winners_col = in_platform_order(struct(*_BEST_MATCH_COLUMNS)).alias("winners")
    return best_matches.groupBy(key).agg(winners_col, *grade_columns())
