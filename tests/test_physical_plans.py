"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from samefolk.jobs import JOBS
from samefolk.matching.echoes import filter_candidate_postings
from samefolk.matching.records import read_records
from samefolk.operators.neighbours import Search
from samefolk.sources.inputs import read_table
from tests.support import to_tuples


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def trace_post_scan(plan: str) -> list[str]:
    """Return the plan's single scan of the ``post`` column and all its downstream operators."""
    lines = plan.splitlines()
    (scan_index,) = (
        i for i, line in enumerate(lines) if re.search("FileScan.*post#", line)
    )
    operators, depth = [], len(plan)
    for line in lines[scan_index::-1]:
        if (indent := re.search(r"\w", line).start()) < depth:
            operators, depth = [*operators, line], indent
    return operators


@pytest.mark.parametrize(
    "name",
    [
        "similar_pairs",
        "fuzzy_alias_matches",
        "cross_posted_accounts",
        "blocking_key_quality",
        "platform_overlap",
    ],
)
def test_plan_has_no_cross_join_or_row_wise_python_udf(spark, sample, name):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_small_query_set_does_not_shuffle_base_records(spark, sample):
    records = read_records(spark, sample)
    plan = get_physical_plan(
        Search().run_few(records.filter("platform = 'GitHub'"), records)
    )
    assert "Exchange" not in plan.split("MapInArrow")[1]


def test_candidate_postings_are_filtered_by_text_and_time_bucket_without_shuffle(spark):
    existing = spark.range(15_000).selectExpr(
        "string(id % 10) AS text", "id DIV 10 AS slot"
    )
    new = spark.sql("VALUES ('3', 5L), ('7', 1500L) AS new(text, slot)")
    candidates = filter_candidate_postings(existing, new)
    assert "Exchange hash" not in get_physical_plan(candidates)
    assert sorted(to_tuples(candidates)) == [("3", 4), ("3", 5), ("3", 6), ("7", 1_499)]
