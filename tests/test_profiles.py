"""Test published views, post pagination and the change feed."""

from collections import defaultdict

import pytest

from samefolk.limits import PAGE_BYTES
from samefolk.profiles import nesting, queries
from samefolk.profiles.nesting import ENTRY_ORDER, ENTRY_OVERHEAD_BYTES
from samefolk.sources.inputs import read_tables
from tests.support import parametrize_inputs, read_rows


@parametrize_inputs("sample", "empty", "tight")
def test_pages_are_bounded_and_contain_every_post_in_order(spark, folder):
    def sort_key(entry: dict) -> list:
        return [(entry[name] is not None, entry[name]) for name in ENTRY_ORDER]

    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in sorted(read_rows(folder, "activity"), key=sort_key):
        if row["alias"] is not None:
            expected[row["platform"], row["alias"]].append(sort_key(row))
    pages = queries.activity_pages(spark, folder)
    for page in pages.orderBy("page").toArrow().to_pylist():
        texts = [(entry["post"] or "").encode() for entry in page["activities"]]
        assert sum(
            len(text) + ENTRY_OVERHEAD_BYTES for text in texts[:-1]
        ) <= PAGE_BYTES.of(pages)
        actual[page["platform"], page["alias"]] += map(sort_key, page["activities"])
    assert actual == expected


def test_row_size_limit_error_identifies_account(spark, tight, monkeypatch):
    profiles, activity = read_tables(spark, tight, "profiles", "activity")
    monkeypatch.setattr(nesting, "MAX_ROW_BYTES", 15_000)
    with pytest.raises(ValueError, match="@ticker on Twitter"):
        nesting.NestedPosts.of(activity).joined_to(
            nesting.deduplicate_profiles(profiles)
        )
