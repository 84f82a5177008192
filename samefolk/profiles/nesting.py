"""Skew-aware nesting of posts under the rows that reference their account.

The posts of an ordinary account are shuffled once, to the task that nests and joins them.
A *hot* account has very many posts, or very many rows that join to them. Its posts are sorted
across tasks into consecutive pages of ``PAGE_BYTES``, which only need to be concatenated, and
its join is salted across several tasks. Either way a row gets all its posts in one array.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from samefolk.limits import PAGE_BYTES, TASK_ROWS
from samefolk.model import ACCOUNT_KEY, POST_FIELDS, PROFILE_COLUMNS
from samefolk.operators.ordered import OrderedGroups
from samefolk.operators.skew import (
    skew_join,
    salted_join,
    group_for_collect,
    find_hot_keys,
    never_broadcast,
)
from samefolk.sources.scratch import spill

ENTRY_TYPE = (
    "struct<post:string,likes:bigint,shares:bigint,comments:bigint,date:timestamp_ntz>"
)
ENTRY_ORDER = ("date", "post", "likes", "shares", "comments")
# Size of a nested entry excluding its post text, and its typical size including the text.
ENTRY_OVERHEAD_BYTES = 56
TYPICAL_ENTRY_BYTES = 128
# Spark's row size limit.
MAX_ROW_BYTES = 2**31 - 16

# Aggregate expression that collects a group's posts in date order.
SORTED_ENTRIES = f"""transform(sort_array(collect_list(struct({", ".join(ENTRY_ORDER)}))),
    entry -> struct({", ".join(f"entry.{field} AS {field}" for field in POST_FIELDS)}))"""

# Repeat each entry of ``activities`` ``copies`` times, using an all-null entry if there are none.
ENTRIES_PER_COPY = f"""CASE
    WHEN activities IS NULL
        THEN array_repeat(cast(struct(null, null, null, null, null) AS {ENTRY_TYPE}), int(copies))
    WHEN copies = 1 THEN activities
    ELSE flatten(transform(activities, entry -> array_repeat(entry, int(copies)))) END"""


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles, adding the row count as ``copies`` and dropping the identity label."""
    return profiles.groupBy(*PROFILE_COLUMNS).agg(count("*").alias("copies"))


def find_hot_accounts(
    activity: DataFrame, parent_rows: DataFrame | None = None
) -> DataFrame | None:
    """Find accounts with too many posts for one page, or too many joined entries for one task.

    Only rows are counted, so no text is read. A null alias counts as one account without posts.
    """
    rows = activity.dropna(subset=["alias"]).select(
        *ACCOUNT_KEY, lit(True).alias("is_post")
    )
    if parent_rows is not None:
        rows = rows.union(parent_rows.select(*ACCOUNT_KEY, lit(False)))
    post_count = greatest(count_if("is_post"), lit(1.0))
    parent_count = greatest(count_if(~col("is_post")), lit(1.0))
    size_ratio = greatest(
        post_count * TYPICAL_ENTRY_BYTES / PAGE_BYTES.of(rows),
        post_count * parent_count / TASK_ROWS.of(rows),
    )
    return find_hot_keys(rows.groupBy(*ACCOUNT_KEY).agg(size_ratio.alias("size")), 1)


def paginate_posts(posts: DataFrame) -> DataFrame:
    """Paginate each account's posts in date order. A page may exceed ``PAGE_BYTES`` by one post."""
    entry_bytes = coalesce(octet_length("post"), lit(0)) + ENTRY_OVERHEAD_BYTES
    with_offsets = OrderedGroups.of(posts, ACCOUNT_KEY, ENTRY_ORDER).with_running_total(
        "end", entry_bytes
    )
    page_number = floor((col("end") - entry_bytes) / PAGE_BYTES.of(posts))
    pages = _nest_posts(with_offsets.rows().withColumn("page", page_number), "page")
    return pages.select(*ACCOUNT_KEY, "activities", "n_entries", "page")


@dataclass(frozen=True)
class NestedPosts:
    """Posts nested by account, in date order.

    ``ordinary`` has the account key, ``activities`` and their count ``n_entries``. ``pages`` has
    the same columns, plus ``bytes``, for each ``page`` of the ``hot`` accounts. ``hot`` and
    ``pages`` are None if there are no hot accounts.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    pages: DataFrame | None = None

    @classmethod
    def of(
        cls, activity: DataFrame, parent_rows: DataFrame | None = None
    ) -> "NestedPosts":
        """Nest ``activity`` for joining to ``parent_rows``, before or after ``deduplicate_profiles``."""
        posts = activity.dropna(subset=["alias"])
        hot_accounts = find_hot_accounts(activity, parent_rows)
        if hot_accounts is None:
            return cls(_nest_posts(posts))
        text_bytes = octet_length(array_join("activities.post", ""))
        page_bytes = text_bytes + col("n_entries") * ENTRY_OVERHEAD_BYTES
        pages = paginate_posts(
            posts.join(hot_accounts, list(ACCOUNT_KEY), "semi")
        ).withColumn("bytes", page_bytes)
        return cls(
            _nest_posts(posts.join(hot_accounts, list(ACCOUNT_KEY), "anti")),
            hot_accounts,
            spill(pages),
        )

    def joined_to(
        self, rows: DataFrame, key: Sequence[str] = PROFILE_COLUMNS
    ) -> DataFrame:
        """Add ``activities`` and ``n_entries``: the account's posts, each repeated ``copies`` times.

        A row without posts gets ``copies`` all-null entries. ``key`` distinguishes rows within an
        account for salting. Raises ValueError if an account's posts exceed Spark's row size limit.
        """
        return reduce(DataFrame.unionByName, self.joined_apart(rows, key))

    def joined_apart(
        self, rows: DataFrame, key: Sequence[str] = PROFILE_COLUMNS
    ) -> list[DataFrame]:
        """Return ``joined_to`` as separate DataFrames: ordinary accounts, then hot ones if any."""
        joined_dfs = []
        if self.hot is not None:
            hot_keys = self.hot.select(struct(*ACCOUNT_KEY).alias("_account"))
            hot_rows, rows = (
                rows.join(hot_keys, struct(*ACCOUNT_KEY) == col("_account"), join_type)
                for join_type in ("semi", "anti")
            )
            joined_dfs.append(
                salted_join(hot_rows, self._strung_together(), ACCOUNT_KEY, *key)
            )
        joined_dfs.insert(
            0, rows.join(never_broadcast(self.ordinary), list(ACCOUNT_KEY), "left")
        )
        replicated_columns = {
            "activities": expr(ENTRIES_PER_COPY),
            "n_entries": coalesce(col("n_entries") * col("copies"), lit(0)),
        }
        return [df.withColumns(replicated_columns) for df in joined_dfs]

    def _strung_together(self) -> DataFrame:
        pages_by_account = self.pages.groupBy(*ACCOUNT_KEY)
        oversized = pages_by_account.agg(F.sum("bytes").alias("bytes")).filter(
            col("bytes") > MAX_ROW_BYTES
        )
        if account := oversized.first():
            raise ValueError(
                f"the posts of {account.alias} on {account.platform} take {account.bytes} bytes, "
                "more than Spark can hold in one row; activity_pages gives them in parts"
            )
        sorted_pages = sort_array(collect_list(struct("page", "activities")))[
            "activities"
        ]
        return pages_by_account.agg(
            flatten(sorted_pages).alias("activities"),
            F.sum("n_entries").alias("n_entries"),
        )


def join_profiles_to_posts(profiles: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join profile rows to their posts, without nesting.

    Spark cannot split skewed partitions on the right side of a left join, where the hot accounts
    are. So this unions an inner join, which it can split on either side, with the profiles that
    have no posts.
    """
    rows = profiles.select(*PROFILE_COLUMNS)
    with_post_counts = skew_join(
        rows, activity.groupBy(*ACCOUNT_KEY).count(), ACCOUNT_KEY
    )
    unmatched = with_post_counts.filter("count IS NULL").drop("count")
    return skew_join(rows, activity, ACCOUNT_KEY, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def _nest_posts(posts: DataFrame, *within: str) -> DataFrame:
    entries = expr(SORTED_ENTRIES).alias("activities")
    return group_for_collect(posts, *ACCOUNT_KEY, *within).agg(
        entries, count("*").alias("n_entries")
    )
