"""Build and match TF-IDF bag-of-words vectors from each account's posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from samefolk.functions.text import tokens
from samefolk.limits import PAGE_BYTES, TASK_ROWS
from samefolk.model import ACCOUNT_KEY, MATCH_DISTANCE
from samefolk.operators.skew import skew_join, group_for_collect, find_hot_groups
from samefolk.operators.sparse import find_nearest_on_other_platforms
from samefolk.operators.tiles import choose_task_count
from samefolk.sources.scratch import spill

# Typical size of one (account, token) weight during a sort.
WEIGHT_BYTES = 128


def build_tfidf_vectors(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-account TF-IDF vectors and the vocabulary (``token``, ``term`` id and ``idf``).

    Each vector has parallel ``terms`` and ``weights`` arrays and is L2-normalized. Tokens used by
    only one account contribute to the norm but are omitted, since they cannot match anything.
    This keeps unique tokens, such as a bot's serial numbers, from inflating the row size.
    """
    token_counts = spill(_count_tokens(activity))
    num_accounts = token_counts.select(*ACCOUNT_KEY).distinct().count()
    vocabulary = spill(
        token_counts.groupBy("token").agg(
            xxhash64("token").alias("term"),
            log(num_accounts / count("*")).alias("idf"),
            (count("*") > 1).alias("shared"),
        )
    ).filter("idf > 0")
    weights = skew_join(token_counts, vocabulary, ["token"], "inner")
    shared_weights = weights.filter("shared").selectExpr(
        *ACCOUNT_KEY, "term", "count * idf AS weight"
    )
    l2_norm = expr("sqrt(sum(pow(count * idf, 2))) AS weight")
    unshared_norms = weights.filter("NOT shared").groupBy(*ACCOUNT_KEY).agg(l2_norm)
    entries = shared_weights.unionByName(unshared_norms, allowMissingColumns=True)
    entry = when(isnotnull("term"), struct("term", "weight"))
    # The stored counts are so compact that a scan partition is too large to sort in one task.
    vectors = (
        group_for_collect(
            entries, *ACCOUNT_KEY, size=token_counts.count() * WEIGHT_BYTES
        )
        .agg(
            collect_list(entry).alias("bag"),
            expr("sqrt(sum(weight * weight)) AS length"),
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "bag.term terms",
            "transform(bag.weight, w -> w / length) weights"
        )
    )
    return vectors, vocabulary.filter("shared").drop("shared")


def find_tfidf_matches(
    activity: DataFrame, threshold: float = MATCH_DISTANCE
) -> DataFrame:
    """Find each account's nearest neighbour on every other platform by TF-IDF cosine distance.

    Only matches with a distance below ``threshold`` are returned.
    """
    vectors, _ = build_tfidf_vectors(activity)
    matches = find_nearest_on_other_platforms(
        vectors.withColumnRenamed("alias", "record_id"), threshold
    )
    return matches.withColumnsRenamed({"record_id": "alias", "match_id": "match_alias"})


def _count_tokens(activity: DataFrame) -> DataFrame:
    def count_by_account(posts: DataFrame) -> DataFrame:
        token_rows = posts.select(*ACCOUNT_KEY, explode(tokens("post")).alias("token"))
        return token_rows.groupBy(*ACCOUNT_KEY, "token").count()

    # A typical account's posts are smaller than its token rows, so shuffle before exploding.
    # Hot accounts repeat tokens in every partition, so pre-aggregate those before the shuffle.
    posts = activity.select(*ACCOUNT_KEY, "post").dropna(subset=["alias"])
    hot_accounts = find_hot_groups(posts, ACCOUNT_KEY, TASK_ROWS.of(posts))
    # AQE would size partitions by the text, but the token counts need far more memory.
    text_bytes = posts.agg(F.sum(octet_length("post"))).first()[0] or 0
    num_partitions = choose_task_count(posts, text_bytes // PAGE_BYTES.of(posts))
    if hot_accounts is None:
        return count_by_account(posts.repartition(num_partitions, *ACCOUNT_KEY))
    unskewed = posts.join(hot_accounts, list(ACCOUNT_KEY), "anti").repartition(
        num_partitions, *ACCOUNT_KEY
    )
    return count_by_account(unskewed).union(
        count_by_account(posts.join(hot_accounts, list(ACCOUNT_KEY), "semi"))
    )
