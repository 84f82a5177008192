"""Exact edit distance and substring joins, both implemented as equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    xxhash64,
)

from samefolk.operators.skew import skew_join
from samefolk.operators.tiles import choose_task_count

MAX_EDITS = 2
# Longer names have too many deletion variants, so they are split into three segments instead.
LONG_NAME_LENGTH = 36
ANCHOR_WIDTH = 6


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return all pairs of the distinct ``name`` values within a Levenshtein distance of two.

    Such names always share a *signature* and others rarely do, so it serves as the blocking key.
    Output columns: ``name_a``, ``name_b`` (the greater) and ``edits``.
    """
    partitioned = names.repartition(choose_task_count(names))
    # A name can have hundreds of signatures, so shuffle its hash instead of its text.
    signatures = (
        _generate_deletion_signatures(partitioned)
        .union(_generate_segment_signatures(partitioned))
        .select(xxhash64("name").alias("key"), "signature")
        .repartition("signature")
    )
    candidates = (
        signatures.toDF("key_a", "signature")
        .join(signatures.toDF("key_b", "signature").hint("merge"), "signature")
        .filter("key_a <= key_b")
        .select("key_a", "key_b")
        .distinct()
    )
    names_by_hash = names.select(xxhash64("name"), "name")
    return (
        candidates.join(names_by_hash.toDF("key_a", "one"), "key_a")
        .join(names_by_hash.toDF("key_b", "other"), "key_b")
        .filter("key_a < key_b OR one < other")
        .select(
            least("one", "other").alias("name_a"),
            greatest("one", "other").alias("name_b"),
            levenshtein("one", "other", MAX_EDITS).alias("edits"),
        )
        .filter("edits >= 0")
    )


def _generate_deletion_signatures(names: DataFrame) -> DataFrame:
    """Hash every variant of each short name with up to two characters deleted.

    Two names within two edits always share such a variant.
    """
    # Positions past the end delete nothing, which covers the variants with fewer deletions.
    variant = (
        "concat(left(name, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1))"
    )
    # Deleting any character in a run of repeats gives the same variant, so delete only the first.
    return (
        names.filter(length("name") <= LONG_NAME_LENGTH + MAX_EDITS)
        .selectExpr("name", "explode(sequence(1, length(name) + 1)) AS i")
        .filter("i = 1 OR substr(name, i, 1) != substr(name, i - 1, 1)")
        .selectExpr(
            "name", "i", "explode(sequence(i + 1, greatest(length(name), i) + 1)) AS j"
        )
        .filter("j = i + 1 OR substr(name, j, 1) != substr(name, j - 1, 1)")
        .selectExpr("name", f"xxhash64({variant}) AS signature")
    )


def _generate_segment_signatures(names: DataFrame) -> DataFrame:
    """Hash three segments of each long name, for every allowed length and shift.

    Two edits leave one third of the shorter name intact, shifted by at most two positions.
    """
    start = "third * (size div 3) + shift + 1"
    return (
        names.filter(length("name") > LONG_NAME_LENGTH)
        .selectExpr(
            "name",
            f"explode(sequence(length(name) - {MAX_EDITS}, length(name))) AS size",
        )
        .selectExpr("*", "explode(sequence(0, 2)) AS third")
        .selectExpr("*", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS shift")
        .filter(f"{start} >= 1")
        .selectExpr(
            "name",
            f"xxhash64(size, third, substr(name, {start}, size div 3)) signature",
        )
    )


def find_first_substring_match(needles: DataFrame, texts: DataFrame) -> DataFrame:
    """Find the smallest ``record_id`` whose ``text`` contains each distinct non-empty ``needle``.

    A needle's prefix is its *anchor*. Wherever an anchor occurs in a text, a substring is extracted
    there for each length of needle with that anchor, and looked up by equality. The cost therefore
    scales with the size of the texts, however many needles share a prefix.
    """
    anchors = needles.selectExpr(
        f"left(needle, {ANCHOR_WIDTH}) AS anchor", "length(needle) AS size"
    )
    anchor_widths = anchors.agg(collect_set(length("anchor"))).scalar()
    ngrams = (
        texts.filter(length("text") > 0)
        .groupBy("text")
        .agg(F.min("record_id").alias("record_id"))
        .withColumn("widths", anchor_widths)
        .selectExpr("record_id", "text", "explode(widths) AS width")
        .filter("width <= length(text)")
        .selectExpr("*", "explode(sequence(1, length(text) - width + 1)) AS start")
        .selectExpr(
            "record_id", "text", "start", "substr(text, start, width) AS anchor"
        )
    )
    anchor_matches = skew_join(ngrams, anchors.distinct(), ["anchor"], "inner")
    first_matches = anchor_matches.groupBy(
        expr("substr(text, start, size)").alias("needle")
    ).agg(F.min("record_id").alias("record_id"))
    return first_matches.join(needles.select("needle").distinct(), "needle", "semi")
