"""Replace PII with keyed surrogates, using only built-in Spark functions."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
)

from samefolk.llm.entities import extract_mentions, contains_pii
from samefolk.llm.frames import unique_column_name
from samefolk.llm.names import ALL_GIVEN_NAMES
from samefolk.llm.surrogates import draw, interleave_text, format_like_mention
from samefolk.operators.skew import never_broadcast
from samefolk.sources.scratch import spill

SECRET_CONF_KEY = "spark.samefolk.surrogateSecret"
DEMO_SECRET_KEY = "samefolk trial key"
MAX_ATTEMPTS = 200

_REPLACEMENTS_SCHEMA = "array<struct<kind: string, surrogate: string>>"

log = logging.getLogger(__name__)


def get_secret_key(spark: SparkSession) -> str:
    """Return ``spark.samefolk.surrogateSecret``, falling back to a public key for demos only."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses at the surrogates",
            SECRET_CONF_KEY,
        )
    return key or DEMO_SECRET_KEY


def pseudonymise(
    docs: DataFrame,
    key: str,
    report: str | None = "replacements",
    length: str | None = None,
) -> DataFrame:
    """Replace the names, addresses and numbers in ``text`` with format-preserving surrogates.

    Across the whole table, all mentions of an entity map to one surrogate regardless of
    formatting, and distinct entities map to distinct surrogates. The column named by ``report``
    lists each text's (``kind``, ``surrogate``) pairs in order; no output contains an original
    value. ``length`` names a text length column to recompute.

    Texts without PII, including null and empty ones, pass through unchanged and are never
    shuffled. Ids are not used, so duplicate rows are rewritten identically. Texts with PII remain
    unredacted in the shared scratch folder until the application ends. Long texts are rewritten in
    full, other columns are preserved regardless of name, and an empty input gives an empty result.
    """
    row_id_col, parts_col, replacements_col = (
        unique_column_name(docs, name) for name in ("row", "parts", "new")
    )
    has_pii = contains_pii(col("text"))
    parsed = (
        docs.filter(has_pii)
        .withColumn(parts_col, extract_mentions(col("text")))
        .drop("text")
    )
    materialized = spill(parsed.withColumn(row_id_col, monotonically_increasing_id()))

    exploded = materialized.select(
        row_id_col, posexplode(col(parts_col)["mentions"]).alias("place", "mention")
    )
    mentions = exploded.select(row_id_col, "place", "mention.*")
    surrogate = format_like_mention(col("kind"), col("written"), col("surrogate"))
    entry = struct(
        "place", struct("kind", surrogate.alias("surrogate")).alias("replacement")
    )
    replacements = (
        mentions.join(
            never_broadcast(assign_surrogates(mentions, key)), ["kind", "value"]
        )
        .groupBy(row_id_col)
        .agg(sort_array(collect_list(entry))["replacement"].alias(replacements_col))
    )

    empty_replacements = array().cast(_REPLACEMENTS_SCHEMA)
    rewritten = (
        materialized.join(never_broadcast(replacements), row_id_col, "left")
        .withColumn(replacements_col, coalesce(replacements_col, empty_replacements))
        .withColumn(
            "text",
            interleave_text(col(parts_col)["gaps"], col(replacements_col)["surrogate"]),
        )
    )
    if length:
        length_type = docs.schema[length].dataType
        rewritten = rewritten.withColumn(length, F.length("text").cast(length_type))
    unchanged = docs.filter(~has_pii).withColumn(replacements_col, empty_replacements)
    result = unchanged.unionByName(rewritten.drop(row_id_col, parts_col))
    return (
        result.withColumn(report, col(replacements_col)) if report else result
    ).drop(replacements_col)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``).

    A candidate is rejected if it is a real value in the table or is already assigned. When
    candidates collide, the entity with the smallest value keeps it and the others retry. Given
    names are permuted among themselves, so only they may map to another real value. Raises
    ``RuntimeError`` if a format runs out of values.
    """

    def with_candidate(df: DataFrame, attempt: int) -> DataFrame:
        candidate = draw(col("kind"), col("value"), key, attempt)
        return spill(df.withColumn("surrogate", candidate))

    join_keys, assigned = ["kind", "surrogate"], []
    pending = with_candidate(entities.select("kind", "value").distinct(), 0)
    given_names = explode(split(lit(" ".join(ALL_GIVEN_NAMES)), " "))
    reserved = entities.sparkSession.range(0, 1, 1, 1).select(
        lit("family_name"), given_names
    )
    unavailable = (
        pending.filter("kind != 'given_name'")
        .drop("surrogate")
        .union(reserved)
        .toDF(*join_keys)
    )
    for attempt in range(1, MAX_ATTEMPTS + 1):
        # Semi-join first, so that a small retry scans the unavailable values without a shuffle.
        available = pending.join(
            unavailable.join(pending, join_keys, "semi"), join_keys, "anti"
        )
        assigned.append(
            spill(available.groupBy(join_keys).agg(F.min("value").alias("value")))
        )
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.union, assigned)
        pending = with_candidate(
            pending.join(assigned[-1], ["kind", "value"], "anti"), attempt
        )
        unavailable = unavailable.union(assigned[-1].select(join_keys))
    raise RuntimeError(f"some entities found no free surrogate in {MAX_ATTEMPTS} draws")
