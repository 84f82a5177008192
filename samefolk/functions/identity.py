"""Content-derived ids and confidence tiers for master records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from samefolk.model import ATTRIBUTES, LINK_DISTANCE, MATCH_DISTANCE


class ConfidenceTier(NamedTuple):
    """A tier requiring at least ``platforms`` matches with a mean distance below ``distance``."""

    name: str
    platforms: int
    distance: float


# Ordered from highest to lowest confidence. Records that meet neither tier are Low.
CONFIDENCE_TIERS = (
    ConfidenceTier("High", 3, LINK_DISTANCE),
    ConfidenceTier("Medium", 2, MATCH_DISTANCE),
)


def master_id() -> Column:
    """Return the MD5 of the five concatenated attributes, treating nulls as empty strings.

    The platform is excluded so that a profile copied between platforms keeps the same id. This is
    not a unique key: different attribute values can concatenate to the same string.
    """
    return md5(concat_ws("", *ATTRIBUTES))


def profile_sort_key() -> Column:
    """Build a string key that sorts by the five attributes and is unique for null-free profiles."""
    escaped = (
        replace(name, lit("\0"), lit("\0\1")) for name in (*ATTRIBUTES, "platform")
    )
    return concat_ws("\0\0", *escaped)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for use as a grouping, join or state key."""
    return unhex(sha2(text, 256))


def row_digest(columns: Sequence[str]) -> Column:
    """Hash ``columns`` so that digests match exactly when all values are null-safe equal."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return digest(to_json(struct(*columns), json_options))


def assign_confidence_tier(
    n_platforms: Column,
    mean_distance: Column,
    tiers: Sequence[ConfidenceTier] = CONFIDENCE_TIERS,
) -> Column:
    """Return the name of the first tier whose thresholds are met, defaulting to ``Low``."""
    tier_cases = (
        when(
            (n_platforms >= tier.platforms) & (mean_distance < tier.distance), tier.name
        )
        for tier in tiers
    )
    return coalesce(*tier_cases, lit("Low"))
