"""Domain terms and constants shared by all jobs.

A *profile* is a distinct combination of platform and the five attributes. An *account* is a
platform with a non-null alias, and is the only join key between profiles and posts. A *record* is
a profile with an id and a valid vector. A *person* is a group of records resolved to one entity.
"""

# Platforms included in every complete profile payload.
PLATFORMS = ("Twitter", "LinkedIn", "Facebook", "Instagram", "GitHub")

# Profile attributes and post fields, in schema order.
ATTRIBUTES = ("alias", "bio", "email", "region", "city")
POST_FIELDS = ("post", "likes", "shares", "comments", "date")

ACCOUNT_KEY = ("platform", "alias")
DETAIL_COLUMNS = ("bio", "email", "region", "city")
PROFILE_COLUMNS = ("platform", *ATTRIBUTES)
ENGAGEMENT_COLUMNS = ("likes", "shares", "comments")

# Placeholder values for a person with no known location.
UNKNOWN_REGION = "Unknown Region"
UNKNOWN_CITY = "Unknown City"

# Cosine distance thresholds (exclusive) for confident and plausible matches, respectively.
LINK_DISTANCE = 0.2
MATCH_DISTANCE = 0.3

# Dimensionality of the vectors returned by the external embedding service.
SERVICE_DIMENSIONS = 64
