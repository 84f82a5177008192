"""Unicode-aware text expressions. Spark's ``trim`` and ``\\s`` only handle ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    btrim,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text, so that comparisons ignore case and padding."""
    return lower(trim_whitespace(text))


def normalize_or_null(text: Column | str) -> Column:
    """Normalise the text, mapping blanks to null because they carry no identifying information."""
    return nullif(normalize_text(text), lit(""))


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def normalize_name(text: Column | str) -> Column:
    """Lowercase the text and remove non-alphanumeric characters."""
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"(?U)\S+"))


def shingles(text: Column | str, width: int) -> Column:
    """Return all n-grams of ``width`` code points, or an empty array if the text is shorter."""
    # Consume one full code point per match to avoid splitting surrogate pairs.
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays, or null if either is null or empty."""
    similarity = size(array_intersect(left, right)) / size(array_union(left, right))
    return when((size(left) > 0) & (size(right) > 0), similarity)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it is invalid.

    A valid address has exactly one ``@``, text on both sides of it and no internal whitespace.
    """
    return nullif(
        regexp_extract(normalize_text(email), r"(?U)^[^@\s]+@[^@\s]+\z", 0), lit("")
    )
