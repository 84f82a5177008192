"""Column expressions that detect PII in text and normalize each mention to an entity value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from samefolk.llm.frames import let
from samefolk.llm.names import (
    ALL_GIVEN_NAMES,
    COMPOUND_STREET_SUFFIXES,
    LEADING_STREET_TYPES,
    TRAILING_STREET_TYPES,
    STREET_PARTICLES,
    INFIX_STREET_TYPES,
    TITLES,
)

# Non-ASCII Latin, Greek and Cyrillic letters. Nesting the class avoids overhead on ASCII text.
_NON_ASCII_LETTER = "[À-ÖØ-öø-ɏΆΈ-ώЀ-ӿ]"
_LETTER = rf"[\p{{Alpha}}{_NON_ASCII_LETTER}]"
_ALNUM = rf"[\p{{Alnum}}{_NON_ASCII_LETTER}]"

# Phone numbers are identified by their trailing digits, which dialing prefixes do not affect.
SUBSCRIBER_DIGITS = 9

# Number of leading characters to branch on in the trie regex that matches a text's names.
TRIE_DEPTH = 5

_START, _END = f"(?<!{_ALNUM})", f"(?!{_ALNUM})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = rf"(?:[DO]')?(?={_LETTER}{{2}})\p{{Lu}}\p{{Ll}}{_LETTER}{{0,30}}+"
_STREET_NAME = rf"(?:(?:{'|'.join(STREET_PARTICLES)}) ){{0,2}}{_CAPITALISED}(?: {_CAPITALISED}){{0,2}}"
# A house number after a street name must not be the start of a longer number or an email address.
_HOUSE_NUMBER = r"[1-9]\d{0,3}[a-d]?(?![ .:-]?\(?\d|\S{0,128}@)"

# Regex for each identifier type. All quantifiers are bounded, so a scan takes linear time.
PII_PATTERNS = {
    "email": (
        rf"{_ALNUM}[\p{{Alnum}}[-._%+{_NON_ASCII_LETTER}]]{{0,127}}+@"
        rf"(?:[-{_ALNUM}]{{1,63}}+\.){{1,8}}{_LETTER}{{2,24}}"
    ),
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": (
        r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}|[4-6]\d{12}(?:\d{6})?)"
    ),
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|(?=[A-Fa-f]{{0,3}}\d)[0-9A-Fa-f]{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[\s\p{Punct}]{0,4}|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:\)?[ .-]?\(?\d){8,14}(?!\.\d)"
        r"|0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ -]\d{3,4}[ -]?\d{3,4}"
    ),
    "street": (
        rf"[1-9]\d{{0,4}}[A-Da-d]?(?: {_STREET_NAME} (?:{'|'.join(TRAILING_STREET_TYPES).title()})"
        rf"|,? (?i:{'|'.join(INFIX_STREET_TYPES)}) {_STREET_NAME})(?!\S{{0,128}}@)"
        rf"|(?:{'|'.join(LEADING_STREET_TYPES).title()}) {_STREET_NAME},? {_HOUSE_NUMBER}"
        rf"|\p{{Lu}}\p{{Ll}}{{2,24}}(?:{'|'.join(COMPOUND_STREET_SUFFIXES)}) {_HOUSE_NUMBER}"
    ),
}

# Only these types can start with a lowercase letter, and each always contains its marker character.
# The other patterns can skip lowercase letters and spaces, which make up most of a text.
_MARKER_CHARS = {"email": "@", "ipv6": ":"}
_NOT_LOWERCASE_OR_SPACE = "(?![a-z ])"
_UNMARKED_PATTERNS = "|".join(
    pattern
    for pii_type, pattern in PII_PATTERNS.items()
    if pii_type not in _MARKER_CHARS
)
_IDENTIFIER = "|".join(
    [
        *map(PII_PATTERNS.get, _MARKER_CHARS),
        f"{_NOT_LOWERCASE_OR_SPACE}(?:{_UNMARKED_PATTERNS})",
    ]
)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = "|".join(name.title() for name in ALL_GIVEN_NAMES)
_PERSON = (
    rf"(?=\p{{Lu}}\p{{L}}{{1,20}}+\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}(?:{_CAPITALISED} )?|(?:(?:{_GIVEN_NAME}) ){{1,3}}(?:\p{{Lu}}\. )?)"
    rf"{_CAPITALISED}(?:-{_CAPITALISED})?"
)


def contains_pii(text: Column) -> Column:
    """Return whether the text contains PII, or false if it is null."""
    has_pii = text.rlike(
        f"{_NOT_LOWERCASE_OR_SPACE}{_START}(?:{_UNMARKED_PATTERNS}|{_PERSON}){_END}"
    )
    for pii_type, marker in _MARKER_CHARS.items():
        has_pii |= text.contains(marker) & text.rlike(
            f"{_START}(?:{PII_PATTERNS[pii_type]}){_END}"
        )
    return coalesce(has_pii, lit(False))


def extract_mentions(text: Column) -> Column:
    """Split text into a struct of n PII ``mentions`` and the n + 1 ``gaps`` around them.

    Each mention has a ``kind``, its original text in ``written``, and a normalized ``value`` shared
    by all variants of the entity. A person name is detected as a title or known given name followed
    by a capitalized word. Every occurrence of each part of that name then counts as a mention,
    including uppercase occurrences.
    """

    def split_on_mentions(pattern: Column) -> Column:
        mentions = transform(regexp_extract_all(text, pattern, 0), _parse_mention)
        return struct(mentions.alias("mentions"), split(text, pattern).alias("gaps"))

    person_matches = regexp_extract_all(
        text, lit(f"{_NOT_LOWERCASE_OR_SPACE}{_START}{_PERSON}{_END}"), 0
    )
    words = regexp_extract_all(array_join(person_matches, " "), lit(_CAPITALISED), 0)
    names = array_except(words, lit(TITLES))
    name_variants = flatten(transform(names, lambda name: array(name, upper(name))))
    alternation = concat_ws(
        "|", lit(_IDENTIFIER), _build_trie_regex(array_distinct(name_variants))
    )
    return let(
        concat(lit(f"{_START}(?:"), alternation, lit(f"){_END}")), split_on_mentions
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, r"\D", "")


def _build_trie_regex(words: Column) -> Column:
    """Build a regex matching any of the given distinct words, or null if there are none.

    The pattern is nested as a trie. A flat alternation would be tried in full at every word of the
    text, which takes quadratic time on documents such as name directories.
    """

    def build_trie(sorted_words: Column) -> Column:
        def build_branch(word: Column, index: Column) -> Column:
            previous_word = get(sorted_words, index - 1)
            depths = sequence(lit(1), lit(TRIE_DEPTH))
            unshared_depths = F.filter(
                depths, lambda n: ~left(word, n).eqNullSafe(left(previous_word, n))
            )
            closing_groups = when(
                index > 0, concat(repeat(lit(")"), size(unshared_depths)), lit("|"))
            )
            opening_groups = transform(
                unshared_depths, lambda n: concat(substring(word, n, 1), lit("(?:"))
            )
            return concat_ws(
                "", closing_groups, opening_groups, substr(word, lit(TRIE_DEPTH + 1))
            )

        branches = concat_ws(
            "", transform(sorted_words, build_branch), lit(")" * TRIE_DEPTH)
        )
        return when(size(sorted_words) > 0, branches)

    return let(sort_array(words), build_trie)


def _parse_mention(written: Column) -> Column:
    def build_mention(pii_type: Column) -> Column:
        normalized = (
            when(
                pii_type == "phone",
                right(extract_digits(written), lit(SUBSCRIBER_DIGITS)),
            )
            .when(pii_type.isin("card", "ssn"), extract_digits(written))
            .when(pii_type == "iban", replace(written, lit(" ")))
            .otherwise(lower(written))
        )
        return struct(
            pii_type.alias("kind"), normalized.alias("value"), written.alias("written")
        )

    type_matches = (
        when(written.rlike(f"^(?:{pattern})$"), pii_type)
        for pii_type, pattern in PII_PATTERNS.items()
    )
    is_given_name = lower(written).rlike(f"^(?:{'|'.join(ALL_GIVEN_NAMES)})$")
    name_type = when(is_given_name, "given_name").otherwise("family_name")
    return let(coalesce(*type_matches, name_type), build_mention)
