"""Column expressions that generate keyed, format-preserving surrogates for entities."""

import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from samefolk.llm.entities import extract_digits
from samefolk.llm.frames import let
from samefolk.llm.names import (
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    COMPOUND_STREET_SUFFIXES,
    STREET_WORDS,
)

# After this many collisions, assume a format's value space is nearly full and allow longer surrogates.
ATTEMPTS_BEFORE_FALLBACK = 4

# Character classes mapped to replacement alphabets: digits, then vowels and consonants by script.
_DIGITS = {"[0-9]": "0123456789"}
_HEX_DIGITS = {"[0-9]": "0123456789", "[a-f]": "abcdef"}
_ALPHANUMERIC_CLASSES = _DIGITS | {
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[a-zß-ɏ]": "bcdfghklmnprstvz",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    "[ΐ-ώ]": "βγδζθκλμνπρστφχ",
    "[аеёиоуыэюяії]": "аеиоу",
    "[а-ӿ]": "бвгдзклмнпрстфх",
}


def draw(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a surrogate for an entity value, deterministic for a given key and attempt.

    Letters keep their script, and vowels stay vowels. Given names map one-to-one to other names of
    the same script and gender, and family names keep any gendered suffix. Emails keep their
    top-level domain, cards their first digit and Luhn remainder, IBANs their country code, and
    street addresses their street type.
    """

    def pad_for_attempt(text: Column) -> Column:
        return concat(
            repeat(substring(text, 1, 1), attempt // ATTEMPTS_BEFORE_FALLBACK), text
        )

    def scramble_stem(suffix_pattern: str, seed: Column) -> Column:
        stem = _scramble_text(
            pad_for_attempt(regexp_replace(value, suffix_pattern, "")),
            seed,
            _ALPHANUMERIC_CLASSES,
        )
        return concat(stem, regexp_extract(value, suffix_pattern, 0))

    def generate_for_kind(seed: Column) -> Column:
        return (
            when(kind == "given_name", _next_given_name(value, key))
            .when(
                kind == "family_name",
                scramble_stem(f"(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$", seed),
            )
            .when(kind == "email", scramble_stem(r"\.[^.]+$", seed))
            .when(
                kind == "street", _generate_street_address(pad_for_attempt(value), seed)
            )
            .when(kind == "card", _generate_card_number(value, seed))
            .when(kind == "iban", _generate_iban(value, seed))
            .when(
                kind == "ipv4",
                _generate_ipv4(
                    value, seed, keep_widths=attempt < ATTEMPTS_BEFORE_FALLBACK
                ),
            )
            .otherwise(_scramble_text(value, seed, _HEX_DIGITS))
        )

    return let(
        hmac_sha256(key, concat_ws(":", kind, lit(attempt), value)), generate_for_kind
    )


def format_like_mention(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators, casing and dialing prefix of the original mention."""
    digits = extract_digits(mention)
    prefixed_digits = concat(
        F.left(digits, length(digits) - length(surrogate)), surrogate
    )
    cased_chars = zip_with(
        _split_chars(mention),
        _split_chars(surrogate),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    formatted_number = interleave_text(
        split(mention, r"\d"), _split_chars(prefixed_digits)
    )
    return (
        when(kind.isin("phone", "card", "ssn"), formatted_number)
        .when(
            kind == "iban",
            interleave_text(split(mention, r"\S"), _split_chars(surrogate)),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(array_join(cased_chars, ""))
    )


def interleave_text(segments: Column, insertions: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting with ``segments``."""
    return array_join(
        zip_with(segments, insertions, lambda left, right: concat_ws("", left, right)),
        "",
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    key_block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_block)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _split_chars(text: Column) -> Column:
    return split(text, "")


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _scramble_text(
    text: Column, seed: Column, char_classes: Mapping[str, str]
) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        replacements = (
            when(
                char.rlike(pattern),
                substring(
                    lit(alphabet), _seeded_index(seed, position, len(alphabet)) + 1, 1
                ),
            )
            for pattern, alphabet in char_classes.items()
        )
        return coalesce(*replacements, char)

    return array_join(transform(_split_chars(text), replace_char), "")


def _next_given_name(name: Column, key: str) -> Column:
    map_entries = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        map_entries += [
            f"{old}:{new}" for old, new in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return str_to_map(lit(",".join(map_entries)))[name]


def _generate_street_address(address: Column, seed: Column) -> Column:
    street_type_pattern = rf"(?<!\S)(?:{'|'.join(STREET_WORDS)})(?!\S)|(?:{'|'.join(COMPOUND_STREET_SUFFIXES)})(?= \d)"
    char_classes = {"[1-9]": "123456789"} | _ALPHANUMERIC_CLASSES
    scrambled_parts = transform(
        split(address, street_type_pattern),
        lambda part, position: _scramble_text(
            part, concat_ws(":", seed, position), char_classes
        ),
    )
    return interleave_text(
        scrambled_parts, regexp_extract_all(address, lit(street_type_pattern), 0)
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(_split_chars(reverse(number)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _generate_card_number(number: Column, seed: Column) -> Column:
    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(_luhn_sum(number) - _luhn_sum(concat(payload, lit("0"))), 10)
        return concat(payload, check_digit.cast("string"))

    middle_digits = _scramble_text(
        substring(number, 2, length(number) - 2), seed, _DIGITS
    )
    return let(concat(substring(number, 1, 1), middle_digits), append_check_digit)


def _generate_iban(number: Column, seed: Column) -> Column:
    country_code = substring(number, 1, 2)

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        rotated = _split_chars(concat(account, country_code, lit("00")))
        check_digits = 98 - aggregate(rotated, lit(0), update_remainder)
        return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), account)

    return let(_scramble_text(substr(number, lit(5)), seed, _DIGITS), build_iban)


def _generate_ipv4(address: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if not keep_widths:
            return _seeded_index(seed, position, 256).cast("string")
        low, end = (lit([0, 10, 100, 256])[length(octet) - offset] for offset in (1, 0))
        return (low + _seeded_index(seed, position, end - low)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")
