"""Tests that surrogates preserve format, uniqueness and coreference. All PII here is synthetic."""

import hashlib
import hmac
import ipaddress
import itertools
import re

import pytest
from pyspark.sql.functions import col, explode, lit, split

from samefolk.llm import entities, pii, queries, surrogates
from samefolk.llm.names import ALL_GIVEN_NAMES, GIVEN_NAMES
from tests.llm.support import (
    bag,
    documents,
    make_edge_case_rows,
    uses_python_workers,
    read_stored_rows,
)

DENSE_IP_ADDRESSES = [f"1.2.{high}.{low}" for high in range(10) for low in range(10)]
DENSE_IP_ADDRESSES += [
    address[::-1] for address in DENSE_IP_ADDRESSES if address != "1.2.2.1"
]
TEXTS = [
    "Write to Jo.Doe7@example.org or jo.doe7@example.org, not al@example.org.",
    "Call +1 (202) 555-0143 or 202.555.0143, abroad +44 20 7946 0958 or 020 7946 0958.",
    "Cards 4111 1111 1111 1111, 4111111111111111 and 4111111111111112; number 000-12-3456.",
    "Mary Quillby met Mr. John Vantor. Later Quillby thanked John, and Mary left.",
    "Анна Зоркова и Иван Зорков; η Μαρία Ζορκίδου.",
    "Hosts 192.0.2.17 and 2001:db8::8a2e:370, account DE89 3704 0044 0532 0130 00.",
    "😀 again jo.doe7@example.org",
    " ".join(DENSE_IP_ADDRESSES),
    "MARY QUILLBY\nA letter from Mary Quillby, not from VANTOR.",
    "From 221B Old Quarrow Road to 7, rue de la Zorbe; Calle Vantora 40 or Zorkenstraße 12a.",
    "Still at 221B Old Quarrow Road; Zorkenstraße 192.0.2.17 or 7 rue Zorbe Jo.Doe7@example.org",
]
NON_PII_TEXTS = [
    "Dear Herr Prof, you have only titles.",
    "The 3 Little Pigs crossed Quarrow Street and the Zorkenstraße in 1999.",
    "Version 1.2.3.4.5 of 2024-05-17 at 12:30:45 cost 3.1415926535897932. Mary had a Little Lamb.",
]
ROWS = make_edge_case_rows(TEXTS + NON_PII_TEXTS) + [(None, TEXTS[6]), (6, TEXTS[6])]


def shape(text):
    """Map text to character classes, masking given names first because their length may change."""
    for to_case in (str.title, str.upper):
        text = re.sub(
            rf"\b({'|'.join(map(to_case, ALL_GIVEN_NAMES))})\b", to_case("name"), text
        )
    return [c.isdigit() or (c.isupper(), c.isalpha() or c) for c in text]


def luhn_checksum(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


@pytest.fixture(scope="module")
def rewritten(spark):
    docs_df = documents(spark, ROWS).withColumn("before", col("text"))
    result_df = pii.pseudonymise(docs_df, "made-up key")
    assert result_df.columns == docs_df.columns and not uses_python_workers(result_df)
    return result_df.collect()


@pytest.fixture(scope="module")
def new(rewritten):
    return {
        row.doc_id: [entry.surrogate for entry in row.replacements] for row in rewritten
    }


def test_preserves_all_rows_and_changes_only_pii(rewritten):
    assert bag((row.doc_id, row.before) for row in rewritten) == bag(ROWS)
    for row in rewritten:
        assert (
            (row.text != row.before) == (row.before in TEXTS) == bool(row.replacements)
        )
        assert shape(row.text or "") == shape(row.before or "") and row["_row"] == "own"
    assert len({row.text for row in rewritten if row.before == TEXTS[6]}) == 1


def test_variants_of_same_entity_share_surrogate(new):
    assert new[0][0].lower() == new[0][1] == new[6][0] != new[0][2]
    assert new[0][1].endswith(".org") and "example" not in new[0][1]
    phones = [re.sub(r"\D", "", phone) for phone in new[1]]
    assert (
        phones[0] == "1" + phones[1] != "12025550143"
        and phones[2] == "44" + phones[3][1:]
    )
    assert new[2][0].replace(" ", "") == new[2][1] != "4111111111111111"


def test_preserves_checksum_validity(new):
    assert [luhn_checksum(card) for card in new[2][:3]] == [0, 0, 1] and new[2][0][
        0
    ] == "4"
    assert [ipaddress.ip_address(host).version for host in new[5][:2]] == [4, 6]
    iban = new[5][2].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    mary, quillby, john, vantor, *later_mentions = new[3]
    assert (
        later_mentions == [quillby, john, mary]
        and len({quillby, vantor, "Quillby", "Vantor"}) == 4
    )
    assert mary != "Mary" and mary.lower() in GIVEN_NAMES["latin", "female"]
    assert john != "John" and john.lower() in GIVEN_NAMES["latin", "male"]
    classes = [("cyrillic", "female"), ("cyrillic", "male"), ("greek", "female")]
    assert all(
        name.lower() in GIVEN_NAMES[key] for name, key in zip(new[4][::2], classes)
    )
    assert re.fullmatch("[А-я]+ова [А-я]+ов [Α-ω]+ου", " ".join(new[4][1::2]))


def test_uppercase_name_maps_to_same_surrogate(new):
    mary, quillby = new[3][:2]
    assert new[8] == [mary.upper(), quillby.upper(), mary, quillby]


def test_address_surrogate_preserves_only_street_type(new):
    patterns = [
        "[1-9].+ Road",
        "[1-9], rue de la .+",
        "Calle .+ [1-9].",
        ".+straße [1-9]..",
    ]
    assert all(
        re.fullmatch(pattern, street)
        for pattern, street in zip(patterns, new[9], strict=True)
    )
    assert not re.search("221B|Quarrow|Zorbe|Vantora|Zorken", " ".join(new[9]))


def test_street_match_does_not_consume_next_identifier(new):
    street, host, _, email = new[10]
    assert (street, host, email) == (new[9][0], new[5][0], new[0][0])


def test_extracts_all_mentions_from_long_name_list(spark):
    suffixes = (itertools.product("aklöu", repeat=length) for length in range(1, 7))
    names = ["Z" + "".join(suffix) for suffix in itertools.chain(*suffixes)]
    person_names = names[::2]
    other_names = names[1::2]
    text = ", ".join(
        [*(f"Dr. {name}" for name in person_names), *other_names, *person_names]
    )
    actual = (
        documents(spark, [(0, text)])
        .select(entities.extract_mentions(col("text")))
        .first()[0]
    )
    assert [mention.written for mention in actual.mentions] == person_names * 2


def test_resolves_surrogate_collisions_in_dense_value_space(spark, new):
    first_candidate = surrogates.draw(lit("ipv4"), col("col"), "made-up key", 0)
    candidates = (
        spark.range(1)
        .select(explode(split(lit(TEXTS[7]), " ")))
        .select(first_candidate)
        .collect()
    )
    assert len({row[0] for row in candidates} - set(DENSE_IP_ADDRESSES)) < len(
        DENSE_IP_ADDRESSES
    )
    assert len(set(new[7]) - set(DENSE_IP_ADDRESSES)) == len(DENSE_IP_ADDRESSES)


def test_hmac_sha256_matches_standard_library(spark):
    for key in ("made-up key", "another"):
        expected = hmac.new(
            hashlib.sha256(key.encode()).digest(), "é".encode(), "sha256"
        )
        digest = spark.range(1).select(surrogates.hmac_sha256(key, lit("é"))).first()[0]
        assert digest == expected.hexdigest()


def test_empty_input_produces_empty_output(spark):
    assert pii.pseudonymise(documents(spark, []), "made-up key").isEmpty()


def test_replaces_all_identifiers_in_sample(spark, sample):
    identifier_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    output_texts = {
        row.doc_id: row.text for row in queries.pii_surrogates(spark, sample).collect()
    }
    for doc in read_stored_rows(sample, "documents"):
        identifiers = identifier_pattern.findall(doc["text"])
        assert not any(value in output_texts[doc["doc_id"]] for value in identifiers)
        assert identifiers or output_texts[doc["doc_id"]] == doc["text"]
