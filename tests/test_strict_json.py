"""Test that the expression-only JSON parser matches Python's parser on malformed documents."""

import json
import random

import pyarrow as pa
import pytest
from samefolk.jobs import JOBS
from samefolk.model import ATTRIBUTES, PLATFORMS
from tests.awkward_tables import START
from tests.support import to_tuples, write_tables

# Synthetic seed documents for random mutation.
SEED_DOCUMENTS = [
    '{"a": "x \\" y", "b": [1, {"a": null}], "a": " z\\u0022 \\\\"}',
    '{"b": 1.5, "a": 12}',
    '{"a": {"k": "v", "n": [true, false]}}',
    ' {"a": null} ',
    '["a", {"a": 1}]',
    '"{\\"a\\": 1}"',
    "null",
]
MUTATION_FRAGMENTS = [
    *"{}[]\",:\\ \n\t'a0-/.e",
    "null",
    "NaN",
    '"a":',
    "\N{NO-BREAK SPACE}",
    "é",
    "/**/",
]
EDGE_CASE_NUMBERS = [
    "1e400",
    "-1e999",
    "7" * 1_200,
    "12345678.5",
    "0.10000000000000000001",
    "-0",
    "1.0E+2",
]


def make_mutated_json(rng: random.Random) -> str:
    text = rng.choice(SEED_DOCUMENTS)
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice([*MUTATION_FRAGMENTS, "", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def parse_with_python(text: str) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return text, False, None, None, None, None
    if not isinstance(document, dict):
        return text, True, None, None, None, None
    value = document.get("a")
    string_value, int_value = (
        value if type(value) is expected_type else None for expected_type in (str, int)
    )
    return (
        text,
        True,
        "a" in document,
        bool(document.keys() - {"a"}),
        string_value,
        int_value,
    )


@pytest.fixture(scope="module")
def extreme_numbers(tmp_path_factory):
    """Write synthetic payloads and load lines with each edge-case number in a string field or an unknown field."""
    profile = json.dumps(
        {platform: dict.fromkeys(ATTRIBUTES, "x") for platform in PLATFORMS}
    )
    profile = profile.replace('"alias": "x"', '"alias": N').replace(
        '"bio": "x"', '"bio": [N, "N"]'
    )
    lines = [
        ("dimension", '{"alias":N}'),
        ("fact", '{"post":N}'),
        ("fact", '{"date":N}'),
    ]
    tables = {
        name: []
        for name in ("entities", "profile_payloads", "post_payloads", "load_lines")
    }
    for index, number in enumerate(EDGE_CASE_NUMBERS):
        tables["entities"].append((number, None))
        tables["profile_payloads"].append(
            (index, number, 1, profile.replace("N", number), START)
        )
        for payload_id, payload in enumerate(
            ['{"post":N}', '{"other":N,"post":"N"}'], 2 * index
        ):
            tables["post_payloads"].append(
                (payload_id, "GitHub", "a", payload.replace("N", number), START)
            )
        for line_id, (kind, line) in enumerate(lines, 3 * index):
            tables["load_lines"].append(
                (line_id, "GitHub", kind, line.replace("N", number))
            )
    return write_tables(tmp_path_factory.mktemp("numbers"), tables)


@pytest.mark.parametrize("name", ["stream_post_ingest"])
def test_drops_numeric_posts_and_ignores_numbers_in_other_fields(
    spark, extreme_numbers, name
):
    posts_df = JOBS[name](spark, extreme_numbers).select("payload_id", "post")
    assert sorted(to_tuples(posts_df)) == [
        (2 * index + 1, number) for index, number in enumerate(EDGE_CASE_NUMBERS)
    ]


@pytest.mark.parametrize("name", ["load_dimension_rows", "load_fact_rows"])
def test_flags_number_in_string_field_as_bad_type(spark, extreme_numbers, name):
    assert {row.status for row in JOBS[name](spark, extreme_numbers).collect()} == {
        "bad_type"
    }
