"""Small input tables that cover edge cases and malformed rows.

All names, addresses and posts are synthetic, and the malformed text is intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta

import numpy as np

from samefolk.model import ATTRIBUTES, PLATFORMS

START = datetime(2024, 1, 1)
NBSP = "\N{NO-BREAK SPACE}"
WORDS = [
    f"{a}{b}"
    for a in ("ba", "lo", "mü", "ре", "ラ", "ze", "ki", "tu")
    for b in "dnrstv"
]
FIGURES = [
    f"{first.title()} {last.title()}ington" for first, last in zip(WORDS, WORDS[7:27])
]
PLACES = [
    "Vale",
    " vale",
    f"VALE{NBSP}",
    "Coast",
    "Unknown Region",
    "unknown city",
    "",
    " ",
    None,
]
EMAILS = [
    "shared@x.example",
    " Shared@X.example",
    "a@b@c",
    "a b@c",
    "@c",
    "c@",
    "",
    None,
]
HOT_ACCOUNT = ("Twitter", "@ticker")


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    profiles = _profiles(rng)
    vectors = _vectors(rng, profiles)
    return {
        "entities": [
            (name, ["Maps", "Soil", None][n % 3]) for n, name in enumerate(FIGURES)
        ],
        "profile_payloads": _make_profile_payloads(rng),
        "post_payloads": _make_post_payloads(rng),
        "load_lines": _make_load_lines(),
        "profiles": profiles,
        "activity": _make_activity(rng, profiles),
        "profile_vectors": vectors,
        "profile_updates": _make_updates(rng, profiles),
        "lookup_requests": _make_requests(profiles),
        "match_reviews": _make_reviews(rng, vectors),
        "model_tokens": _make_model_rows(rng),
        "lookup_vectors": _make_vector_requests(rng, vectors),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        days=rng.choice([3, 69, 200, 310, 340, 360]), hours=rng.random()
    )


def _random_sentence(rng: random.Random, favourite_words: list[str]) -> str:
    words = rng.choices(favourite_words * 30 + WORDS, k=rng.randint(2, 12))
    return (
        " ".join(word.upper() if rng.random() < 0.1 else word for word in words)
        + "! #tag"
    )


def _pick_favourite_words(figure: str | None) -> list[str]:
    return random.Random(figure or "").sample(WORDS, 3)


def _profiles(rng: random.Random) -> list[tuple]:
    rows = []
    for figure in FIGURES:
        for platform in rng.sample(PLATFORMS, rng.randint(2, 5)):
            alias = (
                rng.choice(["@", "", "Dr "])
                + figure
                + rng.choice(["", "7", "_🌱", "xy"])
            )
            email = rng.choice([*EMAILS, *[f"{figure[:3]}@x.example"] * 8])
            label = rng.choice([figure] * 4 + [None])
            bio = _random_sentence(rng, _pick_favourite_words(figure))
            rows.append((platform, alias, bio, label, email, *rng.choices(PLACES, k=2)))
    first, second = rows[0], rows[5]
    return rows + [
        *[("GitHub", "twice", "b", "Twin", "e", "r", "c")] * 3,
        *[(*HOT_ACCOUNT, "prices", "Ticker", "t@x.example", "Vale", "Coast")] * 2,
        (*HOT_ACCOUNT, None, "Ticker", "t@x.example", "Vale", "Coast"),
        (*first[:2], "another bio", "Somebody Else", *first[4:]),
        ("Mastodon", *second[1:]),
        ("Twitter", "ab", "c", None, None, None, None),
        ("GitHub", "a", "bc", None, "", "", ""),
        ("GitHub", None, None, None, None, None, None),
        (
            "GitHub",
            None,
            f"word{NBSP}" * 51,
            "Nameless",
            "shared@x.example",
            "Vale",
            "Vale",
        ),
        ("Facebook", "Mr ATuring", "word " * 50, FIGURES[0], "e", "r", "c"),
        *[("LinkedIn", "100%_idle", "b", None, "e", "r", "c")] * 2,
        ("LinkedIn", "mute", "b", None, "e", "r", "c"),
        ("Twitter", "x" + "longname" * 5, "b", None, "e", "r", "c"),
        ("GitHub", "longname" * 5 + "y", "b", None, "e", "r", "c"),
    ]


def _make_activity(rng: random.Random, profiles: list[tuple]) -> list[tuple]:
    def make_post(account, text, date=None):
        counts = rng.choices([0, 1, 7, 499, -1, None, 2**40], k=3)
        return (
            *account,
            text,
            *counts,
            date or rng.choice([_random_timestamp(rng)] * 9 + [None]),
        )

    authors = {
        row[:2]: row[3] for row in profiles if row[1] not in ("100%_idle", "mute")
    }
    accounts = [account for account in authors if account[1]]
    rows = [
        make_post(account, _random_sentence(rng, _pick_favourite_words(figure)))
        for account, figure in authors.items()
        for _ in range(rng.randint(1, 12))
    ]
    rows += [
        make_post(account, text)
        for account in accounts[::9]
        for text in (None, "", NBSP, "🌱")
    ]
    rows += [make_post(("LinkedIn", "mute"), None) for _ in range(60)]
    rows += [
        make_post((platform, f" {alias.upper()}"), "lost")
        for platform, alias in accounts[:6]
    ]
    rows += [make_post(account, " Ten of us. ") for account in accounts[:10]]
    rows += [make_post(account, "Eleven of us.") for account in accounts[:11]]
    rows += [make_post(HOT_ACCOUNT, "🌱" * length) for length in (280, 281)]
    rows += [
        make_post(("GitHub", "twice"), "é" * length)
        for length in (281, 500, 501, 1_500)
    ]
    rows += [make_post(("Myspace", "nobody"), "hello", datetime(1969, 12, 31, 23, 50))]
    rows += [make_post(("GitHub", "wordless"), "🌱 !")]
    rows += [make_post(HOT_ACCOUNT, "hello", datetime(1970, 1, 1, 0, 10))]
    dst_gap_time = datetime(2024, 3, 10, 2, 15)
    for i, account in enumerate(accounts[:8] * 3):
        delay = timedelta(minutes=10 * i, microseconds=i % 2)
        rows.append(make_post(account, "Same news.", dst_gap_time + delay))
    rows += [make_post(HOT_ACCOUNT, f"price {i % 40}") for i in range(200)]
    rows += [make_post(HOT_ACCOUNT, "price 1", START)] * 130 + rows[::25]
    rng.shuffle(rows)
    return rows


def _vectors(rng: random.Random, profiles: list[tuple]) -> list[tuple]:
    np_rng = np.random.default_rng(7)
    centroids = {row[3]: np_rng.normal(size=64) for row in profiles}
    records = [
        (row, centroids[row[3]] + rng.choice([0.3, 0.5, 0.7]) * np_rng.normal(size=64))
        for row in profiles
    ]

    def add_record(vector, platform=None):
        new_profile = (
            platform or rng.choice(PLATFORMS),
            f"user{len(records)}",
            "bio",
            None,
        )
        row = (*new_profile, rng.choice(EMAILS), *rng.choices(PLACES, k=2))
        reuse_profile = rng.random() < 0.06 and platform is None
        records.append((rng.choice(profiles[:40]) if reuse_profile else row, vector))

    duplicate_vector, cluster_centroid, near_duplicate_base = np_rng.normal(
        size=(3, 64)
    )
    for _ in range(70):
        add_record(duplicate_vector * rng.choice([1, 1, 1, 3, 1e-200, 1e200]))
    for _ in range(36):
        add_record(cluster_centroid + rng.uniform(0.3, 0.65) * np_rng.normal(size=64))
    for scale in (0, 0, 0, 1e-5, 1e-5, 1e-4, 1e-3):
        add_record(near_duplicate_base + scale * np.sin(np.arange(64)))
    chain_vector = duplicate_vector / np.linalg.norm(duplicate_vector)
    for _ in range(5):
        chain_vector = perturb_vector(chain_vector, np_rng, 0.15)
        add_record(chain_vector, "GitHub")
    chain_vector = np_rng.normal(size=64)
    for _ in range(25):
        chain_vector = perturb_vector(
            chain_vector / np.linalg.norm(chain_vector), np_rng, 0.17
        )
        add_record(chain_vector)
    add_record(-duplicate_vector)
    add_record(np_rng.normal(size=64), "Friendster")
    ones = [1.0] * 63
    for invalid in (
        None,
        [],
        ones,
        [0.0] * 64,
        *([*ones, x] for x in (None, math.nan, -math.inf)),
    ):
        add_record(invalid)
    ids = rng.sample([*range(-5, len(records)), 2**62], len(records))
    return [
        (
            record_id,
            *row[:3],
            *row[4:],
            vector if vector is None else [*vector],
            _random_timestamp(rng),
        )
        for record_id, (row, vector) in zip(ids, records)
    ]


def perturb_vector(
    unit_vector: np.ndarray, rng: np.random.Generator, distance: float
) -> np.ndarray:
    """Return a random unit vector at the given cosine distance from ``unit_vector``."""
    orthogonal = rng.normal(size=len(unit_vector))
    orthogonal -= unit_vector * (unit_vector @ orthogonal)
    cosine = 1 - distance
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def _make_profile_payloads(rng: random.Random) -> list[tuple]:
    def make_payloads(figure: str) -> list[str | None]:
        body = {p: {name: f"{figure} {name}" for name in ATTRIBUTES} for p in PLATFORMS}
        base = json.dumps(body)
        bio = json.dumps(f"{figure} bio")
        valid_payloads = [
            base,
            f" ```json\n{json.dumps(body, indent=2, ensure_ascii=False)}\n```{NBSP}",
            base.replace(bio, f'"two\nlines{NBSP} \\"quoted\\" \\u0022 x"'),
            base.replace(bio, "null"),
            base.replace(bio, '{"z": [1, 2.5, " a"], "a": true}'),
            base.replace(bio, '"first", "bio": 17, "extra": []'),
            '{"GitHub": 5, ' + base[1:],
        ]
        invalid_payloads = [
            *(None, "", " ", "null", "[]", "{}", json.dumps(base)),
            *(
                base[:-9],
                base.replace('"', "'"),
                f"Here: {base}",
                f"{base} Done.",
                f"{base},1",
            ),
            *(
                f"{base}]",
                base[:-1] + ",}",
                base.replace(bio, "NaN"),
                f"x ```json {base}",
            ),
            base.replace("GitHub", "github"),
            base.replace('"city"', '"City"', 1),
            base[:-1] + ', "GitHub": null}',
            base[:-1] + f', "GitHub": {json.dumps(json.dumps(body["GitHub"]))}}}',
        ]
        return valid_payloads + invalid_payloads

    rows = []
    for i in range(81):
        figure = rng.choice([*FIGURES[:-2], "Unlisted Person"])
        payloads = make_payloads(figure)
        attempt = rng.choice([0, 1, 1, 2, 2, 3, 3, 4])
        rows.append(
            (i, figure, attempt, payloads[i % len(payloads)], _random_timestamp(rng))
        )
    rows += [
        (-n, FIGURES[n], 1, make_payloads(FIGURES[n])[n - 1], START)
        for n in range(1, 8)
    ]
    rows += [(100 + n, FIGURES[-2], n, "{", START) for n in (1, 2, 3)]
    return rows + rows[::10]


def _make_post_payloads(rng: random.Random) -> list[tuple]:
    edge_cases = [
        *(None, "", " ", "```", "null", "5", '"text"', "[]", "{}", '[{"post": "x"}]'),
        *(
            '{"post": null}',
            '{"post": 5}',
            '{"post": {"a": 1, "a": 2}}',
            '{"Post": "x"}',
        ),
        *(
            '{"post": " \\n\\u00a0"}',
            '{"post": ""}',
            '{"post": "a\nb"}',
            '{"post": "x",}',
        ),
        *(
            "{'post': 'x'}",
            '{"post": "x"} bye',
            '{"post": "x"}{}',
            '{"post": "x',
            '{"post": NaN}',
        ),
        *('{"post": "x", "post": 1}', '{"post": 1, "post": " last "}', '{"post": "5"}'),
        f'{NBSP}```json\n{{"post": " in ```side\\" \\ud83c\\udf31{NBSP}"}}```',
    ]
    accounts = [(p, f"{figure} alias", figure) for figure in FIGURES for p in PLATFORMS]
    accounts += [
        (p, f"{figure} on {p}", figure) for figure in FIGURES for p in PLATFORMS[:3]
    ]
    posts = [(*rng.choice(accounts)[:2], payload) for payload in edge_cases]
    posts += [
        (
            platform,
            alias,
            json.dumps({"post": _random_sentence(rng, _pick_favourite_words(figure))}),
        )
        for platform, alias, figure in [
            *accounts * 2,
            ("GitHub", None, ""),
            ("Myspace", "a", ""),
        ]
    ]
    rows = [(i, *row, _random_timestamp(rng)) for i, row in enumerate(posts)]
    return rows + rows[::7]


def _make_load_lines() -> list[tuple]:
    common = [
        None,
        "",
        "{}",
        " {} ",
        "[]",
        "null",
        "{} x",
        "{'alias': 'a'}",
        '{"Alias": "a"}',
    ]
    common += ['{"alias": 5}', '{"alias": "5"}', '{"alias": 5, "alias": " a\\" b\\n"}']
    common += [
        '{"alias": "a", "alias": null}',
        '{"alias": {"a": 1, "a": 2}}',
        '{"alias": ""}',
    ]
    common += ['{"alias": true, "other": null}', '{"alias": "a",}']
    profile = (
        '{"alias": "a", "bio": "b", "original_figure": "f", "email": null, "city": "é"}'
    )
    numbers = [
        "0",
        "-7",
        "1.0",
        "1e2",
        '"5"',
        "true",
        "[1]",
        "01",
        str(2**63 - 1),
        str(2**63),
    ]
    numbers += [str(-(2**63)), str(-(2**63) - 1), "null"]
    dates = [
        "2024-02-29T23:59:59",
        "2023-02-29T00:00:00",
        "2024-03-10T02:30:00.5",
        "2024-01-01",
    ]
    dates += [
        "2024-01-01T00:00:00.1234567",
        "2024-01-01 00:00:00",
        "2024-01-01T24:00:00",
    ]
    dates += ["2024-01-01T00:00:60", "2024-01-01T00:00:00Z", "0000-01-01T00:00:00"]
    dates += [
        "2024-01-01T00:00:00\\n",
        "0001-01-01T00:00:00",
        "9999-12-31T23:59:59.999999",
    ]
    facts = [f'{{"likes": {number}}}' for number in numbers] + [
        f'{{"date": "{d}"}}' for d in dates
    ]
    facts += ['{"platform": "GitHub", "post": " p ", "shares": 1, "comments": 2}']
    facts += ['{"platform": 1}']
    lines = [
        ("dimension", line) for line in [*common, profile, profile, profile, facts[-1]]
    ]
    lines += [("fact", line) for line in [*common, *facts, '{"date": 20240101}']] + [
        ("note", "{}")
    ]
    platforms = ["Twitter", "GitHub", "Myspace"]
    rows = [(i, platforms[i % 3], *line) for i, line in enumerate(lines)]
    return rows + rows[::5]


def _make_updates(rng: random.Random, profiles: list[tuple]) -> list[tuple]:
    accounts = (
        [row[:2] for row in profiles[::3]] + [HOT_ACCOUNT] * 30 + [("GitHub", "new")]
    )
    rows = [
        (
            i,
            rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT"]),
            *rng.choice(accounts),
            *(
                rng.choice([None, ""]),
                None,
                None,
                rng.choice([None, None, None, "Coast"]),
            ),
            START + timedelta(hours=rng.randint(0, 250)),
        )
        for i in range(400)
    ]
    return rows + rows[::9]


def _make_requests(profiles: list[tuple]) -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "a",
        "ATURING",
        "%",
        "_",
        "0%_i",
        "nobody at all",
        "user1",
        "🌱",
    ]
    texts += [
        "ington",
        "ingtonxy",
        "ington7",
        "ingtonq",
        profiles[3][1],
        "longname" * 5 + "y",
    ]
    requests = [
        (text, top_k) for text in texts for top_k in (None, -1, 0, 1, 5, 80, 2**31 - 1)
    ]
    return [(i, *request, START) for i, request in enumerate(requests + requests[::4])]


def _make_vector_requests(rng: random.Random, vectors: list[tuple]) -> list[tuple]:
    unseen_vectors = np.random.default_rng(8).normal(size=(5, 64)).tolist()
    top_k_values = [None, -1, 0, 1, 5, 80, 2**31 - 1]
    requests = [
        (vector, rng.choice(top_k_values))
        for vector in [row[7] for row in vectors] + unseen_vectors
    ]
    return [(i, *request, START) for i, request in enumerate(requests + requests[::4])]


def _make_reviews(rng: random.Random, vectors: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in vectors]
    adjacent_pairs = [
        (*pair, rng.choice([True, True, False, None])) for pair in zip(ids, ids[1:])
    ]
    random_pairs = [(*rng.sample(ids, 2), rng.random() < 0.04) for _ in range(120)]
    reversed_pairs = [
        (b, a, rng.choice([True, False, None])) for a, b, _ in adjacent_pairs[::3]
    ]
    pairs = [
        *adjacent_pairs,
        *random_pairs,
        *reversed_pairs,
        (ids[0], ids[0], False),
        (ids[0], 10**6, True),
    ]
    timestamps = [START, START, datetime(2024, 6, 1), datetime(2024, 11, 1)]
    return [(i, *pair, rng.choice(timestamps)) for i, pair in enumerate(pairs)]


def _make_model_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (word, [rng.uniform(-1, 1) for _ in range(32)])
        for word in [*WORDS[5:], "price"]
    ]
    ones = [1.0] * 31
    return rows + list(zip(WORDS, [ones, [*ones, math.nan], [*ones, None], [0.0] * 32]))
