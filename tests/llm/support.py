"""Small test corpora and helpers. All texts, names, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from samefolk.sources.literals import literal_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    """score kept ids size shard length piece offset rank fingerprint secrets statistics
    replacements n_words lang_pred draw turn key row count _key _found _record _row _text _flags
    _parts _new _serial _task _shift _counts _verdict _stays""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words",
    "12345 !!! ???",
    "no break and　wide \u0085 blanks  \n  x",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße ǅ ﬁn",
    "😀😀 emoji 👩‍👩‍👧 first, 漢字かな交じり文 and\x00nul\x1c\x1f",
    "It's we'LL <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> 'tis\r\n\r\nend  ",
    "x" * 5_000,
]


def random_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate lines of random words, which repeat only by chance."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Enumerate ``texts``, adding edge cases, long texts, a duplicate row, a reused id and null ids."""
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, random_text(99, 30_000), random_text(98, 50)]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(97, 50)),
        (None, random_text(96, 50)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows and add ``CONFLICTING_COLUMNS``."""
    df = literal_table(spark, rows, "doc_id bigint, text string, lang string")
    return df.coalesce(2).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def read_stored_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def bag(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows for an order-independent comparison that preserves duplicates."""
    return sorted(map(tuple, rows), key=repr)


def find_component_ids(ids: Sequence[int | None], adjacency) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component, or None if it has none."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, visited = [start], {start}
            for node in component:
                unvisited = {j for j in range(len(ids)) if adjacency[node][j]} - visited
                component += unvisited
                visited |= unvisited
            non_null_ids = [ids[j] for j in component if ids[j] is not None]
            component_ids |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [component_ids[i] for i in range(len(ids))]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that starts Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
