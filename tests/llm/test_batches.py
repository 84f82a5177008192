"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from samefolk.llm.batches import BATCH_BYTES, ARROW_BATCH_CONF_KEY, map_arrow_batches
from tests.support import settings

TEXT_BYTES = 100_000
TEXTS = 300


def collect_batch_sizes(spark):
    def count_rows(batches):
        yield pa.record_batch({"texts": [len(batch) for batch in batches]})

    texts_df = spark.range(0, TEXTS, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    return [
        row.texts
        for row in map_arrow_batches(texts_df, count_rows, "texts bigint").collect()
    ]


def test_batch_exceeds_byte_limit_by_at_most_one_row(spark):
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == TEXTS and (max(sizes) - 1) * TEXT_BYTES <= BATCH_BYTES


def test_respects_session_batch_limit(spark):
    with settings(spark, {ARROW_BATCH_CONF_KEY: 2 * TEXTS * TEXT_BYTES}):
        assert collect_batch_sizes(spark) == [TEXTS]
