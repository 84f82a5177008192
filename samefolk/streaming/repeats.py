"""Skew-resistant deduplication for streams with heavily duplicated rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Unlike a batch ``distinct``, streaming deduplication has no map-side combine, so all copies of
    a row would be shuffled to one task. Each Arrow batch is deduplicated first to limit that skew.
    """
    return stream_df.mapInArrow(
        _deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(list(key))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
