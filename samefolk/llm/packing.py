"""Bin-pack documents into sequences of bounded length, using a histogram of chunk lengths.

Best-fit decreasing treats chunks of equal length as interchangeable, so it can be simulated on
counts, at a cost that depends on the capacity rather than the corpus size. Each chunk's position
is then derived from its rank among the chunks of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from samefolk.llm.batches import (
    Kernel,
    to_binary_array,
    to_byte_buffer,
    apply_arrow_kernel,
    to_list_array,
    lengths_to_offsets,
)
from samefolk.llm.frames import (
    materialize_lookup_table,
    unique_column_name,
    sanitized_text,
    join_lookup,
    with_rank,
)
from samefolk.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    encode_texts,
    read_tokenizer_definition,
)
from samefolk.operators.skew import never_broadcast
from samefolk.sources.literals import literal_table
from samefolk.sources.scratch import spill

# Use large slices, because each distinct word is encoded once per slice.
SLICE_BYTES = 4 << 20


class PackingStep(NamedTuple):
    """A rank range of equal-length chunks, assigned ``each`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same chunk layout and remaining capacity."""

    room: int
    first: int
    size: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers); other columns are dropped. Every chunk except a document's first is
    full. A null or empty text yields one chunk containing only ``eos_id``. Duplicate rows yield
    duplicate chunks, null ids are preserved, and an empty input yields no chunks.
    """
    definition = read_tokenizer_definition(tokenizer)

    def make_kernel() -> Kernel:
        vocabulary = Vocabulary(definition)

        def kernel(texts: pa.Array) -> dict:
            data, offsets = to_byte_buffer(encode_texts(texts, vocabulary.encode_words))
            token_offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(TOKEN_ID_DTYPE), token_offsets[1:], eos_id)
            token_counts = np.diff(token_offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            first_lengths = (token_counts - 1) % capacity + 1
            lengths = np.full(chunk_counts.sum(), capacity)
            lengths[lengths_to_offsets(chunk_counts)[:-1]] = first_lengths
            chunks = to_binary_array(
                ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            )
            return {
                "head": first_lengths,
                "pieces": to_list_array(chunks, chunk_counts),
            }

        return kernel

    chunked_col = apply_arrow_kernel(
        sanitized_text(), make_kernel, "head bigint, pieces array<binary>", SLICE_BYTES
    )
    chunks = docs.select("doc_id", chunked_col.alias("cut")).select(
        "doc_id", "cut.head", posexplode("cut.pieces").alias("piece", "ids")
    )
    start = greatest(lit(0), col("head") + (col("piece") - 1).cast("bigint") * capacity)
    length = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to chunks using best-fit decreasing.

    Chunks of equal ``length`` are ordered by ``doc_id`` and ``piece``; tied rows each get their
    own position. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    row_id_col = unique_column_name(chunks, "serial")
    materialized = spill(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{field} bigint" for field in PackingStep._fields)
    steps = materialize_lookup_table(
        literal_table(chunks.sparkSession, plan(histogram, capacity), schema)
    )

    sort_cols = ("doc_id", "piece", row_id_col)
    ranked = with_rank(
        materialized.select("length", *sort_cols), "length", sort_cols, "rank"
    )
    rank_in_step = col("rank") - col("first_rank")
    matched = ranked.join(steps, "length").filter(
        (rank_in_step >= 0) & (col("rank") < col("end_rank"))
    )
    assignments = matched.select(
        row_id_col,
        (col("first_sequence") + floor(rank_in_step / col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + rank_in_step % col("each") * col("length")).alias(
            "offset"
        ),
    )
    return join_lookup(
        materialized, col(row_id_col), never_broadcast(assignments)
    ).drop(row_id_col)


def plan(histogram: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Run best-fit decreasing on a length histogram, one group of sequences at a time.

    The best-fitting sequence for a chunk remains the best fit after the chunk is added, so it
    receives as many chunks of that length as its remaining capacity allows.
    """
    steps = []
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            remaining, first_id, size = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(remaining // length, count - rank)
            num_used = min(size, (count - rank) // per_sequence)
            steps.append(
                PackingStep(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += num_used * per_sequence
            insort(
                groups,
                _SequenceGroup(remaining - per_sequence * length, first_id, num_used),
            )
            if num_used < size:
                insort(
                    groups,
                    _SequenceGroup(remaining, first_id + num_used, size - num_used),
                )
    return steps


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate(
        "members.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )
