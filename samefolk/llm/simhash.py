"""SimHash near-duplicate detection using single-bit wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. That segment matches exactly or once the bit is masked, so
an equi-join finds every similar pair. Using fewer, longer segments keeps chance collisions rare.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from samefolk.limits import Limit
from samefolk.llm.batches import (
    to_byte_buffer,
    to_list_array,
    map_arrow_batches,
    lengths_to_offsets,
    slices,
)
from samefolk.llm.frames import (
    materialize_lookup_table,
    unique_column_name,
    sanitized_text,
    hash128,
    join_lookup,
)
from samefolk.llm.span_hashes import xxh64
from samefolk.operators.components import connected_components
from samefolk.operators.skew import find_hot_keys, never_broadcast
from samefolk.sources.scratch import spill

BITS = 64
SEED = 42

# Small enough for each chunk's bit counters to fit in the CPU cache.
VOTES_PER_STEP = 1 << 12

# Maximum number of distinct fingerprints that can share a segment before the join key is salted.
BUCKET_ROWS = Limit("spark.samefolk.simhashBucketRows", 256)

_SPACE = 0x20


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``row`` (a hash of id and text) and a 64-bit ``fingerprint`` per row.

    ASCII letters are lowercased, and words are split on spaces and U+0009 to U+000D. A bit is set
    if it is set in more than half of the shingles' XXH64 hashes. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_hashes = (
                _hash_shingles(texts, shingle_words)
                for texts in slices([batch["text"]])
            )
            fingerprints = pa.concat_arrays(
                list(map(_bitwise_majority, shingle_hashes))
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    keyed_docs = docs.select(
        "doc_id", _row_hash().alias("row"), sanitized_text().alias("text")
    )
    return map_arrow_batches(
        keyed_docs,
        fingerprint_batches,
        keyed_docs.drop("text").schema.add("fingerprint", "long"),
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Fingerprints are connected if they differ by at most ``max_bits`` bits. ``component_id`` is the
    smallest id in the connected component (null only if all its ids are null), and ``kept`` flags
    the rows with that id. Null, empty and blank texts have fingerprint zero, so they form one
    group. Other columns are dropped. Long texts are not truncated, duplicate rows are preserved,
    and empty input produces empty output.
    """
    rows = _group_near_duplicates(docs, shingle_words, max_bits).withColumn(
        "component_id", col("first.doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return rows.select("doc_id", "fingerprint", "component_id", is_kept.alias("kept"))


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group: the one with the smallest id.

    Null ids sort last. Ties are broken by a hash of the text, and rows with the same id and text
    are reduced to one. All columns are preserved, regardless of their names.
    """
    rows = _group_near_duplicates(docs, shingle_words, max_bits)
    row_stats = rows.groupBy("row").agg(
        bool_or(col("row") == col("first.row")).alias("stays"),
        count("*").alias("times"),
    )
    keep_col = unique_column_name(docs, "stays")
    row_hash_col = unique_column_name(docs, "row")
    # The lookup holds only rows to drop and the rare kept rows with exact duplicates; others pass through.
    duplicates = row_stats.filter("NOT stays OR times > 1").select(
        "row", col("stays").alias(keep_col)
    )
    duplicate_lookup = materialize_lookup_table(duplicates)
    flagged_docs = join_lookup(
        docs.withColumn(row_hash_col, _row_hash()), col(row_hash_col), duplicate_lookup
    )
    deduplicated = flagged_docs.filter(col(keep_col).isNull())
    if not duplicate_lookup.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(keep_col).dropDuplicates([row_hash_col])
        )
    return deduplicated.drop(keep_col, row_hash_col)


def find_similar_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return pairs (``record_a``, ``record_b``) of distinct fingerprints within ``max_bits`` bits.

    A variant goes to the left side of the join if its masked bit is 0 and to the right if it is 1.
    Unmasked segments go to both. A pair thus matches once per similar segment, not once per variant.
    """
    segments = fingerprints.select("fingerprint", inline(_split_fingerprint(max_bits)))
    signatures = _salt_skewed_signatures(_build_signatures(segments), segments)
    left = signatures.filter("is_left").selectExpr(
        "fingerprint AS record_a", "xxhash64(signature, own, other) AS cell"
    )
    right = signatures.filter("is_right").selectExpr(
        "fingerprint AS record_b", "xxhash64(signature, other, own) AS cell"
    )
    distance = bit_count(col("record_a").bitwiseXOR(col("record_b")))
    pairs = left.join(never_broadcast(right), "cell").filter(
        distance.between(1, max_bits)
    )
    pair_cols = ("record_a", "record_b")
    return pairs.select(
        least(*pair_cols).alias(pair_cols[0]), greatest(*pair_cols).alias(pair_cols[1])
    ).distinct()


def _row_hash() -> Column:
    return hash128("doc_id", "text")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return the ``compute_fingerprints`` rows with their group's canonical row as ``first``."""
    rows = spill(compute_fingerprints(docs, shingle_words))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    fingerprints = spill(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_similar_pairs(fingerprints, max_bits)).toDF(
        "fingerprint", "component"
    )
    members = spill(fingerprints.join(components, "fingerprint"))
    canonical_row = F.min("first").alias("first")
    resolved_members = join_lookup(
        members, col("component"), members.groupBy("component").agg(canonical_row)
    )
    canonical_lookup = (
        fingerprints.unionByName(resolved_members.drop("component"))
        .groupBy("fingerprint")
        .agg(canonical_row)
    )
    return join_lookup(rows, col("fingerprint"), canonical_lookup)


def _split_fingerprint(max_bits: int) -> Column:
    if not 0 <= max_bits < BITS:
        raise ValueError(f"the bit distance must be from 0 to {BITS - 1}")
    num_segments = max_bits // 2 + 1

    def extract_segment(low: int, end: int) -> Column:
        bits = shiftrightunsigned(
            shiftleft("fingerprint", BITS - end), BITS - end + low
        )
        position_cols = lit(low).alias("low"), lit(end - low).alias("width")
        return struct(*position_cols, bits.alias("bits"))

    boundaries = (BITS * index // num_segments for index in range(num_segments + 1))
    return array(*(extract_segment(low, end) for low, end in pairwise(boundaries)))


def _build_signatures(segments: DataFrame) -> DataFrame:
    """Build one exact signature per segment, plus one wildcard signature for each of its bits."""
    variants = segments.withColumn(
        "place", explode(sequence(lit(-1), col("width") - 1))
    )
    wildcard_mask = expr("IF(place < 0, 0L, shiftleft(1L, place))")
    masked_bit = col("bits").bitwiseAND(wildcard_mask)
    return variants.withColumns(
        {
            "signature": xxhash64("low", "place", col("bits").bitwiseOR(wildcard_mask)),
            "is_left": masked_bit == 0,
            "is_right": masked_bit == wildcard_mask,
        }
    )


def _salt_skewed_signatures(signatures: DataFrame, segments: DataFrame) -> DataFrame:
    """Salt skewed signatures, replicating their rows so that every pair of salts is joined."""
    limit = BUCKET_ROWS.of(segments)
    hot_segments = (
        segments.groupBy("low", "width", "bits").count().filter(col("count") > limit)
    )
    signature_sizes = (
        _build_signatures(hot_segments)
        .groupBy("signature")
        .agg(F.max("count").alias("size"))
    )
    hot_keys = find_hot_keys(signature_sizes, limit)
    if hot_keys is None:
        return signatures.withColumns({"own": lit(0), "other": lit(0)})
    num_salts = coalesce(ceil(col("size") / limit), lit(1))
    return (
        signatures.join(hot_keys, "signature", "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), num_salts))
        .withColumn("other", explode(sequence(lit(0), num_salts - 1)))
    )


def _build_word_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of lowercased, space-terminated words and each text's first word index."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], _SPACE)
    is_whitespace = (data == _SPACE) | (data - 0x09 < 5)
    is_word_end = is_whitespace & np.append(False, ~is_whitespace[:-1])
    text_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    return (
        np.where(is_whitespace, _SPACE, data)[is_word_end | ~is_whitespace],
        text_offsets,
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the XXH64 hashes of each text's shingles, or a single zero for a text with no words.

    Each shingle is a contiguous span of the word buffer, so no concatenation is needed.
    """
    word_buffer, text_offsets = _build_word_buffer(texts)
    word_starts = np.append(0, np.flatnonzero(word_buffer == _SPACE) + 1)
    widths = np.minimum(np.diff(text_offsets), shingle_words)
    counts = np.diff(text_offsets) - widths + 1
    first_word_indices = np.arange(counts.sum()) + np.repeat(
        (text_offsets - lengths_to_offsets(counts))[:-1], counts
    )
    starts = word_starts[first_word_indices]
    lengths = np.maximum(
        word_starts[first_word_indices + np.repeat(widths, counts)] - starts - 1, 0
    )
    return to_list_array(
        np.where(lengths > 0, xxh64(word_buffer, starts, lengths, SEED), 0), counts
    )


def _bitwise_majority(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each non-empty list of 64-bit integers."""
    values = hashes.flatten().to_numpy()
    offsets = hashes.offsets.to_numpy()
    offsets = offsets - offsets[0]
    bit_counts = np.zeros((len(hashes), BITS), np.int64)
    for start in range(0, len(values), VOTES_PER_STEP):
        chunk = values[start : start + VOTES_PER_STEP]
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS)
        first_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, start + len(bits))
        # Sum four 16-bit counters as one 64-bit integer; a chunk is too small to overflow them.
        counters = bits.astype(np.uint16).view(np.uint64)
        sums = np.add.reduceat(
            counters, np.maximum(offsets[first_row:end_row] - start, 0)
        )
        bit_counts[first_row:end_row] += sums.view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )
