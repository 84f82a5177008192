"""Sparse vectors of hashed character n-grams, made for a batch of texts inside a task."""

import sys
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefolk.llm.batches import to_list_array, lengths_to_offsets

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# Odd multipliers that scatter code points: three of the xxHash primes.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class Vectors:
    """Sparse rows: row ``i`` has the ``buckets`` and ``values`` from ``offsets[i]`` to the next."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Vectors":
        """The inverse of ``columns``."""
        buckets, values = (
            np.asarray(pc.list_flatten(table[n])) for n in ("buckets", "values")
        )
        offsets = lengths_to_offsets(pc.list_value_length(table["buckets"]).to_numpy())
        return cls(offsets, buckets.astype(np.intp), values)

    def columns(self) -> dict[str, pa.Array]:
        """The rows as two list columns."""
        sizes = np.diff(self.offsets)
        return {
            "buckets": to_list_array(self.buckets, sizes),
            "values": to_list_array(self.values, sizes),
        }

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """A value of each row, repeated for each of the row's entries."""
        return np.repeat(per_row, np.diff(self.offsets))

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """An amount of each entry, summed by row."""
        filled = np.diff(self.offsets) > 0
        totals = np.zeros(len(filled), amounts.dtype)
        totals[filled] = np.add.reduceat(amounts, self.offsets[:-1][filled])
        return totals

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Counts as unit vectors. The square root damps frequent n-grams alike at every length."""
        weights = np.sqrt(self.values) * idf[self.buckets]
        return replace(
            self, values=weights / self.spread(np.sqrt(self.sums(weights**2)))
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The product of every row with every row of a dense matrix."""
        return np.stack(
            [self.sums(row[self.buckets] * self.values) for row in dense], axis=1
        )


class NgramCounter:
    """Counts letters, pairs and triples in lower-cased words, the edges of a word included."""

    def __init__(self):
        points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._letters = np.where(np.strings.isalpha(points.view("<U1")), points, 1)

    def count(self, texts: pa.Array) -> Vectors:
        """The counts of each text of a slice; none for a text without letters."""
        lowered = pc.utf8_lower(texts).to_pylist()
        joined = f" {' '.join(lowered)}  ".encode("utf-32-le")
        points = self._letters.take(np.frombuffer(joined, "<u4"))
        on_letter = points[1:-1] > 1
        firsts = np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS
        owners = np.repeat(firsts, [len(text) + 1 for text in lowered])[on_letter]
        keys = np.empty((len(_HASH_MULTIPLIERS), len(owners)), np.uint32)
        hashes = np.uint32(0)
        for row, added, factor in zip(
            keys, (points[1:-1], points[:-2], points[2:]), _HASH_MULTIPLIERS
        ):
            hashes = (hashes + added[on_letter]) * factor
            np.bitwise_or(owners, hashes >> 32 - BUCKET_BITS, out=row)
        keys = keys.ravel()
        keys.sort()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        distinct = keys[starts]
        counts = np.diff(starts, append=len(keys))
        offsets = np.append(np.searchsorted(distinct, firsts), len(distinct))
        return Vectors(
            offsets, (distinct % BUCKETS).astype(np.intp), counts.astype(np.float32)
        )
