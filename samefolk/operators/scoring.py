"""Cosine distance kernels for a single search tile, on matrices of unit vectors.

A float32 prefilter computes each query's maximum cosine similarity with every small *chunk* of
base rows. It only prunes chunks, using a margin wider than its worst-case rounding error. The few
remaining chunks are rescored in float64, so the results are the same as scoring all pairs in
float64.
"""

from collections.abc import Iterator

import numpy as np

from samefolk.functions.matrices import (
    TICKS_PER_UNIT,
    pairwise_distance_ticks,
    to_ticks,
)

CHUNK_ROWS = 32
# Rows per side of one matrix product, chosen so that the result fits in the CPU cache.
PANEL_ROWS = 16 * CHUNK_ROWS
QUERY_BATCH = 8 * PANEL_ROWS
# Greater than the distance in ticks between any two vectors.
SENTINEL_TICKS = 3 * TICKS_PER_UNIT


def find_nearest_rows(
    queries: np.ndarray,
    base: np.ndarray,
    k: int,
    within: int | np.ndarray = SENTINEL_TICKS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances in ticks and the indices of each query's ``k`` nearest base rows.

    Results are sorted by distance, then by base index. With fewer than ``k`` base rows, all are
    returned. Rows beyond ``within`` ticks (a scalar or one value per query) may be skipped;
    unfilled slots have the distance ``SENTINEL_TICKS``.
    """
    num_base, k = len(base), min(k, len(base))
    # Encode each candidate as ticks * num_base + index, so that one sort orders by both.
    top_k = np.full((len(queries), k), SENTINEL_TICKS * num_base)
    min_cosines = 1.0 - np.broadcast_to(within, len(queries)) / TICKS_PER_UNIT
    for start in range(0, len(queries), QUERY_BATCH):
        maxima = _compute_chunk_maxima(queries[start : start + QUERY_BATCH], base)
        thresholds = np.maximum(
            _kth_largest(maxima, k), min_cosines[start : start + QUERY_BATCH]
        )
        for rows, columns in _iter_candidate_chunks(maxima, thresholds, base):
            rows += start
            candidates = (
                pairwise_distance_ticks(queries[rows], base[columns]) * num_base
                + columns
            )
            top_k[rows] = np.sort(np.hstack([top_k[rows], candidates]), axis=1)[:, :k]
    return np.divmod(top_k, num_base)


def find_candidate_rows(
    queries: np.ndarray, base: np.ndarray, k: int, within: np.ndarray
) -> np.ndarray:
    """Return the query indices, base indices and ticks of pairs at most ``within`` ticks apart.

    ``within`` has one bound per query. The result includes each query's ``k`` nearest rows within
    its bound, and possibly a few more. Individual pairs are rescored rather than whole chunks,
    unless too many pairs pass the prefilter.
    """
    results = [np.empty((3, 0), np.int64)]
    base_f32 = _pad_to_full_chunks(base)
    for start in range(0, len(queries) if len(base) else 0, PANEL_ROWS):
        batch = queries[start : start + PANEL_ROWS]
        bounds = within[start : start + PANEL_ROWS]
        thresholds = 1.0 - bounds / TICKS_PER_UNIT
        if bounds.max() == SENTINEL_TICKS:
            thresholds = np.maximum(
                thresholds, _kth_largest(_compute_chunk_maxima(batch, base), k)
            )
        pairs = _prefilter_pairs(
            batch, base_f32, thresholds, most=(2 * k + CHUNK_ROWS) * len(batch)
        )
        if pairs is None:
            ticks, columns = map(np.ravel, find_nearest_rows(batch, base, k, bounds))
            rows = np.arange(len(batch)).repeat(min(k, len(base)))
        else:
            rows, columns = pairs[:, pairs[1] < len(base)]
            ticks = _compute_pair_ticks(batch, rows, base, columns)
        in_range = (ticks <= bounds[rows]) & (ticks < SENTINEL_TICKS)
        results.append(np.stack([rows + start, columns, ticks])[:, in_range])
    return np.hstack(results)


def find_close_rows(
    queries: np.ndarray,
    base: np.ndarray | None,
    bounds: int | np.ndarray,
    spanning: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query index, base index, ticks) for pairs less than ``bounds`` ticks apart.

    ``bounds`` is a scalar or one value per query. If ``base`` is None, the queries are self-joined
    and each pair of different queries is yielded once, lower index first. With ``spanning``, pairs
    that do not change the connected components may be omitted.
    """
    is_self_join = base is None
    base = queries if is_self_join else base
    bounds = np.broadcast_to(bounds, len(queries))
    for start in range(0, len(queries), QUERY_BATCH):
        batch = slice(start, start + QUERY_BATCH)
        base_start = start if is_self_join else 0
        maxima = _compute_chunk_maxima(queries[batch], base[base_start:], is_self_join)
        for rows, columns in _iter_candidate_chunks(
            maxima, 1.0 - bounds[batch] / TICKS_PER_UNIT, base[base_start:]
        ):
            rows, columns = rows + start, columns + base_start
            ticks = pairwise_distance_ticks(queries[rows], base[columns])
            is_close = ticks < bounds[rows, None]
            if is_self_join:
                is_close &= rows[:, None] < columns
            if spanning and len(rows) > PANEL_ROWS:
                is_close = _prune_redundant_links(is_close)
            row, column = np.nonzero(is_close)
            yield rows[row], columns[column], ticks[is_close]


def iter_pairwise_ticks(queries: np.ndarray, base: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the distance in ticks of every pair, in flattened batches."""
    step = PANEL_ROWS // 2
    for start in range(0, len(queries), step):
        for base_start in range(0, len(base), step):
            yield pairwise_distance_ticks(
                queries[start : start + step], base[base_start : base_start + step]
            ).ravel()


def _pad_to_full_chunks(base: np.ndarray) -> np.ndarray:
    """Cast the rows to float32 and pad the final chunk by repeating the last row."""
    padded_indices = np.arange(len(base) + -len(base) % CHUNK_ROWS)
    return base.astype(np.float32).take(padded_indices, axis=0, mode="clip")


def _to_float32_thresholds(thresholds: np.ndarray, dimensions: int) -> np.ndarray:
    return thresholds.astype(np.float32) - (dimensions + 4) * np.finfo(np.float32).eps


def _prefilter_pairs(
    queries: np.ndarray, base_f32: np.ndarray, thresholds: np.ndarray, most: int
) -> np.ndarray | None:
    """Return the query and base indices of pairs that may meet their similarity threshold.

    Return None if there are more than ``most`` such pairs.
    """
    queries_t = queries.astype(np.float32).T
    thresholds = _to_float32_thresholds(thresholds, queries.shape[1])
    buffer = np.empty((PANEL_ROWS, len(queries)), np.float32)
    pairs = []
    for base_start in range(0, len(base_f32), PANEL_ROWS):
        rows = base_f32[base_start : base_start + PANEL_ROWS]
        cosines = np.matmul(rows, queries_t, out=buffer[: len(rows)]).reshape(
            -1, CHUNK_ROWS, len(queries)
        )
        chunk, query = np.divmod(
            np.flatnonzero(cosines.max(axis=1) >= thresholds), len(queries)
        )
        hit, offset = np.divmod(
            np.flatnonzero(cosines[chunk, :, query] >= thresholds[query, None]),
            CHUNK_ROWS,
        )
        if (most := most - len(hit)) < 0:
            return None
        pairs.append((query[hit], base_start + chunk[hit] * CHUNK_ROWS + offset))
    return np.hstack(pairs)


def _compute_pair_ticks(
    queries: np.ndarray,
    query_indices: np.ndarray,
    base: np.ndarray,
    base_indices: np.ndarray,
) -> np.ndarray:
    cosines = np.empty(len(query_indices))
    for start in range(0, len(query_indices), PANEL_ROWS):
        batch = slice(start, start + PANEL_ROWS)
        np.vecdot(
            queries[query_indices[batch]], base[base_indices[batch]], out=cosines[batch]
        )
    return to_ticks(1.0 - cosines)


def _compute_chunk_maxima(
    queries: np.ndarray, base: np.ndarray, triangular: bool = False
) -> np.ndarray:
    """Return the maximum float32 cosine similarity per base chunk (row) and query (column)."""
    queries_f32 = queries.astype(np.float32)
    base_f32 = _pad_to_full_chunks(base)
    maxima = np.full((len(base_f32) // CHUNK_ROWS, len(queries)), -np.inf, np.float32)
    buffer = np.empty(PANEL_ROWS * PANEL_ROWS, np.float32)
    for start in range(0, len(queries), PANEL_ROWS):
        columns = queries_f32[start : start + PANEL_ROWS].T
        for base_start in range(start if triangular else 0, len(base_f32), PANEL_ROWS):
            rows = base_f32[base_start : base_start + PANEL_ROWS]
            panel = buffer[: len(rows) * columns.shape[1]].reshape(len(rows), -1)
            np.matmul(rows, columns, out=panel)
            target = maxima[
                base_start // CHUNK_ROWS : (base_start + PANEL_ROWS) // CHUNK_ROWS,
                start : start + PANEL_ROWS,
            ]
            panel.reshape(len(target), CHUNK_ROWS, -1).max(axis=1, out=target)
    return maxima


def _prune_redundant_links(adjacency: np.ndarray) -> np.ndarray:
    """Among rows with the same neighbours, keep all links of one and the first link of the rest."""
    _, representatives = np.unique(
        adjacency @ (1 << np.arange(adjacency.shape[1])), return_index=True
    )
    keep_mask = np.arange(adjacency.shape[1]) == adjacency.argmax(axis=1)[:, None]
    keep_mask[representatives] = True
    return adjacency & keep_mask


def _kth_largest(maxima: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each query's ``k``-th largest cosine similarity."""
    if k > len(maxima):
        return np.full(maxima.shape[1], -1.0)
    return maxima.max(axis=0) if k == 1 else np.partition(maxima.T, -k, axis=1)[:, -k]


def _iter_candidate_chunks(
    maxima: np.ndarray, thresholds: np.ndarray, base: np.ndarray
):
    """Yield, per chunk, the indices of queries whose threshold it may meet and its base indices."""
    is_candidate = maxima >= _to_float32_thresholds(thresholds, base.shape[1])
    for chunk in np.flatnonzero(is_candidate.any(axis=1)):
        yield np.flatnonzero(is_candidate[chunk]), np.arange(
            chunk * CHUNK_ROWS, min((chunk + 1) * CHUNK_ROWS, len(base))
        )
