"""How much of each text repeats itself, measured on a batch of texts inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefolk.llm.batches import to_byte_buffer, lengths_to_offsets

TOP_NGRAM_SIZES = (2, 3, 4)
DUPLICATE_NGRAM_SIZES = (2, 3, 4, 5, 6, 7, 8, 9, 10)
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "line_chars",
    "dup_line_chars",
    *(f"top_{n}gram_chars" for n in TOP_NGRAM_SIZES),
    *(f"dup_{n}gram_chars" for n in DUPLICATE_NGRAM_SIZES),
)

# The constants of the SplitMix64 generator.
_STEP, *_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordBatch:
    """The words of a batch in a row: runs of anything but the space and U+0009 to U+000D."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts)
        coded = pc.dictionary_encode(split.flatten())
        self.texts = texts
        self.distinct = coded.dictionary
        codes = coded.indices.to_numpy()
        lengths = pc.utf8_length(self.distinct).to_numpy()[codes]
        self.codes = codes[lengths > 0]
        self.lengths = lengths[lengths > 0]
        self.owners = pc.list_parent_indices(split).to_numpy()[lengths > 0]

    def per_text(
        self, places: np.ndarray | slice, amounts: np.ndarray | None = None
    ) -> np.ndarray:
        """Per text, the sum of ``amounts``, by default ones, over its words among ``places``."""
        return np.bincount(self.owners[places], amounts, len(self.texts)).astype(
            np.int64
        )


def compute_repetition_counts(words: WordBatch) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of every text of the batch."""
    everywhere = slice(None)
    before = lengths_to_offsets(words.lengths)
    counts = _line_counts(words.texts) | {
        "n_words": words.per_text(everywhere),
        "word_chars": words.per_text(everywhere, words.lengths),
        "n_symbols": count_bytes(words.texts, SYMBOLS),
    }
    for n, starts, times in _find_repeated_ngrams(words):
        if n in TOP_NGRAM_SIZES:
            top = counts[f"top_{n}gram_chars"] = np.zeros(len(words.texts), np.int64)
            np.maximum.at(
                top, words.owners[starts], times * (before[starts + n] - before[starts])
            )
            np.minimum(top, counts["word_chars"], out=top)
        # Each occurrence counts up to where the next begins, so that no word counts twice.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.codes)))
        counts[f"dup_{n}gram_chars"] = words.per_text(
            starts, before[ends] - before[starts]
        )
        if n == WINDOW_WORDS:
            counts["n_repeat_words"] = words.per_text(starts, ends - starts)
    return counts


def count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """How many of the given ASCII characters each text holds."""
    data, offsets = to_byte_buffer(texts)
    marks = data.tobytes().translate(bytes(byte in wanted for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(marks, bool)), offsets))


def _find_repeated_ngrams(
    words: WordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: where the n-grams that recur in their text start, and how often they do.

    The 64-bit hash of an n-gram rolls on from that of its first n - 1 words, and only where those
    recur. Words are hashed with their text, so nothing recurs between texts or across their ends.
    """
    values = _mix_hash(
        words.owners.astype(np.uint64) << np.uint64(32) | words.codes.astype(np.uint64)
    )
    starts, hashes = np.arange(len(values)), values
    for n in range(2, max(DUPLICATE_NGRAM_SIZES) + 1):
        fitting = np.searchsorted(starts, len(values) - n, "right")
        starts = starts[:fitting]
        hashes = _mix_hash(hashes[:fitting]) + values[starts + n - 1]
        _, kinds, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
        times = sizes[kinds]
        starts = starts[times > 1]
        hashes = hashes[times > 1]
        yield n, starts, times[times > 1]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values + _STEP
    for shift, factor in zip((30, 27), _MIXERS):
        values = (values ^ values >> np.uint64(shift)) * factor
    return values ^ values >> np.uint64(31)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    worded = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(split.flatten())), 0)
    lines, owners = split.flatten().filter(worded), pc.list_parent_indices(
        split
    ).filter(worded)
    owners, chars = owners.to_numpy(), pc.utf8_length(lines).to_numpy()
    again = np.ones(len(lines), bool)
    codes = owners << 32 | pc.dictionary_encode(lines).indices.to_numpy()
    again[np.unique(codes, return_index=True)[1]] = False
    amounts = {
        "n_lines": None,
        "line_chars": chars,
        "n_dup_lines": again,
        "dup_line_chars": chars * again,
    }
    return {
        name: np.bincount(owners, amount, len(texts)).astype(np.int64)
        for name, amount in amounts.items()
    }
