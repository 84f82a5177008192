"""A byte-level BPE vocabulary, applied to whole batches of texts inside a task."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from samefolk.llm.batches import to_binary_array, to_byte_buffer, to_list_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Words whose normalisation and splitting is plain: one blank, letters, then punctuation.
_PLAIN_WORD = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωά-ώЁА-яё]{0,32}[!-&(-/:-@\[-`{-~]{0,8}$"
_PROBE_TEXT = "It's  2 Éclairs,\nplease... |\n\n(İ)  ΟΔΟΣ  x \t"

# Byte-level BPE writes these bytes as themselves, and the others as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + place): byte for place, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The last byte but one of every white space character beyond ASCII, in UTF-8.
_UNICODE_WHITESPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)

WordEncoder = Callable[[pa.Array], pa.LargeListArray]


def get_tokenizer_path(name: str, folder: str = "") -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """The content of a ``tokenizers`` file, after a check that it can be applied word by word."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition).verify()
    return definition


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into words with their leading white space; also gives each text's first word.

    No token crosses such a cut, so a text's ids are those of its words in a row.
    """
    data, offsets = to_byte_buffer(texts)
    blank = (data == 0x20) | (data - 0x09 < 5)
    cuts = 2 + np.flatnonzero(blank[2:] & (data[1:-1] > 0x20))
    starts = np.zeros(len(data) + 1, bool)
    starts[cuts[~np.isin(data[cuts - 2], _UNICODE_WHITESPACE_BYTES)]] = True
    starts[offsets] = True
    edges = np.flatnonzero(starts)
    return to_binary_array(data, edges).view(pa.large_string()), np.searchsorted(
        edges, offsets
    )


def encode_texts(texts: pa.Array, encode_words: WordEncoder) -> pa.Array:
    """Each text's ids as little-endian 32-bit integers, encoding each distinct word once."""
    words, firsts = split_words(texts)
    coded = pc.dictionary_encode(words)
    per_word = encode_words(coded.dictionary).take(coded.indices)
    edges = per_word.offsets.to_numpy()[firsts] * TOKEN_ID_DTYPE.itemsize
    return to_binary_array(per_word.values.to_numpy().astype(TOKEN_ID_DTYPE), edges)


def merge_by_mask(chosen: np.ndarray, some: pa.Array, others: pa.Array) -> pa.Array:
    """The rows of ``some`` at the chosen places and those of ``others`` in between."""
    source = np.where(chosen, np.cumsum(chosen), len(some) + np.cumsum(~chosen)) - 1
    return pa.concat_arrays([some, others]).take(source)


class Vocabulary:
    """The tokens and merges of a ``tokenizers`` definition."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(definition)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or model["dropout"] or model.get("ignore_merges"):
            raise ValueError("the tokenizer must be a plain BPE model")
        if (
            decoder not in (None, "ByteLevel")
            or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        ):
            raise ValueError("the tokenizer must work on bytes")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._decodes_bytes = decoder is not None
        self._added = "|".join(
            re.escape(token["content"]) for token in spec["added_tokens"]
        )
        upper, lower, spaced = self._by_library(["A", "a", " a"]).to_pylist()
        self._folds_case = upper == lower
        self._keeps_blanks = spaced != lower

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        letters = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner = np.array([ids[letter] for letter in letters], np.int32)
        self._final = np.array([ids[letter + suffix] for letter in letters], np.int32)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in merges])
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)
        names = {number: token for token, number in self._tokenizer.get_vocab().items()}
        self._tokens = pa.array(
            [self._spelling(names.get(number, "")) for number in range(max(names) + 1)],
            pa.large_binary(),
        )

    def verify(self) -> None:
        """Refuse a definition whose normaliser or splitter does not treat words separately."""
        ids = np.frombuffer(
            encode_texts(pa.array([_PROBE_TEXT]), self.encode_words)[0].as_py(),
            TOKEN_ID_DTYPE,
        )
        if [ids.tolist()] != self._by_library([_PROBE_TEXT]).to_pylist():
            raise ValueError("the tokenizer cannot be applied word by word")

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """The ids of each word: plain words are merged all at once, the rest one by one."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        if self._added:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self._added))
        rest = self._by_library(words.filter(pc.invert(plain)).to_pylist())
        chosen = plain.to_numpy(zero_copy_only=False)
        return merge_by_mask(chosen, self._encode_plain(words.filter(plain)), rest)

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each row of packed ids, special tokens included, unknown ids left out."""
        data, offsets = to_byte_buffer(packed)
        ids = data.view(TOKEN_ID_DTYPE)
        edges = offsets // TOKEN_ID_DTYPE.itemsize
        unknown = np.flatnonzero(ids >= len(self._tokens))
        tokens = self._tokens.take(np.delete(ids, unknown))
        rows = pa.LargeListArray.from_arrays(
            edges - np.searchsorted(unknown, edges), tokens
        )
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(rows, separator)
        if self._decodes_bytes:
            return pa.array(
                [row.decode(errors="replace") for row in joined.to_pylist()]
            )
        return joined.view(pa.large_string())

    def _spelling(self, token: str) -> bytes:
        if self._decodes_bytes and all(letter in _CHAR_TO_BYTE for letter in token):
            return bytes(_CHAR_TO_BYTE[letter] for letter in token)
        return token.encode()

    def _by_library(self, words: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.int32())
        )

    def _encode_plain(self, words: pa.Array) -> pa.LargeListArray:
        words = pc.utf8_lower(words) if self._folds_case else words
        data, offsets = to_byte_buffer(
            words if self._keeps_blanks else pc.ascii_ltrim_whitespace(words)
        )
        letter = (data > 0x7F) | ((data | 0x20) - ord("a") < 26)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = (data[:-1] == 0x0A) | (
            (letter[1:] != letter[:-1]) & (data[:-1] != 0x20)
        )
        starts[offsets] = True
        edges = np.flatnonzero(starts)
        pieces = self._merge(
            np.where(starts[1:], self._final[data], self._inner[data]), edges
        )
        word_edges = pieces.offsets.to_numpy()[np.searchsorted(edges, offsets)]
        return pa.LargeListArray.from_arrays(word_edges, pieces.values)

    def _merge(self, symbols: np.ndarray, edges: np.ndarray) -> pa.LargeListArray:
        """Apply the merges to many short pieces, the lowest rank first and the leftmost of equals.

        Pieces of equal width form a matrix. One merge in each row narrows it by a column, after
        which the pieces of that width join it. A row leaves when none of its pairs merges.
        """
        widths = np.diff(edges)
        widest = int(widths.max(initial=0))
        result = np.full(len(symbols), -1, np.int32)
        lengths = np.zeros_like(widths)
        pieces = np.empty(0, np.int64)
        grid = np.empty((0, widest), np.int32)
        ranks = self._ranks(grid[:, :-1], grid[:, 1:])
        for width in range(widest, 0, -1):
            joining = np.flatnonzero(widths == width)
            columns = np.arange(width)
            fresh = symbols[edges[joining, None] + columns]
            pieces = np.concatenate([pieces, joining])
            grid = np.concatenate([grid, fresh])
            ranks = np.concatenate([ranks, self._ranks(fresh[:, :-1], fresh[:, 1:])])
            done = ranks.min(axis=1, initial=len(self._merged)) == len(self._merged)
            result[edges[pieces[done], None] + columns], lengths[pieces[done]] = (
                grid[done],
                width,
            )
            if width > 1:
                pieces, (grid, ranks) = pieces[~done], self._narrowed(
                    grid[~done], ranks[~done]
                )
        return to_list_array(result[result >= 0], lengths)

    def _narrowed(
        self, grid: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (count, pairs), best = ranks.shape, ranks.argmin(axis=1)
        rows = np.arange(count)
        others = np.arange(pairs + 1) != best[:, None]
        grid = grid[others].reshape(count, pairs)
        grid[rows, best] = self._merged[ranks[rows, best]]
        ranks = ranks[others[:, :-1]].reshape(count, pairs - 1)
        for column in (best - 1, best):
            inside = (column >= 0) & (column < pairs - 1)
            row, column = rows[inside], column[inside]
            ranks[row, column] = self._ranks(grid[row, column], grid[row, column + 1])
        return grid, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; a pair without one wraps to the largest number."""
        found = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return found.astype(np.uint32).reshape(left.shape)
