"""A word-to-token-ids lexicon, stored in flat arrays as a minimal acyclic finite-state transducer.

Ids are emitted on the earliest arc shared by all words with those ids. The remaining paths are then
often identical, so words share suffixes as well as prefixes (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2000).
"""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from samefolk.llm.batches import to_byte_buffer, to_list_array, lengths_to_offsets

# Word terminator. This byte never occurs in valid UTF-8.
END_OF_WORD = 0xFF

_INT_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile distinct words and their token ids into a serialized transducer."""
    states: dict[tuple, int] = {}

    def intern_state(arcs: tuple) -> int:
        return states.setdefault(arcs, len(states))

    @cache
    def build_suffix_state(suffix: bytes) -> int:
        return intern_state(
            ((suffix[0], (), build_suffix_state(suffix[1:])),) if suffix else ()
        )

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            branch_words = list(group)
            if len(branch_words) == 1:
                common_ids = branch_words[0][1]
                target = build_suffix_state(branch_words[0][0][depth + 1 :])
            else:
                common_ids = commonprefix([ids for _, ids in branch_words])
                target = build_state(branch_words, depth + 1, len(common_ids))
            arcs.append((label, common_ids[num_emitted:], target))
        return intern_state(tuple(arcs))

    root = build_state(
        sorted(
            (word.encode() + bytes([END_OF_WORD]), tuple(ids)) for word, ids in entries
        ),
        0,
        0,
    )
    keys = [
        state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [output for arcs in states for _, output, _ in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    return np.fromiter(
        chain([root, len(keys)], keys, targets, offsets, *outputs), _INT_DTYPE
    ).tobytes()


class Transducer:
    """A compiled lexicon, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, _INT_DTYPE, mode="r"))
        self._root, self.arcs = buffer[:2].tolist()
        section_ends = np.cumsum([self.arcs, self.arcs, self.arcs + 1])
        self._keys, self._targets, self._edges, ids = np.split(buffer[2:], section_ends)
        self._outputs = pa.ListArray.from_arrays(self._edges, ids)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.LargeListArray]:
        """Return a mask of the words found and their token ids, using one vectorized traversal."""
        data, offsets = to_byte_buffer(words)
        labels = np.insert(data, offsets[1:], END_OF_WORD)
        active_words = np.arange(len(words))
        cursors = offsets[:-1] + active_words
        states = np.full(len(words), self._root, _INT_DTYPE)
        found = np.zeros(len(words), bool)
        emissions = [np.empty((2, 0), np.int64)]
        while active_words.size and self.arcs:
            lookup_keys = states << 8 | labels[cursors]
            arcs = np.searchsorted(self._keys, lookup_keys).clip(max=self.arcs - 1)
            is_active = self._keys[arcs] == lookup_keys
            has_output = is_active & (self._edges[arcs + 1] > self._edges[arcs])
            emissions.append(np.stack([active_words[has_output], arcs[has_output]]))
            is_word_end = lookup_keys & 0xFF == END_OF_WORD
            found[active_words[is_active & is_word_end]] = True
            is_active &= ~is_word_end
            active_words = active_words[is_active]
            cursors = cursors[is_active] + 1
            states = self._targets[arcs[is_active]]
        all_emissions = np.hstack(emissions)
        word_indices, arcs = all_emissions[:, found[all_emissions[0]]]
        lengths = np.bincount(
            word_indices, self._edges[arcs + 1] - self._edges[arcs], len(words)
        )
        ids = self._outputs.take(
            arcs[np.argsort(word_indices, kind="stable")]
        ).flatten()
        return found, to_list_array(ids, lengths[found])
