"""Word-level suffix automaton for computing matching statistics against a set of passages."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import lookup_sorted, list_offsets
from cartlake.llm.words import split_words


class SuffixAutomaton:
    """Accepts exactly the word sequences in one or more passages and tracks the lowest document id containing each.

    It has at most two states and three transitions per word, stored in flat arrays that are cheap to broadcast.
    """

    def __init__(self, passages: pa.Array, doc_ids: np.ndarray):
        doc_order = np.argsort(doc_ids)
        words = split_words(passages.take(doc_order))
        encoded_words = words.flatten().dictionary_encode()
        offsets = list_offsets(words)
        self._vocabulary = encoded_words.dictionary
        separator = len(self._vocabulary)
        self._unknown = len(self._vocabulary) + 1
        symbols = np.insert(encoded_words.indices.to_numpy(), offsets[1:], separator)

        edges, links, lengths, first_ends = _build_states(symbols.tolist())
        self._links = np.maximum(np.array(links, np.int32), 0)
        self._lengths = np.array(lengths, np.int32)
        self._first_doc = np.repeat(doc_ids[doc_order], np.diff(offsets) + 1)[
            first_ends
        ]
        source_states = np.repeat(
            np.arange(len(edges)), np.fromiter(map(len, edges), np.int64)
        )
        keys = self._key(
            source_states, np.fromiter(chain.from_iterable(edges), np.int64)
        )
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        self._targets = np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32
        )[key_order]

    def matching_statistics(
        self, words: pa.ListArray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word, against passages with a lower document id.

        The traversal is vectorized across all texts. Each step either consumes a word or follows a suffix link, so
        a text takes at most two steps per word.
        """
        symbols = (
            pc.index_in(words.flatten(), value_set=self._vocabulary)
            .fill_null(self._unknown)
            .to_numpy()
        )
        offsets = list_offsets(words)
        match_lengths = np.zeros(len(symbols), np.int64)
        position, end, doc_id = offsets[:-1], offsets[1:], doc_ids
        state = length = np.zeros(len(position), np.int64)
        while (is_active := position < end).any():
            position, end, doc_id, state, length = (
                column[is_active] for column in (position, end, doc_id, state, length)
            )
            edge, has_edge = lookup_sorted(
                self._keys, self._key(state, symbols[position])
            )
            extends_match = has_edge & (self._first_doc[self._targets[edge]] < doc_id)
            consumes_word = extends_match | (state == 0)
            state = np.where(extends_match, self._targets[edge], self._links[state])
            match_lengths[position] = length = np.where(
                extends_match, length + 1, self._lengths[state]
            )
            position = position + consumes_word
        return match_lengths

    def _key(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * (self._unknown + 1) + symbols


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build the automaton with the online construction algorithm.

    Returns each state's transitions, suffix link, longest string length and first end position.
    """
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[target])
        links[target] = links[last] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
    return edges, links, lengths, first_ends
