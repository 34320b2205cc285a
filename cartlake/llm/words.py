"""Word tokenization, shingling and multiset helpers that operate on batches of texts."""

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    concat_lists,
    list_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each non-null text into words on ASCII whitespace, without normalizing them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    if is_nonempty.all():
        return tokens
    return to_list_array(
        tokens.flatten().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[list_offsets(tokens)],
    )


def extract_normalized_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase runs of letters, marks and digits. Each distinct word is normalized once."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    replacements = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    tokens = split_words(pc.replace_with_mask(lowercased, has_non_alnum, replacements))
    return concat_lists(tokens.take(encoded.indices), list_offsets(words))


def hash_words(words: pa.ListArray) -> np.ndarray:
    """Return a flat array with the 64-bit hash of every word in every list."""
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]


def hash_shingles(
    words: pa.ListArray, shingle_size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every `shingle_size` consecutive words, in order, and the per-text offsets.

    A text with fewer words produces no shingles. With `keep_short`, it instead produces one shingle containing all
    its words, provided it has any.
    """
    lengths = np.diff(list_offsets(words))
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_words(words)
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(lengths - shingle_size + 1, (lengths > 0) & keep_short)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def to_multisets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts, and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def multisets_to_sets(
    elements: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the output of `to_multisets` to sets, returning their elements and offsets.

    Duplicates are made distinct by adding their occurrence index, which preserves intersection sizes.
    """
    return (
        np.repeat(elements, counts) + concat_ranges(0, counts).view(np.uint64),
        lengths_to_offsets(counts)[offsets],
    )


def min_matching_hashes(
    num_hashes: int, match_prob: float, max_false_negative_rate: float
) -> int:
    """Return the highest match-count threshold that is missed with probability at most `max_false_negative_rate`.

    Assumes each of the `num_hashes` hashes matches independently with probability `match_prob`.
    """
    pmf = (
        math.comb(num_hashes, count)
        * match_prob**count
        * (1 - match_prob) ** (num_hashes - count)
        for count in range(num_hashes)
    )
    return sum(
        cumulative_prob <= max_false_negative_rate
        for cumulative_prob in accumulate(pmf)
    )
