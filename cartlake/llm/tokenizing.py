"""Encode texts as token ids, with a cache so that each distinct word is tokenized only once per worker."""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartlake.llm.arrays import to_binary_array, concat_lists, raw_bytes

CACHE_BYTES = 2**24

# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: $TOKENIZER_DIR). Executors do not need access to the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(ABC):
    """Base class for tokenizers over Arrow arrays. All token ids are less than `vocabulary_size`.

    With `by_word`, texts are split into chunks at word endings, and the chunks and their token ids are cached up to
    `CACHE_BYTES`. The output is identical as long as the tokenizer never merges a word with the whitespace, comma
    or period that follows it, and has no special handling for the start of a text.
    """

    def __init__(self, vocabulary_size: int, by_word: bool):
        self.vocabulary_size = vocabulary_size
        self.by_word = by_word
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def tokenize(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, bypassing the cache."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if not self.by_word:
            return self.tokenize(texts.to_pylist())
        chunks, offsets = _split_after_words(texts)
        encoded_chunks = chunks.dictionary_encode()
        return concat_lists(
            self._remembered(encoded_chunks.dictionary).take(encoded_chunks.indices),
            offsets,
        )

    def _remembered(self, chunks: pa.BinaryArray) -> pa.ListArray:
        while self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        new_ids = self.tokenize(
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_indices)


def _split_after_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts losslessly at word endings. Return the chunks and each text's offset into them."""
    data, offsets = raw_bytes(texts)
    delimiter_positions = 2 + np.flatnonzero(
        np.logical_or.reduce([data[2:] == byte for byte in b" \n,."])
    )
    previous_byte = data[delimiter_positions - 1]
    high_byte = data[delimiter_positions - 2].astype(np.int32) << 8
    follows_word = (previous_byte > 0x20) & ~np.isin(
        high_byte | previous_byte, _WIDE_SPACE_ENDINGS
    )
    follows_letter = (previous_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_positions] = np.where(
        data[delimiter_positions] <= 0x20, follows_word, follows_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class JsonTokenizer(TextEncoder):
    """Encoder backed by a Hugging Face `tokenizers` JSON file. Does not add special tokens."""

    def __init__(self, path: str | Path, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        super().__init__(
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1, by_word
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def tokenize(self, texts: list[str]) -> pa.ListArray:
        # Encoding objects are large, so keep only a few thousand in memory at a time.
        batches = (texts[start : start + 4096] for start in range(0, len(texts), 4096))
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded_batches for encoding in batch],
            pa.list_(pa.int32()),
        )
