"""Static range asymmetric numeral systems (rANS) coding, vectorised across interleaved coders (lanes).

Symbol i belongs to lane i mod lanes. Each lane has a 63-bit state, and all lanes share one stream of 32-bit words.
"""

import zlib
from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = np.uint64(2**31)
_MAX_LANES = 4096
# Each lane's final state costs eight bytes, so amortise it over a few hundred symbols.
_SYMBOLS_PER_LANE = 512


class FrequencyTable:
    """Integer symbol frequencies that sum to a power of two. Symbols with frequency 0 cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts to a power-of-two total, giving every observed symbol a non-zero frequency."""
        total = 2 ** (len(counts).bit_length() + 4)
        is_present = counts > 0
        frequencies = is_present + (
            counts / max(counts.sum(), 1) * (total - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(data, "<u4"))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.to_bytes())

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode `symbols`, returning the final lane states (where decoding starts) and the words in decoding order."""
        num_lanes = min(len(symbols) // _SYMBOLS_PER_LANE + 1, _MAX_LANES)
        states = np.full(num_lanes, _STATE_LOWER_BOUND)
        emitted = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[start : start + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies[lane_symbols]
            if not frequency.all():
                raise ValueError("the frequency table lacks a symbol")
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self._bits))
            emitted.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts[lane_symbols]
        return states, np.concatenate(emitted[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols from the states and words produced by `encode`."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & (2**self._bits - 1)
            symbols[start : start + len(state)] = lane_symbols = self._symbol_at[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self.frequencies[lane_symbols] * (state >> self._bits)
                + slot
                - self._starts[lane_symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the coders did not return to their initial state")
        return symbols
