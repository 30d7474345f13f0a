"""Vectorized tokenization and 64-bit hashing of words and n-grams for batches of texts."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from coursetally.llm.tasks import flatten_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_WORD_BREAK = re.compile(rb"\s|\Z")
_BYTES_PER_WORD_BATCH = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 32

# The multipliers of the SplitMix64 finalizer, and 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_ROLLING_BASE = 0x9E3779B97F4A7C15


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding words in batches to limit memory use on long texts."""
    start = 0
    while start < len(text):
        end = _WORD_BREAK.search(text, start + _BYTES_PER_WORD_BATCH).start()
        yield text[start:end].split()
        start = end


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every full sliding window of `window_size` values."""
    if len(values) < window_size:
        return values[:0]
    prefix_sums = np.cumulative_sum(
        values * _powers(_ROLLING_BASE, len(values)), include_initial=True
    )
    window_sums = prefix_sums[window_size:] - prefix_sums[:-window_size]
    return _mix64(
        window_sums * _powers(pow(_ROLLING_BASE, -1, 1 << 64), len(window_sums))
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts with batch-wide word indices. Text t spans words `firsts[t]:firsts[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        data, offsets = flatten_bytes(texts)
        is_word_byte = bytes(value not in separators for value in range(256))
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a hash of each word. Different seeds produce independent hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (lengths + (seed << 32)).astype(np.uint64) * _ROLLING_BASE
        pending = np.arange(len(lengths))
        for offset in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = _mix64(hashes[pending] ^ blocks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]], seed
            )
        return hashes

    def places_in_text(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.starts)) - np.repeat(
            self.firsts[:-1], np.diff(self.firsts)
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words that fits within one text."""
        text_ends = np.repeat(self.firsts[1:], np.diff(self.firsts))
        return np.flatnonzero(text_ends - np.arange(len(self.starts)) >= window_size)


def coverage_mask(starts: np.ndarray, window_size: int, mask_size: int) -> np.ndarray:
    """Return a mask of positions covered by any window. `starts` must be distinct and may be negative."""
    deltas = np.zeros(mask_size + 2 * window_size, np.int32)
    deltas[starts + window_size] += 1
    deltas[starts + 2 * window_size] -= 1
    return np.cumsum(deltas)[window_size : mask_size + window_size] > 0
