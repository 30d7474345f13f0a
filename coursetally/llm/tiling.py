"""Greedy string tiling of one token sequence against another.

Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from coursetally.llm.words import coverage_mask, rolling_hashes


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """The tokens of a sequence that are still eligible for tiling, with their original positions."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.places = np.arange(len(tokens))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of `length` originally contiguous tokens."""
        hashes = rolling_hashes(self.tokens, length)
        starts = np.flatnonzero(
            self.places[length - 1 :] - self.places[: len(hashes)] == length - 1
        )
        return starts, hashes[starts]

    def keep(self, mask: np.ndarray) -> None:
        self.tokens, self.places = self.tokens[mask], self.places[mask]


def _find_shared_windows(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each sequence, return the (starts, hashes) of windows whose hash occurs in both."""
    windows = item.windows(length), text.windows(length)
    shared_hashes = np.intersect1d(windows[0][1], windows[1][1])
    masks = [np.isin(hashes, shared_hashes) for _, hashes in windows]
    return [
        (starts[mask], hashes[mask]) for (starts, hashes), mask in zip(windows, masks)
    ]


def _longest_match_length(
    item: _TokenSequence, text: _TokenSequence, low: int, high: int
) -> int:
    while low < high:
        length = (low + high + 1) // 2
        if len(_find_shared_windows(item, text, length)[0][0]):
            low = length
        else:
            high = length - 1
    return low


def _mark_matches(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    """Mark matches of `length` tokens as tiles, left to right, skipping any that overlap an earlier tile."""
    item_windows, text_windows = _find_shared_windows(item, text, length)
    text_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        text_windows[0][::-1].tolist(), text_windows[1][::-1].tolist()
    ):
        text_starts_by_hash[window_hash].append(start)

    tiles = []
    item_unmarked = np.ones(len(item.tokens), bool)
    text_unmarked = np.ones(len(text.tokens), bool)
    for start, window_hash in zip(item_windows[0].tolist(), item_windows[1].tolist()):
        item_span = slice(start, start + length)
        while item_unmarked[start] and text_starts_by_hash[window_hash]:
            text_start = text_starts_by_hash[window_hash].pop()
            text_span = slice(text_start, text_start + length)
            if (
                text_unmarked[text_start]
                and text_unmarked[text_span][-1]
                and (item.tokens[item_span] == text.tokens[text_span]).all()
            ):
                tiles.append(
                    Tile(int(item.places[start]), int(text.places[text_start]), length)
                )
                item_unmarked[item_span] = text_unmarked[text_span] = False
    item.keep(item_unmarked)
    text.keep(text_unmarked)
    return tiles


def greedy_tiles(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens until it is shorter than `min_match`.

    Tiles never overlap in either sequence and may appear in any order in the text. Ties go to the
    leftmost match in the item, then the leftmost in the text.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)
    tiles, max_length = [], len(item_tokens)
    while max_length >= min_match:
        for sequence, (starts, _) in zip(
            (item, text), _find_shared_windows(item, text, min_match)
        ):
            sequence.keep(coverage_mask(starts, min_match, len(sequence.tokens)))
        if not len(item.tokens):
            break
        length = _longest_match_length(
            item, text, min_match, min(max_length, len(item.tokens), len(text.tokens))
        )
        tiles += _mark_matches(item, text, length)
        max_length = length - 1
    return tiles
