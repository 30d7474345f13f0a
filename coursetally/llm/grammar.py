"""Re-Pair grammar compression for the token ids of one shard.

See Larsson and Moffat, "Off-line dictionary-based compression" (2000). All non-overlapping frequent
pairs are replaced in one pass, so a shard needs tens of passes rather than thousands.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from coursetally.llm.tasks import lengths_to_offsets
from coursetally.llm.tokens import TOKEN_DTYPE

# A pair and its position are packed into one 64-bit sort key.
_SYMBOL_BITS, _POSITION_BITS = 21, 21
MAX_SHARD_TOKENS = 1 << 20

# A rule is stored as three integers, so it only saves space when used at least four times.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A token sequence encoded as `symbols` and the rules that expand them.

    Terminal symbol s represents the token `alphabet[s]`. Nonterminal symbol `len(alphabet) + r`
    expands to the two symbols `rules[r]`, and ultimately to `expansion_lengths[r]` tokens.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    symbols: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.expansion_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.symbols])

    @cached_property
    def _sides(self) -> np.ndarray:
        return np.ascontiguousarray(self.rules.T, np.int64)

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the tokens in `[start, end)`, expanding only the symbols that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = self._lengths
        offsets = self._offsets
        lefts, rights = self._sides
        end = offsets[-1] if end is None else min(end, offsets[-1])
        is_partial = start > 0 or end < offsets[-1]

        tokens = np.empty(max(end - start, 0), TOKEN_DTYPE)
        symbol_range = slice(
            np.searchsorted(offsets[1:], start, "right"),
            np.searchsorted(offsets[:-1], end),
        )
        symbols = self.symbols[symbol_range].astype(np.int64)
        positions = offsets[symbol_range] - start
        while len(symbols):
            if is_partial:
                in_range = (positions < len(tokens)) & (
                    positions + lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_terminal = symbols < n_terminals
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            tokens[positions[terminals]] = self.alphabet[symbols[terminals]]
            rule_ids = symbols[nonterminals] - n_terminals
            positions = positions[nonterminals]
            left_symbols = lefts[rule_ids]
            symbols = np.concatenate([left_symbols, rights[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left_symbols]])
        return tokens


def _dictionary_encode(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each input token's index into them."""
    if tokens.max(initial=0) > 4 * len(tokens):
        return np.unique(tokens, return_inverse=True)
    is_present = np.bincount(tokens) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[tokens]


def _frequent(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and counts of pairs that meet `MIN_PAIR_FREQUENCY`. `keys` must be sorted."""
    pairs = keys >> _POSITION_BITS
    span = MIN_PAIR_FREQUENCY - 1
    edges = np.flatnonzero(
        np.diff(pairs[span:] == pairs[:-span], prepend=False, append=False)
    )
    starts = edges[::2]
    counts = edges[1::2] - edges[::2] + span
    offsets = lengths_to_offsets(counts)
    return (
        keys.take(np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])),
        counts,
    )


def _non_overlapping_pair_mask(places: np.ndarray) -> np.ndarray:
    """Return a mask selecting every other pair in each run of one symbol, starting with the first."""
    indices = np.arange(len(places))
    continues_run = np.diff(places, prepend=-2) == 1
    return (
        indices - np.maximum.accumulate(np.where(continues_run, 0, indices))
    ) % 2 == 0


def _pair_keys(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return sorted, bit-packed (left, right, position) keys for the pairs starting at `positions`."""
    keys = symbols.take(positions).astype(np.int64)
    keys <<= _SYMBOL_BITS
    keys |= symbols[1:].take(positions)
    keys <<= _POSITION_BITS
    keys |= positions
    keys.sort()
    return keys


def compress(tokens: np.ndarray) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until none meets `MIN_PAIR_FREQUENCY`.

    When two pairs overlap, the more frequent one is replaced. An infrequent pair cannot become
    frequent, even if its symbols are merged into others, so its position is dropped as a candidate.
    A symbol with no candidate pair on either side is excluded from later passes.
    """
    if len(tokens) > MAX_SHARD_TOKENS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_TOKENS} tokens.")
    alphabet, symbols = _dictionary_encode(tokens)
    size = len(symbols)
    symbol_mask = (1 << _SYMBOL_BITS) - 1
    position_mask = (1 << _POSITION_BITS) - 1
    lengths = np.ones(len(alphabet), np.int64)
    rules = [np.empty((0, 2), np.int64)]
    # `output` holds each symbol at the offset of its first token, and -1 elsewhere. For the active
    # `symbols`, `token_offsets` holds those offsets and `is_candidate` flags the pair starting at each.
    output = symbols.astype(np.int32)
    symbols = symbols.astype(np.int32)
    token_offsets = np.arange(size, dtype=np.int32)
    is_candidate = token_offsets < size - 1

    while True:
        run_positions = np.flatnonzero(
            (symbols[:-1] == symbols[1:]) & is_candidate[:-1]
        )
        overlapping = run_positions[~_non_overlapping_pair_mask(run_positions)]
        is_candidate[overlapping] = False
        keys, counts = _frequent(_pair_keys(symbols, np.flatnonzero(is_candidate)))
        if not len(counts):
            final_symbols = output.compress(output >= 0)
            return Grammar(
                alphabet, np.concatenate(rules), lengths[len(alphabet) :], final_symbols
            )

        ranks = np.empty(len(counts), np.int32)
        ranks[np.argsort(counts, kind="stable")] = np.arange(1, len(counts) + 1)
        positions = keys & position_mask
        padded = np.zeros(len(symbols) + 2, np.int32)
        priorities = padded[1:-1]
        priorities[positions] = np.repeat(ranks, counts)
        is_local_max = priorities > np.maximum(padded[:-2], padded[2:])
        is_candidate = priorities > 0
        is_candidate[overlapping] = True

        keys, counts = _frequent(keys.compress(is_local_max.take(positions)))
        pairs = keys[lengths_to_offsets(counts)[:-1]] >> _POSITION_BITS
        positions = keys & position_mask
        lefts = pairs >> _SYMBOL_BITS
        rights = pairs & symbol_mask
        rules.append(np.column_stack([lefts, rights]))
        new_symbols = np.repeat(
            np.arange(len(lengths), len(lengths) + len(counts), dtype=np.int32), counts
        )
        lengths = np.append(lengths, lengths[lefts] + lengths[rights])
        symbols[positions] = output[token_offsets.take(positions)] = new_symbols
        output[token_offsets[1:].take(positions)] = -1

        is_candidate[positions] = is_candidate[1:].take(positions)
        is_active = is_candidate.copy()
        is_active[1:] |= is_candidate[:-1]
        is_active[1:][positions] = False
        active = np.flatnonzero(is_active)
        symbols = symbols.take(active)
        token_offsets = token_offsets.take(active)
        is_candidate = is_candidate.take(active)
