"""Recompression (Jeż, 2015): locally consistent parsing that maps equal passages to equal symbols at any position.

Each round replaces every run of a repeated symbol with a new symbol, then does the same for every pair of a
"left" and a "right" symbol. A symbol's ID (``name``) is the hash of its children, and one bit of the ID marks it
as left or right. IDs are therefore consistent across tasks without a shared dictionary.

Near the boundaries of a passage, the parse depends on the surrounding text. Each symbol therefore records its
*context*, the span of words that determined it. Every occurrence of that span produces the same symbol.
"""

from typing import NamedTuple

import numpy as np

from voxtally.llm.words import combine_hashes, run_starts

_INDEX_BITS = 32


class Symbols(NamedTuple):
    """One level of the parse. ``witness`` is a hash of the symbol and its context, the words in ``[low, high)``."""

    name: np.ndarray
    witness: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(
        self, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> "Symbols":
        """Build the next level, where each symbol is determined by this level's symbols ``first`` through ``last``."""
        in_bounds = slice(
            np.searchsorted(first, 0), np.searchsorted(last, len(self.name))
        )
        symbol_ids = symbol_ids[in_bounds]
        first = first[in_bounds]
        last = last[in_bounds]
        return Symbols(
            symbol_ids,
            combine_hashes(symbol_ids, self.witness[first], self.witness[last]),
            self.low[first],
            self.high[last],
        )


def compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol. Its context includes both neighbours, which prove it is maximal."""
    bounds = np.append(np.flatnonzero(run_starts(symbols.name)), len(symbols.name))
    symbol_ids = combine_hashes(
        symbols.name[bounds[:-1]], np.diff(bounds).astype(np.uint64)
    )
    return symbols.merged(symbol_ids, bounds[:-1] - 1, bounds[1:])


def compress_pairs(symbols: Symbols) -> Symbols:
    """Merge adjacent left-right pairs. An unpaired symbol's context includes the neighbour it could not pair with."""
    is_left = symbols.name >= 2**63
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    first = np.flatnonzero(~is_pair_end[:-1])
    symbol_ids = combine_hashes(
        symbols.name[first], symbols.name[first + is_pair_end[first + 1]]
    )
    last = first + is_left[first]
    return symbols.merged(symbol_ids, last - 1, last)


def build_parse_levels(word_hashes: np.ndarray, rounds: int) -> list[Symbols]:
    """Build the parse levels bottom-up, starting from the word hashes."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    levels = [Symbols(word_hashes, word_hashes, positions, positions + 1)]
    for _ in range(rounds):
        levels.append(compress_runs(levels[-1]))
        levels.append(compress_pairs(levels[-1]))
    return levels


def find_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, rounds: int
) -> np.ndarray:
    """Return each window's anchor: the ``witness`` hash of a highest-level symbol whose context fits in the window.

    The anchor depends only on the words in the window, so identical windows have identical anchors. Ties go to
    the smallest ``witness`` hash, so adjacent windows usually share an anchor.
    """
    anchors = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for level in reversed(build_parse_levels(word_hashes, rounds)):
        pending_starts = starts[pending].astype(np.int32)
        first = np.searchsorted(level.low, pending_starts)
        end = np.searchsorted(level.high, pending_starts + width, "right")
        found = first < end
        first, last = first[found], end[found] - 1
        sort_keys = level.witness >> _INDEX_BITS << _INDEX_BITS | np.arange(
            len(level.name), dtype=np.uint64
        )
        min_keys = sort_keys[first]
        for offset in range(1, (last - first).max(initial=0) + 1):
            np.minimum(
                min_keys, sort_keys[np.minimum(first + offset, last)], out=min_keys
            )
        anchors[pending[found]] = level.witness[min_keys.astype(np.uint32)]
        pending = pending[~found]
    return anchors
