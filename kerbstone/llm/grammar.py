"""Re-Pair compression of one shard of token ids, with random access to the result."""

from typing import NamedTuple

import numpy as np

from kerbstone.llm.arrays import lengths_to_offsets, run_boundaries, sort_pairs

# A rule stores two symbols and a length, so it only saves space if used at least four times.
MIN_PAIR_FREQUENCY = 4


class Grammar(NamedTuple):
    """A compressed symbol sequence and the production rules that expand it.

    Symbols below `terminals` are token ids. Symbol `terminals + r` stands for `lefts[r]` followed
    by `rights[r]`, and expands to `expansion_lengths[r]` ids.
    """

    terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    expansion_lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the symbols that overlap it."""
        lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.expansion_lengths]
        )
        offsets = lengths_to_offsets(lengths[self.symbols])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        token_ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            # A nonterminal written here is later overwritten by its leftmost descendant.
            token_ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_idx] - self.terminals
            positions = positions[nonterminal_idx]
            lefts = self.lefts[rules]
            symbols = np.concatenate([lefts, self.rights[rules]])
            positions = np.concatenate([positions, positions + lengths[lefts]])
        return token_ids[start - offsets[first] : stop - offsets[first]]


def re_pair(token_ids: np.ndarray, min_uses: int = MIN_PAIR_FREQUENCY) -> Grammar:
    """Replace frequent adjacent pairs with nonterminals until no pair occurs `min_uses` times.

    Each pass replaces every occurrence that is more frequent than both pairs overlapping it, which
    is the one a greedy most-frequent-first order would choose. An infrequent pair cannot become
    frequent, so later passes only process the symbols of pairs that are still frequent.
    """
    num_terminals = int(token_ids.max(initial=0)) + 1
    symbols = token_ids.astype(np.int32)
    lengths = np.ones(num_terminals, np.int64)
    lefts, rights = [symbols[:0]], [symbols[:0]]
    # The full sequence, with -1 marking merged-away symbols, and each active symbol's index in it.
    sequence = symbols.copy()
    seq_idx = np.arange(len(symbols), dtype=np.int32)
    # Whether the pair starting at each symbol is still a candidate for replacement.
    is_active = np.arange(len(symbols)) < len(symbols) - 1
    while len(positions := np.flatnonzero(is_active)):
        keys = (
            symbols[positions].astype(np.int64) * len(lengths) + symbols[1:][positions]
        )
        keys, positions = sort_pairs(keys, positions)
        offsets = np.flatnonzero(run_boundaries(keys))
        counts = np.diff(offsets)
        frequency = np.zeros(len(symbols), np.int32)
        frequency[positions] = np.repeat(
            (counts * (counts >= min_uses)).astype(np.int32), counts
        )
        is_selected = _select_non_overlapping_pairs(frequency)
        is_active = (frequency > 0) & ~is_selected

        selected = np.flatnonzero(is_selected[positions])
        positions = positions[selected]
        uses = np.diff(np.flatnonzero(run_boundaries(keys[selected])))
        positions = positions[np.repeat(uses >= min_uses, uses)]
        uses = uses[uses >= min_uses]
        first_positions = positions[lengths_to_offsets(uses)[:-1]]
        lefts.append(symbols[first_positions])
        rights.append(symbols[first_positions + 1])
        symbols[positions] = np.repeat(
            np.arange(len(uses), dtype=np.int32) + len(lengths), uses
        )
        lengths = np.concatenate([lengths, lengths[lefts[-1]] + lengths[rights[-1]]])

        positions.sort()
        sequence[seq_idx[positions]], sequence[seq_idx[1:][positions]] = (
            symbols[positions],
            -1,
        )
        is_active[positions] = is_active[1:][positions]
        in_active_pair = is_active | np.roll(is_active, 1)
        in_active_pair[1:][positions] = False
        keep = np.flatnonzero(in_active_pair)
        symbols = symbols.take(keep)
        seq_idx = seq_idx.take(keep)
        is_active = is_active.take(keep)
    rules = np.concatenate(lefts), np.concatenate(rights), lengths[num_terminals:]
    return Grammar(num_terminals, *rules, sequence.compress(sequence >= 0))


def _select_non_overlapping_pairs(frequency: np.ndarray) -> np.ndarray:
    """Return a mask of locally most frequent pairs, taking every other pair in a run of ties."""
    is_selected = frequency > 0
    is_selected[1:] &= frequency[1:] >= frequency[:-1]
    is_selected[:-1] &= frequency[:-1] >= frequency[1:]
    tie_idx = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    is_run_start = run_boundaries(tie_idx - np.arange(len(tie_idx)))[:-1]
    is_selected[tie_idx] = (tie_idx - np.maximum.accumulate(tie_idx * is_run_start)) & 1
    return is_selected
