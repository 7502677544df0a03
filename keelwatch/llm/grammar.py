"""Re-Pair grammar compression (Larsson and Moffat 1999) of one shard of token IDs.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols until no frequent pair remains. Each pass
replaces many pairs in a few vectorized operations. When two pairs overlap, the more frequent one takes priority.
"""

from typing import NamedTuple

import numpy as np

from keelwatch.llm.texts import concatenated_ranges

# A rule is stored as two symbols and a length, so it only saves space if used at least four times.
MIN_USES = 4

_TOMBSTONE = -1


class Grammar(NamedTuple):
    """A Re-Pair grammar in which symbols below ``n_terminals`` are token IDs.

    Symbol ``n_terminals + r`` expands to ``left[r]`` followed by ``right[r]``, for a total of ``lengths[r]`` token IDs.
    ``sequence`` is the shard's compressed symbol sequence.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Compress non-negative IDs until no pair in the sequence has ``min_uses`` non-overlapping occurrences."""
    if min_uses < 2:
        raise ValueError("A rule must be used at least twice")
    n_terminals = int(np.max(ids, initial=-1)) + 1
    sequence = _LinkedSequence(ids)
    lengths = np.ones(n_terminals, np.int32)
    left_chunks = [lengths[:0]]
    right_chunks = [lengths[:0]]
    while True:
        positions, counts = sequence.frequent_pairs(len(lengths), min_uses)
        if not len(positions):
            return Grammar(
                n_terminals,
                *map(np.concatenate, (left_chunks, right_chunks)),
                lengths[n_terminals:],
                sequence.remainder()
            )
        selected_positions, use_counts = sequence.winners(positions, counts, min_uses)
        left, right = sequence.pairs_at(selected_positions[np.cumsum(use_counts) - 1])
        sequence.replace(
            selected_positions,
            np.repeat(
                np.arange(len(use_counts), dtype=np.int32) + len(lengths), use_counts
            ),
        )
        left_chunks.append(left)
        right_chunks.append(right)
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decompress the IDs in ``[start, stop)``, using the stored lengths to skip rules outside that range."""
    lengths = np.concatenate([np.ones(grammar.n_terminals, np.int64), grammar.lengths])
    offsets = np.r_[0, np.cumsum(lengths[grammar.sequence])]
    start = max(start, 0)
    stop = offsets[-1] if stop is None else min(stop, offsets[-1])
    ids = np.empty(max(stop - start, 0), np.uint32)
    is_partial = len(ids) < offsets[-1]
    symbols = grammar.sequence
    positions = offsets[:-1] - start
    while len(symbols) and len(ids):
        if is_partial:
            overlaps_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            symbols = symbols[overlaps_range]
            positions = positions[overlaps_range]
        # Nonterminals are written too; each is later overwritten by the first in-range ID of its expansion.
        ids[np.maximum(positions, 0) if is_partial else positions] = symbols
        nonterminal_indices = np.flatnonzero(symbols >= grammar.n_terminals)
        rules = symbols[nonterminal_indices] - grammar.n_terminals
        positions = positions[nonterminal_indices]
        left = grammar.left[rules]
        symbols = np.concatenate([left, grammar.right[rules]])
        positions = np.concatenate([positions, positions + lengths[left]])
    return ids


def pack(values: np.ndarray) -> bytes:
    """Bit-pack non-negative integers using the bit width of the largest value.

    The header holds the count (four bytes, little-endian) and the bit width (one byte). It is followed by one byte
    plane per full byte of that width, least significant first, and then one bitmap per remaining bit.
    """
    bit_width = int(values.max(initial=0)).bit_length()
    aligned_bits = bit_width - bit_width % 8
    planes = [(values >> bit).astype(np.uint8) for bit in range(0, aligned_bits, 8)]
    planes += [
        np.packbits((values >> bit).astype(np.uint8) & 1)
        for bit in range(aligned_bits, bit_width)
    ]
    return b"".join(
        [
            len(values).to_bytes(4, "little"),
            bytes([bit_width]),
            *(plane.tobytes() for plane in planes),
        ]
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode integers that were bit-packed by :func:`pack`."""
    count = int.from_bytes(packed[:4], "little")
    bit_width = packed[4]
    payload = np.frombuffer(packed, np.uint8)[5:]
    values = np.zeros(count, np.int64)
    aligned_bits = bit_width - bit_width % 8
    for bit in [*range(0, aligned_bits, 8), *range(aligned_bits, bit_width)]:
        plane, payload = np.split(
            payload, [count if bit < aligned_bits else (count + 7) // 8]
        )
        values |= (
            plane if bit < aligned_bits else np.unpackbits(plane, count=count)
        ).astype(np.int64) << bit
    return values


class _LinkedSequence:
    """A doubly linked list of symbols, so the cost of a pass scales with the number of candidate pairs.

    An infrequent pair never becomes frequent, so only pairs that were frequent or contain a new symbol are candidates
    for recounting (``_is_open``). The extra last slot of each array is a sentinel for both ends of the list.
    """

    def __init__(self, ids: np.ndarray):
        self._end = len(ids)
        self._symbols = np.append(np.asarray(ids, np.int32), np.int32(_TOMBSTONE))
        self._following = np.arange(1, self._end + 2, dtype=np.int32)
        self._preceding = np.arange(-1, self._end, dtype=np.int32)
        self._is_open = self._following < self._end
        self._ranks = np.zeros(self._end + 1, np.int32)

    def remainder(self) -> np.ndarray:
        return self._symbols[np.flatnonzero(self._symbols != _TOMBSTONE)]

    def pairs_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._symbols[positions], self._symbols.take(self._following[positions])

    def frequent_pairs(
        self, n_symbols: int, min_uses: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of frequent pairs, grouped by pair, and their counts. Prune the other candidates."""
        positions = np.flatnonzero(self._is_open)
        self._is_open.fill(False)
        left, right = self.pairs_at(positions)
        keys = np.multiply(left, n_symbols, dtype=np.int64)
        keys += right
        # In a run of identical symbols only every second pair can be replaced, so give the others unique keys.
        repeat_indices = np.flatnonzero(left == right)
        overlap_indices = repeat_indices[self._is_odd_in_run(positions[repeat_indices])]
        keys[overlap_indices] = ~overlap_indices

        keys, positions = _sort_by_key(keys, positions, n_symbols**2, self._end)
        lookahead = min_uses - 1
        # Flag each index where at least ``min_uses`` equal keys start, so each frequent pair yields one run of flags.
        run_bounds = np.flatnonzero(
            np.diff(keys[lookahead:] == keys[:-lookahead], prepend=False, append=False)
        )
        counts = run_bounds[1::2] - run_bounds[::2] + lookahead
        positions = positions[concatenated_ranges(run_bounds[::2], counts)]
        self._is_open[positions] = True
        return positions, counts

    def winners(
        self, positions: np.ndarray, counts: np.ndarray, min_uses: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a pair outranks both neighbours, and the number of such positions per pair.

        Pairs with fewer than ``min_uses`` such positions are excluded.
        """
        # Break ties pseudorandomly; in ascending order, a repeated passage would shrink by only one pair per pass.
        tiebreaker = np.random.default_rng(0).permutation(len(counts))
        pair_ranks = np.empty(len(counts), np.int32)
        pair_ranks[np.argsort(counts * len(counts) + tiebreaker)] = np.arange(
            1, len(counts) + 1
        )
        self._ranks[positions] = ranks = np.repeat(pair_ranks, counts)
        is_local_max = (ranks > self._ranks.take(self._preceding[positions])) & (
            ranks > self._ranks.take(self._following[positions])
        )
        self._ranks.fill(0)
        use_counts = np.add.reduceat(
            is_local_max, np.cumsum(counts) - counts, dtype=np.int32
        )
        meets_min_uses = use_counts >= min_uses
        return (
            positions[np.flatnonzero(is_local_max & np.repeat(meets_min_uses, counts))],
            use_counts[meets_min_uses],
        )

    def replace(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        """Replace the pairs starting at ``positions`` with ``symbols`` and mark both adjacent pairs as candidates."""
        self._symbols[positions] = symbols
        positions = np.sort(positions.astype(np.int32)).astype(np.intp)
        removed_positions = self._following[positions].astype(np.intp)
        self._following[positions] = next_positions = self._following[
            removed_positions
        ].astype(np.intp)
        self._preceding[next_positions] = positions
        self._symbols[removed_positions], self._is_open[removed_positions] = (
            _TOMBSTONE,
            False,
        )
        self._is_open[self._preceding[positions]] = True
        self._is_open[[self._preceding[self._end], self._end]] = False

    def _is_odd_in_run(self, positions: np.ndarray) -> np.ndarray:
        """Flag every second pair in each run of identical symbols, since it overlaps the previous pair.

        ``positions`` must be ascending. All of them remain candidates.
        """
        self._is_open[positions] = True
        index = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(self._preceding[positions] == np.roll(positions, 1), 0, index)
        )
        return (index - run_starts) % 2 == 1


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, n_keys: int, n_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. If a key and position fit in one int64, sorting them packed is several times faster."""
    position_bits = n_positions.bit_length()
    if n_keys << position_bits >= 2**63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    np.bitwise_and(keys, (1 << position_bits) - 1, out=positions)
    keys >>= position_bits
    return keys, positions
