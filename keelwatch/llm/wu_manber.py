"""Wu-Manber (1994) multi-pattern search over sequences of integer symbols.

A pattern-length window slides over the text. The shift table, indexed by a hash of the window's last block of symbols,
gives the distance the window can advance without missing a match. When the shift is zero, the candidates are the bucket
of patterns whose last block has that hash. Candidates whose prefix hash also matches are verified symbol by symbol.
"""

from typing import NamedTuple

import numpy as np

from keelwatch.llm.texts import concatenated_ranges

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)
# The text is split into lanes of this many symbols. All lanes advance their windows in one vectorized NumPy step.
_LANE_SIZE = 256


class PatternTables(NamedTuple):
    """Lookup tables for patterns of equal ``length``, each identified by its start offset in ``source``."""

    source: np.ndarray
    length: int
    block: int
    shifts: np.ndarray
    # One key per distinct pattern, sorted ascending: last-block hash in the high bits, prefix hash in the low bits.
    keys: np.ndarray
    # starts[copies[p]:copies[p + 1]] holds all source offsets of pattern p.
    starts: np.ndarray
    copies: np.ndarray


def build_tables(source: np.ndarray, starts: np.ndarray, length: int) -> PatternTables:
    """Build lookup tables for the patterns ``source[start:start + length]``. ``starts`` must not be empty."""
    block_size = min(3, (length + 1) // 2)
    table_size = 1 << max(
        12, int(8 * min(len(source), len(starts) * length)).bit_length()
    )
    shifts = np.full(table_size, min(length - block_size + 1, 255), np.uint8)
    # Later blocks give smaller shifts, so the last value written to a slot is its minimum.
    for offset in range(length - block_size + 1):
        shifts[_hash(source, starts + offset, block_size) % table_size] = min(
            length - block_size - offset, 255
        )

    keys = _bucket_keys(source, starts, length, block_size)
    order = np.argsort(keys, kind="stable")
    keys, starts = keys[order], starts[order]
    first_indices = np.flatnonzero(
        np.r_[True, ~_windows_equal(source, starts[1:], source, starts[:-1], length)]
    )
    return PatternTables(
        source,
        length,
        block_size,
        shifts,
        keys[first_indices],
        starts,
        np.r_[first_indices, len(starts)],
    )


def search(tables: PatternTables, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and pattern ids of all matches in ``text``, including overlapping matches."""
    candidates = _find_zero_shift_windows(tables, text)
    keys = _bucket_keys(text, candidates, tables.length, tables.block)
    bucket_starts = np.searchsorted(tables.keys, keys, "left")
    bucket_sizes = np.searchsorted(tables.keys, keys, "right") - bucket_starts
    positions = np.repeat(candidates, bucket_sizes)
    pattern_ids = concatenated_ranges(bucket_starts, bucket_sizes)
    is_match = _windows_equal(
        text,
        positions,
        tables.source,
        tables.starts[tables.copies[pattern_ids]],
        tables.length,
    )
    return positions[is_match], pattern_ids[is_match]


def get_pattern_offsets(tables: PatternTables, pattern_ids: np.ndarray) -> np.ndarray:
    """Return all source offsets of the given patterns."""
    pattern_ids = np.unique(pattern_ids)
    first_indices = tables.copies[pattern_ids]
    return tables.starts[
        concatenated_ranges(
            first_indices, tables.copies[pattern_ids + 1] - first_indices
        )
    ]


def _find_zero_shift_windows(tables: PatternTables, text: np.ndarray) -> np.ndarray:
    n_windows = len(text) - tables.length + 1
    positions = np.arange(0, n_windows, _LANE_SIZE)
    lane_ends = np.minimum(positions + _LANE_SIZE, n_windows)
    candidates = [positions[:0]]
    while len(positions):
        shift = tables.shifts[
            _hash(text, positions + tables.length - tables.block, tables.block)
            % len(tables.shifts)
        ]
        candidates.append(positions[shift == 0])
        positions = positions + np.maximum(shift, 1)
        in_bounds = positions < lane_ends
        positions = positions[in_bounds]
        lane_ends = lane_ends[in_bounds]
    return np.sort(np.concatenate(candidates))


def _hash(symbols: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(count):
        hashes = (hashes + symbols[starts + offset].astype(np.uint64)) * _MULTIPLIER
    return hashes >> _HALF_BITS


def _bucket_keys(
    symbols: np.ndarray, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    return _hash(
        symbols, starts + length - block_size, block_size
    ) << _HALF_BITS | _hash(symbols, starts, length - block_size)


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        is_equal &= left[left_starts + offset] == right[right_starts + offset]
    return is_equal
