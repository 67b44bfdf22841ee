"""Locally consistent parsing of a word sequence (Jeż, "Recompression", 2016).

Each pass replaces runs of one symbol, then adjacent left-right pairs, with new symbols. A symbol
is identified by a hash of its contents, and assigned left or right by rehashing it with the step
number. Symbols are therefore consistent across all tasks without a shared dictionary.

Identical passages parse identically except near their boundaries. To bound this effect, each symbol
tracks its *context span* (``reach_first`` to ``reach_last``): the words inspected to form it.
The same symbol is produced wherever those words recur.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from logtally.llm.blocks import find_run_starts

# Batch the windows so that the arrays fit in the CPU cache regardless of text length.
_WINDOW_BATCH_SIZE = 1 << 15
_SERIAL_BITS = 40


@dataclass(frozen=True)
class _Symbols:
    names: np.ndarray
    sizes: np.ndarray
    reach_first: np.ndarray
    reach_last: np.ndarray


def compute_window_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Return the hash of the longest interior symbol in each window of 64-bit word hashes.

    A symbol is interior if its context span lies within the window, so identical windows get the
    same symbol regardless of the surrounding text. Ties go to the most recently created symbol.
    """
    starts = range(0, len(words) - window + 1, _WINDOW_BATCH_SIZE)
    batches = (
        words[start : start + _WINDOW_BATCH_SIZE + window - 1] for start in starts
    )
    return np.concatenate(
        [words[:0], *(_find_longest_symbols(batch, window) for batch in batches)]
    )


def _find_longest_symbols(words: np.ndarray, window: int) -> np.ndarray:
    num_windows = len(words) - window + 1
    parts = [
        (words[:0], *[np.arange(0, dtype=np.int32)] * 3),
        *_generate_symbols(words, window),
    ]
    hashes, sizes, first, last = map(np.concatenate, zip(*parts))
    priorities = sizes.astype(np.int64) << _SERIAL_BITS | np.arange(len(hashes)) + len(
        words
    )
    starts = np.maximum(last - window + 1, 0)
    ends = np.minimum(first, num_windows - 1)
    # Fall back to the window's last word if it has no larger interior symbol, e.g. in a long run.
    best = _apply_range_max(np.arange(window - 1, len(words)), starts, ends, priorities)
    return np.concatenate([words, hashes])[best & (1 << _SERIAL_BITS) - 1]


def _generate_symbols(
    words: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash, size and context span of each step's new symbols whose span fits a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = _Symbols(words, np.ones_like(positions), positions, positions)
    for step in itertools.count():
        symbols, new_idx = (
            _compress_pairs(symbols, step) if step % 2 else _compress_runs(symbols)
        )
        first = symbols.reach_first
        last = symbols.reach_last
        fits_window = (last - first < window) & (first >= 0) & (last < len(words))
        if not fits_window.any():
            return
        new_idx = new_idx[fits_window[new_idx]]
        yield symbols.names[new_idx], symbols.sizes[new_idx], first[new_idx], last[
            new_idx
        ]


def _compress_runs(symbols: _Symbols) -> tuple[_Symbols, np.ndarray]:
    """Collapse each maximal run. Its context span includes both neighbours, which delimit it."""
    starts = find_run_starts(symbols.names)
    stops = np.append(starts[1:], len(symbols.names))
    hashes = symbols.names[starts]
    sizes = symbols.sizes[starts]
    run_lengths = stops - starts
    new_idx = np.flatnonzero(run_lengths > 1)
    hashes[new_idx] = _hash_pair(
        hashes[new_idx], run_lengths[new_idx].astype(np.uint64)
    )
    sizes[new_idx] *= run_lengths[new_idx]
    return (
        _Symbols(hashes, sizes, *_get_context_span(symbols, starts - 1, stops)),
        new_idx,
    )


def _compress_pairs(symbols: _Symbols, step: int) -> tuple[_Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. Left symbols look ahead and right symbols look behind."""
    is_left = _hash_pair(symbols.names, np.uint64(step)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    hashes = symbols.names[starts]
    sizes = symbols.sizes[starts]
    new_idx = np.flatnonzero(is_pair_start[starts])
    right_idx = starts[new_idx] + 1
    hashes[new_idx] = _hash_pair(hashes[new_idx], symbols.names[right_idx])
    sizes[new_idx] += symbols.sizes[right_idx]
    context_ends = starts + is_left[starts]
    return (
        _Symbols(
            hashes, sizes, *_get_context_span(symbols, context_ends - 1, context_ends)
        ),
        new_idx,
    )


def _get_context_span(
    symbols: _Symbols, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined span of symbols ``first`` to ``last``, which may be one out of bounds."""
    before = np.int32(-1)
    after = symbols.reach_last[-1] + 1
    return (
        np.append(symbols.reach_first, before)[first],
        np.append(symbols.reach_last, after)[last],
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def _apply_range_max(
    initial: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Apply ``values`` to ``initial`` as range-max updates over ``starts`` to ``ends``, inclusive.

    Each range is covered by two power-of-two spans, whose maxima are propagated down by halving.
    """
    powers = np.frexp(ends - starts + 1)[1] - 1
    maxima = np.zeros_like(initial)
    for power in range(powers.max(initial=0), -1, -1):
        span = 1 << power
        range_idx = np.flatnonzero(powers == power)
        maxima[span:] = np.maximum(maxima[span:], maxima[:-span])
        np.maximum.at(maxima, starts[range_idx], values[range_idx])
        np.maximum.at(maxima, ends[range_idx] - span + 1, values[range_idx])
    return np.maximum(maxima, initial)
