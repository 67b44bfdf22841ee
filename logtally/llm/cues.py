"""Text features for the toxicity classifier: subword pieces and their frequency level ("emphasis").

Subword pieces generalize from known insults to their inflections and compounds. Emphasis
distinguishes repeated abuse from a single use of an ambiguous word.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

_NOT_WORD = re.compile(r"[^\w ]+")
_INNER_CHARS = 5
_STEM_CHARS = 8
_MAX_WORD_CHARS = 40
# For each threshold N, a repeated piece gains an emphasis level if it occurs at least once per N characters.
_DENSITY_THRESHOLDS = (3000, 1000)


class Cue(NamedTuple):
    """A binary feature that is set when a text contains ``piece`` with at least this ``emphasis``.

    A piece is a lowercase word, word prefix or character 5-gram; spaces mark word boundaries.
    Emphasis is 0 for any occurrence, 1 for a repeat, and 2 and 3 for increasingly dense repeats.
    """

    piece: str
    emphasis: int = 0


class CueMatcher:
    """Match a list of cues against a text in a single pass, using Aho-Corasick."""

    def __init__(self, cues: Sequence[Cue]):
        self._variants: dict[str, list[tuple[int, int]]] = {}
        self._pieces = ahocorasick.Automaton()
        for cue_index, (piece, emphasis) in enumerate(cues):
            self._variants.setdefault(piece, []).append((emphasis, cue_index))
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()

    def find(self, text: str) -> set[int]:
        """Return the indices of the cues present in ``text``."""
        if not self._variants:
            return set()
        counts = Counter(piece for _, piece in self._pieces.iter(_normalize_text(text)))
        min_counts = _get_emphasis_thresholds(len(text))
        return {
            cue_index
            for piece, count in counts.items()
            for emphasis, cue_index in self._variants[piece]
            if count >= min_counts[emphasis]
        }


def count_cues(texts: Iterable[str]) -> pa.Table:
    """Return each observed ``piece`` and ``emphasis``, with its document frequency in ``texts``."""
    get_pieces = cache(_pieces)
    doc_freqs = [Counter() for _ in range(len(_DENSITY_THRESHOLDS) + 2)]
    for text in texts:
        counts = Counter(
            chain.from_iterable(map(get_pieces, _normalize_text(text).split()))
        )
        pieces = list(counts)
        for doc_freq, min_count in zip(doc_freqs, _get_emphasis_thresholds(len(text))):
            pieces = (
                [piece for piece in pieces if counts[piece] >= min_count]
                if min_count > 1
                else pieces
            )
            doc_freq.update(pieces)
    return pa.table(
        {
            "piece": pa.array(chain(*doc_freqs), pa.string()),
            "emphasis": np.repeat(np.arange(len(doc_freqs)), list(map(len, doc_freqs))),
            "texts": np.fromiter(chain(*map(Counter.values, doc_freqs)), np.int64),
        }
    )


def _normalize_text(text: str) -> str:
    return f" {_NOT_WORD.sub(' ', text.lower())} "


def _pieces(word: str) -> list[str]:
    word = f" {word} "
    spans = {
        (start, start + _INNER_CHARS) for start in range(len(word) - _INNER_CHARS + 1)
    }
    spans.update(
        (0, stop) for stop in range(_INNER_CHARS, min(_STEM_CHARS, len(word)) + 1)
    )
    if len(word) <= _MAX_WORD_CHARS:
        spans.add((0, len(word)))
    return [word[start:stop] for start, stop in spans]


def _get_emphasis_thresholds(text_length: int) -> list[float]:
    """Return the minimum number of occurrences required for each emphasis level."""
    return [1, 2, *(max(2, text_length / density) for density in _DENSITY_THRESHOLDS)]
