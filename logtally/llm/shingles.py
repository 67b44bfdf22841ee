"""64-bit hashing of words and word shingles. Words are split on ASCII whitespace."""

import numpy as np
from xxhash import xxh3_64_intdigest

from logtally.llm.blocks import find_run_starts

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def compute_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of the text after ASCII lowercasing.

    Text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    word_hashes = hash_words(text.lower())
    shingle_size = min(shingle_size, len(word_hashes))
    shingle_count = len(word_hashes) - shingle_size + 1
    shingles = word_hashes[:shingle_count].copy()
    for offset in range(1, shingle_size):
        shingles *= _ODD_MULTIPLIER
        shingles += word_hashes[offset : offset + shingle_count]
    shingles.sort()
    return shingles[find_run_starts(shingles)]
