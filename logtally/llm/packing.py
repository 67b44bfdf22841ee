"""Compressed binary encodings for long integer and word lists, a quarter of the size of arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

# This byte never occurs in valid UTF-8.
_WORD_TERMINATOR = b"\xff"


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes by significance to improve compression."""
    width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    byte_planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes())


def unpack_numbers(blob: bytes) -> np.ndarray:
    width = blob[0]
    byte_planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
        width, -1
    )
    return byte_planes.T.ravel().view(f"<u{width}").astype(np.int64)


def pack_words(word_lists: Iterable[Iterable[bytes]]) -> list[bytes]:
    """Compress each word list into one blob. Overhead is low, even for single-word lists."""
    return compress_all(_WORD_TERMINATOR.join([*words, b""]) for words in word_lists)


def unpack_words(blobs: Iterable[bytes]) -> Iterator[list[bytes]]:
    return (payload.split(_WORD_TERMINATOR)[:-1] for payload in decompress_all(blobs))


def compress_all(payloads: Iterable[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor().compress, payloads))


def decompress_all(blobs: Iterable[bytes]) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, blobs)
