"""Exact token counts. Ids never leave the tokenizer, and nothing is shuffled."""

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Tokenizers are broadcast. The largest public files have half this size.
MAX_FILE_BYTES = 64 << 20

# Places at which a tokenizer may start afresh. Most do so after any word; those that put a blank
# in front of every text do so after a single blank between two words.
_SPLIT_PATTERNS = (
    re.compile(r"(?<=[^\W_])(?=[ \n]|[,.、。，][^\W_])"),
    re.compile(r"(?<=[^\W_]) (?=[^\W_])"),
)
_PROBE_TEXT = (
    "One of the words,two.  It's 12 345\n\nin a café, 日本語。次の文、そして end \n x"
)

AnyTokenizer = Tokenizer | SentencePieceProcessor


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    batch_bytes: int = 1 << 16,
    piece_chars: int = 4096,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without added special tokens.

    The file is for ``tokenizers`` (.json) or ``sentencepiece`` (.model), and need exist only on
    the submitting machine. A tokenizer holds about a hundred bytes for each byte that it reads.
    Texts are therefore cut at the first safe boundary after every ``piece_chars`` characters, and
    the pieces are encoded in batches of ``batch_bytes``. Neither number changes a count: a
    stretch without a safe boundary stays whole.

    Null counts as the empty text, and bytes that are not UTF-8 as U+FFFD. Every row gives one row,
    even if its id is null or repeated. Other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    cut = _find_safe_split_pattern(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = (
            (row, piece)
            for row, text in enumerate(texts)
            for piece in _pieces(text.as_py(), cut, piece_chars)
        )
        counts = np.zeros(len(texts), np.int64)
        for rows, batch in _batch_by_size(pieces, batch_bytes):
            np.add.at(
                counts, rows, [len(tokens) for tokens in _encode(shared.value, batch)]
            )
        return pa.array(counts)

    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        "doc_id",
        octet_length(text).cast("bigint").alias("n_bytes"),
        token_count(make_valid_utf8(text)).alias("n_tokens"),
    )


def load_tokenizer(path: str | Path) -> AnyTokenizer:
    """The tokenizer of a file, without any truncation or padding that the file asks for."""
    path = Path(path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model file")
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path))
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: AnyTokenizer, texts: list[str]) -> list:
    if isinstance(tokenizer, Tokenizer):
        return tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return tokenizer.encode(texts, num_threads=1)


def _find_safe_split_pattern(tokenizer: AnyTokenizer) -> re.Pattern | None:
    """The first kind of cut that leaves the tokenizer's ids for a varied text as they are."""

    def ids(texts: Iterable[str]) -> list[int]:
        encoded = _encode(tokenizer, list(texts))
        return [token for tokens in encoded for token in getattr(tokens, "ids", tokens)]

    return next(
        (
            cut
            for cut in _SPLIT_PATTERNS
            if ids(_pieces(_PROBE_TEXT, cut, 1)) == ids([_PROBE_TEXT])
        ),
        None,
    )


def _pieces(text: str, cut: re.Pattern | None, piece_chars: int) -> Iterator[str]:
    start = 0
    while cut and (boundary := cut.search(text, start + piece_chars)):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]


def _batch_by_size(
    pieces: Iterable[tuple[int, str]], batch_bytes: int
) -> Iterator[tuple[list[int], list[str]]]:
    rows, batch, size = [], [], 0
    for row, piece in pieces:
        rows.append(row)
        batch.append(piece)
        size += len(piece.encode())
        if size >= batch_bytes:
            yield rows, batch
            rows, batch, size = [], [], 0
    if batch:
        yield rows, batch
