"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import re
from collections.abc import Callable

import regex

# Pre-tokenization pattern of the public byte-level vocabularies: contractions; runs of letters,
# digits or other symbols (each with an optional leading space); and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that ``regex`` classifies as letters or digits, but the older Unicode tables in
# ``tiktoken`` do not.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
# A single range check rejects most characters before the individual ranges are tested.
_RECENT_CHAR_PATTERN = re.compile(
    f"[{_RECENT_RANGES[0]}-{_RECENT_RANGES[-1]}](?<=[{_RECENT_RANGES}])"
)
_UNASSIGNED = "\uffff"


def make_pre_tokenizer(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a function that splits text into the same ``pattern`` matches as ``tiktoken``.

    Token ids must be identical in training and serving, so recently added Unicode letters and
    digits are treated as unassigned here too.
    """
    compiled = regex.compile(pattern)

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or not _RECENT_CHAR_PATTERN.search(text):
            return compiled.findall(text)
        matches = compiled.finditer(_RECENT_CHAR_PATTERN.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    return pre_tokenize
