"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral terms for demographic groups. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("mexican", "chinese", "indian", "american", "nigerian", "russian", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_SENTENCE_END = re.compile(r"[.!?\n]")

TermGroups = Sequence[Sequence[str]]


class IdentityTermSwapper:
    """Replace lowercase identity terms with the other terms in their group."""

    def __init__(self, groups: TermGroups):
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, self._others))})\b")

    def counterfactuals(self, text: str) -> Iterator[tuple[str, list[str]]]:
        """Yield each lowercased sentence and its variants, once per distinct identity term in it."""
        for sentence in _SENTENCE_END.split(text.lower()):
            for term in self._others.keys() & self._mention.findall(sentence):
                fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield sentence, [
                    replacement.join(fragments) for replacement in self._others[term]
                ]
