"""Positional inverted index with phrase and proximity search. No Python runs on executors.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    translate,
    when,
)

from logtally.functions.columns import sum_or_zero
from logtally.operators.joins import broadcast_if_small, join_lookup
from logtally.workspace import Store, intermediate_tables, materialized

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Sentinel indexed after each document's last word, so its position equals the document length.
_END, _END_ID = "", -1
_BROADCAST_BYTES, _BYTES_PER_TERM = 32 << 20, 48


def tokenize_words(text: Column | str) -> Column:
    """Split text into normalized index terms. Null text yields an empty array."""
    return _split_on_spaces(_normalize_text(text))


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index backed by two materialized tables.

    ``postings`` has ``term_id``, ``doc_id`` and a zero-based ``position``. It is stored in document
    order, so a frequent term's posting list stays distributed across all tasks.
    ``lexicon`` has each indexed ``term`` with its ``term_id`` and ``frequency``.
    """

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        terms: DataFrame | None = None,
        store: Store = materialized,
    ) -> "PositionalIndex":
        """Build an index from ``doc_id`` and ``text``. The input must have one row per id.

        If the phrases are known in advance, pass their words in the ``term`` column of ``terms``.
        Only those words are then indexed, and no other word will match.
        """
        tokens = texts.select(
            "doc_id",
            posexplode(array_append(tokenize_words("text"), _END)).alias(
                "position", "term"
            ),
        )
        sentinel = texts.sparkSession.range(1).select(lit(_END))
        vocabulary = (
            (tokens if terms is None else terms)
            .select("term")
            .union(sentinel)
            .distinct()
        )
        term_id = when(col("term") == _END, _END_ID).otherwise(
            monotonically_increasing_id()
        )
        vocabulary = store(vocabulary.withColumn("term_id", term_id))
        postings = store(
            tokens.join(_broadcast_vocabulary_if_small(vocabulary), "term").drop("term")
        )
        frequencies = postings.groupBy("term_id").agg(count("*").alias("frequency"))
        return cls(postings, store(vocabulary.join(frequencies, "term_id")))

    def lengths(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``n_words``, including unindexed words."""
        sentinels = self.postings.filter(col("term_id") == _END_ID)
        return sentinels.select(
            "doc_id", col("position").cast("bigint").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, store: Store = materialized
    ) -> DataFrame:
        """Find all occurrences of ``phrases``, given as a numeric ``phrase_id`` and ``words``.

        A phrase matches at ``start`` if its first word is at that position and each later word is
        within ``slop`` of its expected position. Returns ``phrase_id``, ``doc_id``, ``start``,
        the phrase ``length`` and ``distance``, the maximum displacement of any word (0 for an
        exact match). Empty phrases never match.

        Candidate starts come from the posting list of the phrase's rarest term, shifted by that
        term's offset. Intersecting with the second rarest list prunes most candidates, and
        frequent terms are probed only in the remaining documents.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        with intermediate_tables(phrases.sparkSession) as temp_store:
            term_offsets = temp_store(self._places(phrases, slop))
            rarest = term_offsets.filter(col("rarity") == 1)
            candidates = self.postings.join(
                broadcast_if_small(rarest), "term_id"
            ).select(
                "phrase_id", "doc_id", (col("position") - col("place")).alias("start")
            )
            second_rarest = term_offsets.filter(
                col("rarity") == least("length", lit(2))
            )
            partial_matches = _intersect_postings(
                candidates, second_rarest, self.postings
            )
            candidates = temp_store(
                partial_matches.select("phrase_id", "doc_id", "start").distinct()
            )

            candidate_docs = broadcast_if_small(candidates.select("doc_id").distinct())
            candidate_postings = join_lookup(
                self.postings, candidate_docs, ["doc_id"], "left_semi"
            )
            match_keys = "phrase_id", "doc_id", "start", "length"
            return store(
                _intersect_postings(candidates, term_offsets, candidate_postings)
                .groupBy(*match_keys, "offset")
                .agg(F.min(F.abs(col("place") - col("offset"))).alias("distance"))
                .groupBy(*match_keys)
                .agg(F.max("distance").alias("distance"), count("*").alias("found"))
                .filter(col("found") == col("length"))
                .drop("found")
            )

    def _places(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return each term's allowed positions (``place``) relative to the start of its phrase."""
        terms = phrases.select(
            "phrase_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy("frequency", "offset")
        offset = col("offset")
        term_slop = when(offset > 0, slop).otherwise(0)
        return (
            join_lookup(terms, self.lexicon.filter(col("term") != _END), ["term"])
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn(
                "place", explode(sequence(offset - term_slop, offset + term_slop))
            )
            .drop("term", "frequency")
        )


def _intersect_postings(
    candidates: DataFrame, term_offsets: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the offsets from each candidate start where the document has the expected term."""
    term_offsets = broadcast_if_small(term_offsets)
    probes = candidates.join(term_offsets, "phrase_id")
    probes = probes.withColumn("position", col("start") + col("place"))
    term_postings = postings.join(term_offsets, "term_id", "left_semi")
    return probes.join(term_postings, ["doc_id", "position", "term_id"], "left_semi")


def _broadcast_vocabulary_if_small(vocabulary: DataFrame) -> DataFrame:
    [size_bytes] = vocabulary.agg(
        sum_or_zero(octet_length("term") + _BYTES_PER_TERM)
    ).first()
    return broadcast(vocabulary) if size_bytes <= _BROADCAST_BYTES else vocabulary


def _split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens. A one-character delimiter avoids the regex engine."""
    return array_remove(split(coalesce(text, lit("")), " "), "")


def _normalize_text(text: Column | str) -> Column:
    """Lowercase A-Z and replace each separator with a space in a single pass."""
    spaces = " " * len(_SEPARATORS)
    return translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
