"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from logtally.functions.columns import evaluate_once
from logtally.llm.inputs import get_document_texts
from logtally.llm.postings import PositionalIndex, tokenize_words
from logtally.operators.joins import join_lookup
from logtally.workspace import intermediate_tables, materialized


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Compute each document's n-gram overlap with the ``text`` of the benchmark items.

    Each item is matched by all its n-grams of ``ngram_size`` words, or in full if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching n-gram), the sorted
    ``item_ids`` of the matched items, and ``contaminated``: whether there are matches and they
    cover at least ``min_percent`` percent of the words.

    Null and empty texts have no words, and long texts are never truncated. Documents with a null
    ID are dropped, and duplicate IDs keep the text that sorts last. Items that share an ID are all
    matched under that ID; an item with a null ID counts toward ``n_hit`` but is not listed. Other
    columns are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    with intermediate_tables(docs.sparkSession) as store:
        ngrams = _extract_benchmark_ngrams(benchmark, ngram_size)
        phrases = ngrams.select("words").distinct()
        phrases = store(phrases.withColumn("phrase_id", monotonically_increasing_id()))
        terms = phrases.select(explode("words").alias("term"))
        index = PositionalIndex.build(get_document_texts(docs), terms, store)
        matches = index.search(phrases, store=store)

        matched_positions = sequence("start", col("start") + col("length") - 1)
        hit_counts = (
            matches.select("doc_id", explode(matched_positions).alias("position"))
            .groupBy("doc_id")
            .agg(count_distinct("position").alias("n_hit"))
        )
        phrase_items = join_lookup(ngrams, phrases, ["words"]).select(
            "phrase_id", "item_id"
        )
        matched_items = (
            join_lookup(
                matches.select("doc_id", "phrase_id").distinct(),
                phrase_items,
                ["phrase_id"],
                "inner",
            )
            .groupBy("doc_id")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        n_words = col("n_words")
        n_hit = coalesce("n_hit", lit(0))
        overlap = (
            index.lengths()
            .join(hit_counts, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
        )
        return materialized(
            overlap.select(
                "doc_id",
                n_words,
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias(
                    "contaminated"
                ),
            )
        )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        "item_id", evaluate_once(tokenize_words("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return items.filter(size("words") > 0).select(
        "item_id", explode(ngrams).alias("words")
    )
