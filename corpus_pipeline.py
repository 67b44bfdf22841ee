"""Pipeline that turns raw documents into a cleaned, tokenized training corpus.

Each stage takes the session, the previous stage's output, and the data directory.
Cheap filters run first so that the more expensive stages process less text.

Every stage drops rows with a null ID and deduplicates by ID, keeping the maximum row. Columns
outside the documents table schema are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from logtally.llm import bpe
from logtally.llm.decontamination import compute_benchmark_overlap
from logtally.llm.digests import with_token_digests
from logtally.llm.inputs import (
    deduplicate_by_id,
    read_corpus_table,
    resolve_tokenizer_path,
)
from logtally.llm.near_duplicates import JaccardJoin
from logtally.llm.quality import score_quality
from logtally.llm.queries import ENCODING_VOCABULARY
from logtally.llm.repeats import remove_duplicate_passages
from logtally.operators.joins import broadcast_if_small
from logtally.workspace import intermediate_tables, materialized

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    scores = score_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, scores.filter(~col("keep")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    clusters = JaccardJoin().classes(docs)
    return _exclude_documents(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents that lose all words.

    ``n_chars`` is recomputed for modified documents. Others, including null and empty ones, are
    unchanged.
    """
    docs = _deduplicate_documents(docs)
    modified = materialized(
        remove_duplicate_passages(docs).filter(col("n_removed") > 0)
    )
    non_empty = modified.filter(col("n_removed") < col("n_words")).select(
        "doc_id", "text"
    )
    trimmed = non_empty.join(docs.drop("text"), "doc_id").withColumn(
        "n_chars", length("text")
    )
    return _exclude_documents(docs, modified).unionByName(trimmed)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    overlap = compute_benchmark_overlap(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, overlap.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``token_ids``, with digests of the IDs and of the decoded text.

    Null text produces no tokens.
    """
    ranks = bpe.read_ranks(resolve_tokenizer_path(ENCODING_VOCABULARY))
    return with_token_digests(bpe.encode(docs, ranks), ranks)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with intermediate_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialized(last_stage(spark, docs, sf_dir))


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return _deduplicate_documents(docs).join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "anti"
    )
