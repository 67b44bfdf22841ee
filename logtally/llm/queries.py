"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, sha2, size, sort_array, trim

from logtally.llm import bpe
from logtally.llm.decontamination import compute_benchmark_overlap
from logtally.llm.digests import sha256_concat, with_token_digests
from logtally.llm.inputs import read_corpus_table, resolve_tokenizer_path
from logtally.llm.labelled import is_held_out
from logtally.llm.near_duplicates import JaccardJoin
from logtally.llm.quality import score_quality
from logtally.llm.repeats import remove_duplicate_passages
from logtally.llm.token_counts import count_tokens
from logtally.llm.toxicity import train_toxicity_model
from logtally.llm.vector_search import quantize, search_top_k

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512
TOXIC_SCORE = 0.7
QUERY_SPACING = 50


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlap = compute_benchmark_overlap(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha256_concat(sorted_item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = train_toxicity_model(docs, labels).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= TOXIC_SCORE).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every fiftieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return search_top_k(vectors.filter(col("vec_id") % QUERY_SPACING == 0), vectors)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(ENCODING_VOCABULARY))
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), ranks)
    return with_token_digests(encoded, ranks).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(docs, labels).withColumn("held_out", is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates from each document, and hash the remaining text."""
    deduplicated = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    # Most separators are single spaces, which the pattern skips as they need no replacement.
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))
