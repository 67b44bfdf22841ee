"""Read corpus tables from a data directory and handle null and duplicate IDs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from logtally.operators.joins import join_lookup
from logtally.storage import join

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        join(data_dir, f"{table_name}.parquet")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row that sorts last.

    Rows are compared column by column, with nulls first. Only the keys are shuffled to detect
    duplicates, so a table without any avoids a full shuffle.
    """
    df = df.filter(isnotnull(key))
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_rows = join_lookup(df, duplicate_keys, [key], "left_semi")
    max_rows = duplicate_rows.groupBy(key).agg(F.max(struct(*df.columns)).alias("row"))
    return join_lookup(df, duplicate_keys, [key], "left_anti").union(
        max_rows.select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ID, with null texts replaced by empty strings."""
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return deduplicate_by_id(texts).fillna("", "text")
