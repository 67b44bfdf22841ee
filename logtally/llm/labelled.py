"""Label validation, sampling and holdout splitting for classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, xxhash64

from logtally.llm.inputs import deduplicate_by_id


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, a fixed third of IDs reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def sample_by_doc_id(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Take a uniform, deterministic sample by ``doc_id``. Each task emits at most ``max_rows`` rows."""
    return df.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_rows)


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents with a label of 0 or 1 in ``label_col``.

    Any other value is treated as missing. Conflicting labels resolve to 1.
    """
    parsed_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    )
    valid_labels = deduplicate_by_id(parsed_labels.filter(col("label").isin(0, 1)))
    return valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
