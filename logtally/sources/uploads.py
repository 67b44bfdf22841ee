"""Upload times of the hourly log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_first_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return ``first_uploaded_at`` for each ``file_name``. Re-uploads add no new data."""
    return uploads_df.groupBy("file_name").agg(
        F.min("uploaded_at").alias("first_uploaded_at")
    )
