"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logtally.llm.inputs import CORPUS_SCHEMAS
from tests.builders import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's two\n\nwords  ",
    "ÉCOLE école İstanbul STRASSE Straße",
    "no break space\x1cseparator\x85next",
    "日本語の文。次の文、そして😀 👩‍🔬",
    "nul\x00byte <|endoftext|> </s> \\ 12345 ١٢٣",
    "x" * 30_000,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "block",
    "count",
    "key",
    "label",
    "score",
    "start",
    "term",
    "words",
    "row",
    "folder",
)


def random_text(rng: random.Random, num_words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def random_words(rng: random.Random, num_words: int = 60) -> list[str]:
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"e{rng.random()}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from IDs and texts, with extra columns to test name collisions."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in pairs
    ]
    return with_colliding_columns(
        make_df(spark, CORPUS_SCHEMAS["documents"], rows).coalesce(num_partitions)
    )


def make_dirty_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build documents that deduplicate to ``texts``, with exact and null-text duplicates and a null ID."""
    duplicates = list(texts.items())[::3]
    null_text_rows = [(doc_id, None) for doc_id, _ in duplicates]
    return make_documents_df(
        spark, [*texts.items(), *duplicates, *null_text_rows, (None, duplicates[-1][1])]
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in COLLIDING_COLUMNS})


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_table_column(data_dir: str, table: str, column: str) -> dict:
    """Read a table column into a dict keyed by ``doc_id``."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    values_by_id = {row.pop("doc_id"): tuple(row.values()) for row in rows}
    assert len(values_by_id) == len(rows)
    return {
        doc_id: values[0] if len(columns) == 1 else values
        for doc_id, values in values_by_id.items()
    }
