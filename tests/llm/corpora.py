"""Small test corpora and helpers: random text, edge-case rows and sample documents."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir


def words(count: int, seed: int) -> list[str]:
    """Generate random words. Outputs from different seeds have no long passage in common."""
    rng = random.Random(seed)
    alphabet = "abcdefghijklmnopé"
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


# Covers nulls, empty and very long texts, special characters, duplicate rows and a duplicate ID.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "İstanbul K STRAẞE \x00 😀     ▁▁x <|endoftext|> </s> é"),
    (6, prose(80, 6)),
    (6, prose(80, 6)),
    (7, prose(80, 6)),
    (8, prose(70, 8)),
    (8, prose(70, 9)),
    (None, prose(80, 6)),
    (None, None),
    (-(2**63), prose(60, 10)),
    (2**63 - 1, prose(60, 10)),
    (11, prose(60_000, 11)),
    (12, "a" * 200_000),
    (13, "ha " * 40_000),
    (14, "a" * 70 + "7" * 100_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or require quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*column_names, "row", "a.b `c`"))
    )


def load_sample_texts(scale_factor: str = "sf0.001") -> list[tuple[int, str]]:
    table = pq.read_table(
        f"{get_data_dir(scale_factor)}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def run_sql(sql: str, corpus_dir: str) -> list[tuple]:
    """Run a DuckDB query against the `documents` and `pages` tables in `corpus_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        return connection.sql(sql).fetchall()
