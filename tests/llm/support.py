"""Small test corpora and reference implementations of the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a b\x1fc \x00",
    "\U0001f600 é\nÉ",
    "x",
    None,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size row count key group kind weight draw copies threshold epochs target share node shard "
    "slot score leaks secrets rank tile digest component claims n_tokens n_docs system first_turn "
    "a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate deterministic random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential `doc_id` values starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def query_documents(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{source}/documents.parquet'")
        return pa.table(conn.sql(sql))
