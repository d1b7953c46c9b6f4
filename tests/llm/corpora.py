"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from apron.llm.definitions import get_sql_definition

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\n\n\n",
    "no\xa0break\u2003em\x1cunit\x85next",
    "😀 émoji\x00nul ÀB İ 中文没有空格。",
    "12345 !!! ###",
    "x" * 30_000,
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    if not rows:
        return spark.range(0).selectExpr("id AS doc_id", "'' AS text")
    ids, texts = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeinorst"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_prose(
    rng: random.Random, n_lines: int = 8, alphabet: str = "aeinorst"
) -> str:
    """Generate random text with one ten-word sentence per line."""
    sentences = (
        " ".join(random_words(rng, 10, alphabet)).capitalize() for _ in range(n_lines)
    )
    return "\n".join(f"{sentence}." for sentence in sentences)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted by the first column of ``df``."""
    sorted_rows = sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))
    selected = [tuple(row[name] for name in columns) for row in sorted_rows]
    return [values[0] for values in selected] if len(columns) == 1 else selected


def connected_component_labels(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def run_reference_sql(query_name: str, source_dir: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB on the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(get_sql_definition(query_name)).to_arrow_table()


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
