"""Small corpora for testing the corpus operators. All texts here are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import create_local_dataframe
from loadwright.sources.dataset import table_path

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row count key content block group size shard slot score secrets overlap weight dropped "
    "kept keep_id component_id trains length ids offset sequence_id rank hash _salt _block a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Build null, blank, near-duplicate and very long texts, extreme ids and duplicate rows/ids."""
    long_text = generate_text(1, 60_000)
    texts = [
        *(None, "", " \t\n\v\f\r", "\u00a0", "\x00", "\x01 \x01"),
        *(
            "One two",
            "one  TWO\n",
            "Onetwo",
            "École",
            "école",
            "e\u0301cole",
            "😀 " * 40,
        ),
        *(
            long_text,
            f"{long_text} end",
            "x" * 70_000,
            "x" * 70_000 + "y",
            "<|endoftext|> a",
        ),
    ]
    duplicates = [(9100, generate_text(2, 30))] * 2 + [
        (9101, "a b"),
        (9101, None),
        (9101, "z"),
    ]
    extreme_id_rows = [
        (-(2**63), generate_text(3, 40)),
        (2**63 - 1, generate_text(3, 40)),
        (None, generate_text(2, 30)),
    ]
    return [*enumerate(texts, 9000), *duplicates, *extreme_id_rows]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a repartitioned `(doc_id, text)` DataFrame with extra, conflicting column names."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.select(
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def index_documents_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map ids to texts in id order, handling nulls the way the cross-document operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def read_stored_rows(
    folder: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(table_path(folder, table), columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def fetch_sql_rows(folder: str, sql: str, **tables: object) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "conversations"):
        connection.read_parquet(table_path(folder, name)).create_view(name)
    for name, table in tables.items():
        connection.register(name, table)
    return sorted(connection.sql(sql).fetchall())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))
