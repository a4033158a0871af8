"""Helpers for building small corpora. All words, people, addresses and credentials in these tests are synthetic."""

import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def documents(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, using each text's index as its id."""
    texts = list(texts)
    table = pa.table(
        {
            id_column: pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(3, id_column)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, in ascending ``doc_id`` order."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(values) == 1 else list(zip(*values))


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def run_in_parallel_sessions(
    spark: SparkSession, tasks: Mapping[object, Callable[[SparkSession], object]]
) -> dict[object, Future]:
    """Run tasks concurrently, each in its own Spark session. On tiny tables, query planning dominates their runtime."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(task, spark.newSession()) for name, task in tasks.items()
        }


def conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(build_conversation_table(rows)).repartition(3, "text")


def build_conversation_table(rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Return each conversation's sorted (turn, role, text) tuples, with null turns first and other nulls as ""."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }
