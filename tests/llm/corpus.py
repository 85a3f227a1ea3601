"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts covering edge cases in word, line and character handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two",
    "\n\nOne\tTWO\n",
    "Ünïcode ÄND ünïcode änd no break\x1c\x85",
    "nul\x00 nul \x00nul \x00",
    "😀 漢字 ́ it's 12,345.6 I'LL <|endoftext|>",
    "x" * 5000,
    "x" * 5001,
    "again " * 3000,
]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 2000
) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**6)}"
    return edited_words


def create_documents_df(spark, texts: Iterable[str | None], num_partitions: int = 3):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id BIGINT, text STRING"
    ).repartition(num_partitions)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def read_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    table = read_table(data_dir, "documents")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_no_python_udfs(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
