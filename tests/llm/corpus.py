"""Synthetic test documents and simple reference helpers for text processing."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

Doc = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Internal and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "original",
        "key",
        "size",
        "bucket",
        "host",
        "member",
        "group",
        "version",
        "findings",
        "position",
    ),
    *(
        "n_words",
        "kept",
        "start",
        "shard",
        "ids",
        "count",
        "text_key",
        "n_removed",
        "license_ids",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c\n",
    "one",
    "One two THREE\u0085four É é ß 😀 \x00 end",
    "a\r\nb\r\n\r\na\r\n",
    "x" * 20_000,
    "tie tie tie tie tie tie tie tie tie tie tie tie",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def is_similar(a: frozenset, b: frozenset, threshold_percent: int = 80) -> bool:
    return bool(a and b) and 100 * len(a & b) >= threshold_percent * len(a | b)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(300)}"
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None], seed: int | None = None) -> list[Doc]:
    texts = list(texts)
    if seed is not None:
        random.Random(seed).shuffle(texts)
    return [(7 * index - 20, text) for index, text in enumerate(texts)]


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    df = create_df(spark, "doc_id bigint, text string", docs)
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_documents(data_dir: Path) -> list[Doc]:
    table = pq.read_table(data_dir / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
