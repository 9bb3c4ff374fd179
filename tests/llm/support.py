"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

thorough_settings = settings(
    max_examples=400,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)

# Texts that tend to break offsets, splitting or encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!! ???",
    "a",
    "  two  spaces \n\n and\ttabs\r\n ",
    "İstanbul ǅ ẞ straße e\u0301\u0301 \u0301x",
    "no\u00a0break \u00a0 \u2003 em\u3000wide \u0085",
    "日本語のテキスト、😀👍🏽 and emoji",
    "it's <|endoftext|> they'll \x00 \x1c nul",
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).coalesce(2)


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_sentences(rng: random.Random, n_words: int) -> str:
    """Generate random sentences totalling `n_words` words."""
    sentences = (
        generate_words(rng, min(9, n_words - offset)) for offset in range(0, n_words, 9)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the `key` column, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
