"""Small tables built by the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ko", "ri", "mu", "ten", "sal", "vor", "pi", "lun", "de"]


def documents(spark: SparkSession, texts: dict | list, source: str | None = "web") -> DataFrame:
    """A documents table from {doc_id: text} or a list of (doc_id, text)."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, "en", source, None if t is None else len(t)) for k, t in rows], DOCUMENT)


def prose(n_words: int, seed: int) -> str:
    """Invented words; different seeds share words but hardly any passage."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words))


def by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """The rows as {key: dict of the other columns}; fails when a key repeats."""
    rows = [r.asDict(recursive=True) for r in df.collect()]
    found = {r.pop(key): r for r in rows}
    assert len(found) == len(rows)
    return found
