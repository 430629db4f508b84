"""Builders for small document DataFrames. All texts are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "two words",
    "It's  what   they'll\tsay,\n\n isn't it?  ",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́x",
    "a  b   c　 \u0085 d\x1c \x1c e é è",
    "日本語のテキスト、句読点。 🙂🙂 👩‍👩‍👧",
    "nul\x00byte ﻿ \U0010ffff ࢏1",
    "12 345,678.9 ½ ²",
    "before <|endoftext|> after\n <|endoftext|><|endoftext|>x <|endoftext",
    "!" * 700,
]


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "ka lo mi ren tu sha vel or an is po de",
) -> str:
    """Generate deterministic sentences of synthetic words from `seed`."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 18 + [".", ",", ".\n"]) for word in words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **columns,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from zero unless `ids` is given."""
    data = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(columns.get("lang", [None] * len(texts)), pa.string()),
        "source": pa.array(columns.get("source", [None] * len(texts)), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns, plus `extra_columns`."""
    temp_columns = (
        "_work0",
        "_WORK1",
        "_key_hash",
        "_draw",
        "key",
        "content",
        "count",
        "group",
        "spans",
        "toxic",
        "col",
    )
    return docs.withColumns(
        {name: lit("mine") for name in (*temp_columns, *extra_columns)}
    )


def values_sorted_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect the values of `column`, ordered by `id_column`."""
    return (
        df.select(*{id_column, column}).toArrow().sort_by(id_column)[column].to_pylist()
    )
