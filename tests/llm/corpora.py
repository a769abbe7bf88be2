"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "the", "ing"],
    "bb": ["sch", "ung", "ü", "ei", "zw", "ach"],
}

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = """
    score lang_pred spans kept_text kept_bytes start end size shard slot count key rank band bucket component kept
    n_tokens n_bytes ids others digest draw queue slice segment data _doc _text_hash _salt _slice""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    Doc(-5, generate_text(1, 80)),
    Doc(0, generate_text(2, 60, "bb"), "bb", "books"),
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\n\x0b\x0c\r"),
    Doc(4, "12 + 34 = 46!"),
    Doc(5, "Lone", None, None),
    Doc(6, "lone "),
    Doc(7, generate_text(1, 80)),
    Doc(8, mutate_text(generate_text(1, 80), 1, 1).upper(), source=None),
    Doc(9, "It's ΟΔΟΣ İ é a b c 😀<|endoftext|>x 漢字 \x00\x1c " + "é" * 90),
    Doc(10, "a" * 700 + " " + "ab" * 300),
    Doc(11, generate_text(3, 40)),
    Doc(11, generate_text(3, 40)),
    Doc(12, generate_text(4, 40)),
    Doc(12, generate_text(5, 40, "bb"), "bb"),
    Doc(None, generate_text(6, 30)),
    Doc(
        50, generate_text(7, 200_000) + " " + generate_text(2, 60, "bb"), source="books"
    ),
    Doc(2**62, generate_text(4, 40) + " " + generate_text(8, 3)),
]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    schema = pa.schema(
        zip(Doc._fields, [pa.int64(), pa.string(), pa.string(), pa.string()])
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    )
    return df.coalesce(2).withColumn("n_chars", length("text").cast("long"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CLASHING_COLUMNS, "a.b"]})
