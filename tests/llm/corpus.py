"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu sa si su".split(),
    "bb": "sch ein ung ber lich keit ver zu ö ü pf tz".split(),
    "cc": "до ре ми фа соль ля си ка то ну".split(),
}

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "line",
    "lines",
    "row",
    "node",
    "fingerprint",
    "component_id",
    "toxic",
    "weight",
    "target",
    "copies",
    "removed",
    "kept",
    "length",
    "in_target",
    "text_hash",
    "count",
    "part",
    "step",
    "odd name.with a dot",
)

# 200,000 words, with almost no overlap between any two lines.
LONG_TEXT = "\n".join(
    " ".join(f"w{n}" for n in random.Random(seed).sample(range(9973), 40))
    for seed in range(5000)
)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", "s1"),
    (9003, " \t\r\n\n\x0b\x0c", "aa", None),
    (9004, "One", None, "s1"),
    (9005, "ÉCOLE école x \x00 😀 가나다\r\nİ ǅ", "bb", "s2"),
    (9006, "x" * 5000 + " " + "x" * 4999 + "y", "aa", "s2"),
    (9007, LONG_TEXT, None, "s3"),
    (9008, "kata miku sasu tanina.", "aa", "s1"),
    (9008, "kata miku sasu tanina.", "aa", "s1"),
    (None, "a row without an id", "aa", "s1"),
    (-5, "12 34 !!", "aa", "s2"),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def table(spark, rows, schema: pa.Schema, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding columns that collide with internal column names."""
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(num_partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA, num_partitions)
