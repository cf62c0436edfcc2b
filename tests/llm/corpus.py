"""Builders for small test corpora. All text is synthetic, and some of it is deliberately malformed."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  ONE\x0bÉ é\xa0é \x00 😀",
    "\n\na\n",
]
EDGE_CASE_TEXTS += ["x" * 300 + " " + "x" * 299 + "y"]
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = "row key kind sender node digest site line found place length leaks a.b `odd`".split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


class TextGenerator(random.Random):
    """Generates random text with a long-tailed word distribution."""

    def words(self, count: int) -> list[str]:
        return [f"w{int(20_000 ** self.random())}" for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"new{self.randrange(10**9)}"
        return " ".join(words)


def make_documents_table(rows: list) -> pa.Table:
    """Build an Arrow table from texts (with the row index as ``doc_id``) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (doc_id, text, "en", (*source, "site")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=True)) for row in full_rows],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict with the operators' internal ones."""
    return add_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows))
    ).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
