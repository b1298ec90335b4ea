"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emptychair.operators.frames import create_local_table
from tests.support import data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "Ünï çödé 🙂 x",
    "ünï çödé 🙂 x",
    "a b c",
    "\x00 \x00\x00",
]
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    """Generates random text from synthetic words and a few frequent stop words."""

    def word(self) -> str:
        if self.random() < 0.3:
            return self.choice(["the", "of", "and", "to", "in", "a", "is", "it"])
        return "".join(
            self.choices(
                [
                    "ka",
                    "lo",
                    "mi",
                    "ren",
                    "tu",
                    "sha",
                    "vé",
                    "or",
                    "ni",
                    "pe",
                    "du",
                    "ash",
                ],
                k=4,
            )
        )

    def words(self, n_words: int) -> list[str]:
        return [self.word() for _ in range(n_words)]

    def prose(self, n_words: int) -> str:
        return "".join(
            word + self.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
            for word in self.words(n_words)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for i in self.sample(range(len(words)), min(n_edits, len(words))):
            words[i] = self.word()
        return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_table(
        spark, texts.items(), "doc_id long, text string"
    ).repartition(n_partitions)


def load_sample_mapping(
    table_name: str, key_col: str, value_col: str, scale: str = "sf0.001"
) -> dict:
    """Load two columns of a sample table as a dict from ``key_col`` to ``value_col``."""
    return dict(
        zip(
            *pq.read_table(
                f"{data_folder(scale)}/{table_name}.parquet",
                columns=[key_col, value_col],
            )
            .to_pydict()
            .values()
        )
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
