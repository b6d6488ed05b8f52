"""Synthetic documents for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallframe.llm.texts import TextBatch
from tests.support import make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row doc fingerprint size kept first start length offset ids score root data".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "It's they'll we'VE 'sam ''s don't",
    "two  spaces   three\n\nlines \n end ",
    "Ünïcödé ß İ 漢字かな 한글 😀\u00a0x\u2003\u2003y \u0085z",
    "12 3.5e-7 ١٢٣ ½",
    "before<|endoftext|> after <|endoftext|><|endoftext|>'s",
    "\x00\x1c\x7f\ufeff\ufffd",
]


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, varied enough that no shingle repeats by chance."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    docs = make_dataframe(spark, rows, "doc_id long, text string")
    return docs.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_texts(strings: list[str | bytes | None]) -> TextBatch:
    """Convert strings to the ``TextBatch`` format used inside Spark tasks."""
    return TextBatch.of(pa.array(strings, pa.binary()))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a shared test table."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
