"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ré", "vö", "zu", "pi", "do", "ba")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row id_hash row_hash _lane pieces anchor start windows unique removed kept_text n_bytes "
    "beside size draw target copies taken weight name all fingerprint root first serial words "
    "score label labels shard length ids digest payload original part dimension n_words kept "
    "word count odd.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random sentences. Different seeds share no long substrings."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents that cover edge cases.

    Includes nulls, blanks, duplicate texts, rows and ids, special characters and a very long text.
    """
    passage = generate_text(1, 70)
    dup_text = generate_text(2, 150)
    dup_row = (20, generate_text(3, 90), "b")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "empty"),
        (4, "One", "a"),
        (5, "ONE two\tThree", "b"),
        (6, "Éa İb K x y \x1c \x00 😀 株式 ΣΑΣ é <|endoftext|> it's 12", "é"),
        (7, f"{generate_text(4, 60)} {passage} {generate_text(5, 40)}", "a"),
        (8, f"{passage}\n{generate_text(6, 80)}", None),
        (9, dup_text, "a"),
        (10, dup_text, "b"),
        (11, dup_text.replace(" ", "  ", 1) + " ka", "c"),
        (12, "na " * 300, "c"),
        (13, "x" * 700, "c"),
        (14, "Same line.\n \nSame line.\n \nSame line.\r\n# $5 & <b>|*%", "Z"),
        (-15, generate_text(7, 60_000), "a"),
        (2**62, generate_text(8, 55), "b"),
        dup_row,
        dup_row,
        (21, generate_text(9, 70), "c"),
        (21, generate_text(10, 70), "c"),
        (None, generate_text(11, 65), "a"),
        (None, dup_text, "a"),
        (None, None, None),
    ]


def documents(spark, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of id, text and optional source."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def bag(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples for order-insensitive comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
