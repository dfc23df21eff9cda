"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_COLUMN = "row"
ROW_KEY = ("id_hash", "row_hash")


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def literal_struct_array(rows: Sequence[Mapping], fields_ddl: str) -> Column:
    """Build a literal array of structs from a few rows, sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields_ddl}>>")


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default tokens delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every array element, and may inline one
    from an earlier ``select``. On long texts, that would take quadratic time.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers as a long."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def uniform(*seeds: Column | str) -> Column:
    """Hash the given values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds == fold``. Null ids return false."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def row_key() -> list[Column]:
    """Return a 96-bit composite hash key that identifies documents despite null or duplicate ids.

    Rows with the same id and text get the same key and the same results.
    """
    hashes = F.hash("doc_id"), F.xxhash64("doc_id", text_or_empty())
    return [expr.alias(name) for name, expr in zip(ROW_KEY, hashes)]


def pack_row() -> Column:
    """Pack all columns into one struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias(ROW_COLUMN)


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the :func:`pack_row` struct and append ``results``, replacing same-named columns."""
    passthrough = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in passthrough),
        *(expr.alias(name) for name, expr in results.items()),
    )
