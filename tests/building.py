"""Helpers for building small test inputs. All tickers, companies and prices are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.frames import create_literal_df
from candlemill.sources.tables import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_df(
    spark, columns: str | StructType, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing keys become null."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_literal_df(spark, records, schema)


def bar(number: int, close: float | None = 10.0, ticker: str = "AAA", **others) -> dict:
    """Build a plausible bar for day ``number``, delivered the next day."""
    base_price = 10.0 if close is None else close
    prices = {
        "open": base_price,
        "high": base_price + 0.5,
        "low": base_price - 0.5,
        "close": close,
    }
    defaults = {
        "bar_id": number,
        "date": day(number),
        "volume": 100.0,
        "dt": day(number + 1),
    }
    return {"ticker": ticker, **defaults, **prices, **others}


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, the column itself."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_input_tables(output_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write input tables, each given as a space-separated header followed by its rows."""
    for name, (header, *rows) in tables.items():
        write_table(
            output_dir / f"{name}.parquet",
            name,
            [dict(zip(header.split(), r)) for r in rows],
        )
    return str(output_dir)
