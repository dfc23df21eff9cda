"""Synthetic edge-case input tables with data as dirty as their schemas allow.

Only the invariants the library may rely on hold: key columns are non-null, and rows with the same
record id are exact duplicates. The data is skewed towards one ticker and one list.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from candlemill.schemas import MODEL_INPUTS, OHLCV
from candlemill.sources.tables import TABLE_SCHEMAS
from tests.building import INF, NAN, write_table

COMMON = [f"T{letter}X" for letter in "ABCDEFGHIJKL"]
TICKERS = [
    *COMMON,
    "tax",
    "TAX ",
    "",
    "SNOW",
    "snow",
    "B.A",
    "B-A",
    "^IX",
    "ÉÉ",
    "𝔸",
    "ｚ",
    "AW\n",
]
TARGET_SECTORS = [
    "Technology",
    "Technology",
    "Healthcare",
    "Healthcare",
    "Communication Services",
]
SECTORS = [*TARGET_SECTORS, "Energy", "technology", "Healthcare ", "", None]
INDUSTRIES = ["Chips", "Electronic Gaming & Multimedia", "", None]
NAMES = [
    *["Plain Inc."] * 6,
    *[
        'A, "B" \\ C',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "cr\ronly",
        "#hash",
        '"',
        "Ünï 株",
    ],
    *["Foo United", "X WARRANTS", "Copyright", "", None],
]
MARKET_CAPS = [
    *[
        "12",
        " 1.5 ",
        "-3",
        "+.5e3",
        "7.",
        "0",
        "1e999",
        "1e-999",
        "1,000",
        "2.5B",
        "12d",
        "0x1p3",
    ],
    *["NaN", "Infinity", "N/A", ".", "e5", "1\n", "\t1", "١٢", "", None],
]
INVALID_TIMESTAMPS = [None, "", "NaT", "2024-02-30", "2024-3-1", "03/11/2024"]
LAST_RUN = date(2024, 6, 30)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all eight input tables to a directory."""
    generator = _EdgeCaseGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        rows = [
            {**row, schema.names[0]: 2**53 + 3 * index}
            for index, row in enumerate(rows)
        ]
        if name != "watchlist_entries":
            rows += generator.choices(rows, k=len(rows) // 8 + 1)
        generator.shuffle(rows)
        write_table(output_dir / f"{name}.parquet", name, rows)


def _days_ago(days: int, start: date = LAST_RUN) -> date:
    return start - timedelta(days=days)


class _EdgeCaseGenerator(random.Random):
    def spoil(self, value: float, error_rate: float) -> float | None:
        return (
            self.choice([None, NAN, INF, -INF, 0.0, -value])
            if self.random() < error_rate
            else value
        )

    def prices(self, base_price: float, error_rate: float) -> dict:
        open_, close = (base_price * math.exp(self.gauss(0, 0.02)) for _ in range(2))
        values = [
            open_,
            max(open_, close) * 1.01,
            min(open_, close) * 0.99,
            close,
            self.randint(1, 999),
        ]
        return {
            name: self.spoil(round(float(v), 2), error_rate)
            for name, v in zip(OHLCV, values)
        }

    def company(self) -> dict:
        options = {"name": NAMES, "sector": SECTORS, "industry": INDUSTRIES}
        return {name: self.choice(values) for name, values in options.items()}

    def price_bars(self) -> list[dict]:
        rows = []
        for index, ticker in enumerate(TICKERS):
            base_price = 15.0 + 7 * index
            error_rate = [0.0, 0.002, 0.01][index % 3]
            num_bars = [190, 130, 100, 85, 61, 60, 59, 110, 20, 120, 1][index % 11]
            for age in self.sample(range(-1, max(num_bars + 5, 70)), num_bars):
                for _ in range(self.choice([1, 1, 1, 2]) if index else 8):
                    delay = self.choice([0, 1, 1, 1, 3, 4, 30])
                    dates = {
                        "date": _days_ago(age),
                        "dt": _days_ago(max(age - delay, 0)),
                    }
                    rows.append(
                        {
                            "ticker": ticker,
                            **dates,
                            **self.prices(base_price, error_rate),
                        }
                    )
        for ticker, slope in [("STILL", 0.0), ("RISING", 0.1)]:
            for age in range(1, 80):
                flat_bar = dict.fromkeys(OHLCV, 20.1 - slope * age) | {"volume": 0}
                rows.append(
                    {
                        "ticker": ticker,
                        "date": _days_ago(age),
                        "dt": LAST_RUN,
                        **flat_bar,
                    }
                )
        return rows

    def quote_responses(self) -> list[dict]:
        batches = [
            COMMON[:5],
            COMMON[3:],
            ["tax", "TBX", None, "TBX"],
            [None],
            [],
            ["snow", "ÉÉ"],
        ]
        batches += [[ticker] for ticker in TICKERS[10:]]
        batches += [self.sample(TICKERS, 4) for _ in range(6)]
        return [
            self.response(requested, run_date, failed, careful=index < 2)
            for run_date in (_days_ago(1), LAST_RUN)
            for index, requested in enumerate(batches)
            for failed in (
                [True, False] if index < 2 else self.choice([[False], [False], [True]])
            )
        ]

    def response(
        self, requested: list, run_date: date, failed: bool, careful: bool
    ) -> dict:
        metadata = {
            "batch_id": 1,
            "attempt": 1,
            "fetched_at": datetime(2024, 6, 30, tzinfo=UTC),
        }
        row = {**metadata, "requested": requested, "dt": run_date}
        if failed:
            return {**row, "error_text": self.choice(["timeout", ""])}
        tickers = [ticker.upper() for ticker in requested if ticker]
        symbols = tickers if len(requested) > 1 else [None]
        convert_case = self.choice([str.upper, str.title, str.lower])
        headers = [
            {"symbol": symbol, "field": convert_case(field)}
            for symbol in symbols
            for field in (*OHLCV, "payout", "close")
            if careful or self.random() > 0.03
        ]
        headers += [None, {"symbol": "OTHER", "field": None}]
        self.shuffle(headers)
        ages = [*range(95, -1, -1), 1] if careful or self.random() > 0.15 else []
        return {
            **row,
            "col_heads": headers,
            "day_rows": [self.day_row(headers, _days_ago(a)) for a in ages],
        }

    def day_row(self, headers: list, bar_date: date) -> dict | None:
        timestamp = bar_date.isoformat() + self.choice(
            ["", " 00:00:00", "T23:30:00-05:00"]
        )
        if self.random() < 0.04:
            timestamp = self.choice([*INVALID_TIMESTAMPS, " " + timestamp])
        quotes = {
            header["symbol"]: self.prices(45.0, 0.001) for header in headers if header
        }
        cells = [
            quotes[h["symbol"]].get(str(h["field"]).lower()) if h else None
            for h in headers
        ]
        if self.random() < 0.02:
            cells = self.choice([None, [], cells[:3], [NAN] * len(cells)])
        return None if self.random() < 0.01 else {"stamp": timestamp, "cells": cells}

    def ticker_profiles(self) -> list[dict]:
        rows = []
        for ticker in [*TICKERS, "STILL", "RISING", "UNPRICED"]:
            for age in self.choices([100, 40, 3, 1], k=self.randint(1, 5)):
                row = {
                    "ticker": ticker,
                    **self.company(),
                    "exchange": self.choice(["NMS", "NASDAQ", "", None, "NYQ", "nms"]),
                    "quote_type": self.choice(
                        ["EQUITY", "EQUITY", "", None, "ETF", "EQUITY "]
                    ),
                    "market_cap": MARKET_CAPS[len(rows) % len(MARKET_CAPS)],
                    "dt": _days_ago(age),
                }
                if ticker in COMMON[:10]:
                    eligible_fields = {
                        "name": self.choice(NAMES[:14]),
                        "exchange": None,
                        "quote_type": "",
                    }
                    row.update(eligible_fields, sector=self.choice(TARGET_SECTORS))
                rows.append(row)
        return rows

    def watchlist_entries(self) -> list[dict]:
        candidates = [*TICKERS, None, "UNKNOWN"]
        watchlists = [candidates * 2, [None, ""]]
        watchlists += [self.choices(candidates, k=size) for size in range(2, 20, 2)]
        return [
            {
                "list_id": list_id,
                "ticker": ticker,
                "theme": self.choice(["a", "b", None]),
            }
            for list_id, tickers in enumerate(watchlists)
            for ticker in tickers
        ]

    def feature_archive(self) -> list[dict]:
        rows = []
        for age, num_days, num_tickers in [
            (0, 44, 14),
            (9, 30, 3),
            (20, 31, 2),
            (50, 10, 4),
        ]:
            run_date = _days_ago(age, date(2022, 8, 20))
            for ticker in TICKERS[-num_tickers:]:
                for days_back in [
                    *range(1, num_days + 1),
                    *self.choices(range(1, num_days), k=3),
                ]:
                    dates = {"date": _days_ago(days_back, run_date), "dt": run_date}
                    rows.append({"ticker": ticker, **dates, **self.features(days_back)})
        return rows

    def features(self, days_back: int) -> dict:
        inputs = {name: self.gauss(0, 0.05) for name in MODEL_INPUTS}
        inputs.update(atr_14d=self.uniform(0.5, 3), rsi_14d=1e4 + self.randint(0, 9))
        target = float(
            inputs["atr_14d"] + 10 * inputs["return_3d"] + self.gauss(0, 1) > 2.3
        )
        inputs = {name: self.spoil(value, 0.04) for name, value in inputs.items()}
        inputs.update(
            gap=self.choice([0.1, 0.1, None]), daily_return=inputs["return_1d"]
        )
        if days_back > 20:
            inputs["price_vs_sma50"] = None
        target = self.choice([target] * 20 + [None, NAN, 2.0, 0.5])
        return {**inputs, **self.prices(40.0, 0.03), **self.company(), "target": target}

    def published(self, rows_per_run: list[int]) -> list[dict]:
        return [
            {
                "list_id": list_id,
                "ticker": self.choice([*TICKERS, "UNPRICED"]),
                **self.company(),
                "predicted_probability": self.spoil(self.randint(0, 32) / 30, 0.1),
                "as_of_date": (
                    None if age > 35 else self.choice([_days_ago(age + 1)] * 9 + [None])
                ),
                "last_close": self.spoil(self.random() * 100, 0.1),
                "rank": self.randint(0, 7),
                "dt": _days_ago(max(age - self.choice([0, 0, 0, 1]), 0)),
            }
            for list_id, num_rows in enumerate(rows_per_run)
            for age in range(list_id, 40, list_id + 1)
            for _ in range(num_rows)
        ]

    def score_history(self) -> list[dict]:
        return self.published([70, 12, 6, 2])

    def pick_history(self) -> list[dict]:
        return self.published([7, 5, 5, 2, 3])

    def metric_history(self) -> list[dict]:
        return [
            {
                "list_id": list_id,
                "as_of_date": _days_ago(age + days_back),
                "precision_at_5": self.spoil(
                    self.choice([0.2, 1.0, 0.1235, 0.0005, 1.25]), 0.1
                ),
                "hit_rate": self.spoil(float(self.randint(0, 1)), 0.1),
                "positive_rate": self.spoil(self.randint(0, 9999) / 10000, 0.1),
                "num_tickers_scored": self.randint(1, 4),
                "dt": _days_ago(age),
            }
            for list_id, (num_runs, num_days) in enumerate(
                [(12, 30), (3, 9), (1, 4), (1, 5)]
            )
            for age in range(list_id * 4, list_id * 4 + num_runs)
            for days_back in [*range(1, num_days + 1), 1]
        ]
