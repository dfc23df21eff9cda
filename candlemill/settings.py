"""Job settings, their defaults, and config file loading."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

# Accepted config value types, keyed by the type of the setting's default.
_ACCEPTED_TYPES = {
    bool: bool,
    int: int,
    float: (int, float),
    tuple: (list, tuple),
    dict: Mapping,
}


def _require_positive(section: object, *names: str) -> None:
    for name in names:
        value = getattr(section, name)
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {value!r}"
            )


@dataclass(frozen=True)
class DownloadSettings:
    """Lookback period, tickers per request, and maximum download attempts."""

    lookback_days: int = 180
    batch_size: int = 50
    max_attempts: int = 3

    def __post_init__(self) -> None:
        _require_positive(self, "lookback_days", "batch_size", "max_attempts")


@dataclass(frozen=True)
class UniverseSettings:
    """Screening criteria that determine which instruments are eligible for scoring."""

    # The quote service's codes for instrument types, sectors, industries and exchanges.
    quote_types: tuple[str, ...] = ("EQUITY", "")
    sectors: tuple[str, ...] = ("Technology", "Healthcare", "Communication Services")
    industries: tuple[str, ...] = (
        "Electronic Gaming & Multimedia",
        "Interactive Media & Services",
    )
    exchanges: tuple[str, ...] = ("NMS", "NGM", "NCM", "NAS", "NASDAQ", "")

    # Symbol and name substrings identifying warrants, rights, units, preferred shares and indices.
    excluded_suffixes: tuple[str, ...] = ("W", "R", "U", "P")
    excluded_characters: tuple[str, ...] = ("/", "-", "^")
    excluded_name_parts: tuple[str, ...] = (" warrant", " right", " unit", " preferred")

    # Additional regular expressions; a match anywhere in a symbol excludes it.
    excluded_patterns: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeatureSettings:
    """Window lengths in bars, minimum history per ticker, and the label threshold."""

    min_bars: int = 60
    short_window: int = 5
    medium_window: int = 10
    long_window: int = 20
    extra_long_window: int = 50
    rsi_window: int = 14
    atr_window: int = 14
    target_move: float = 1.0

    def __post_init__(self) -> None:
        _require_positive(self, "min_bars", *self._window_names())

    @property
    def longest_window(self) -> int:
        """Maximum lookback of any indicator, in bars."""
        return max(3, *(getattr(self, name) for name in self._window_names()))

    def _window_names(self) -> list[str]:
        return [f.name for f in fields(self) if f.name.endswith("_window")]


@dataclass(frozen=True)
class ModelSettings:
    """Solver limits and walk-forward backtest parameters."""

    max_iterations: int = 1000
    test_days: int = 30
    warmup_days: int = 10
    min_train_rows: int = 50

    def __post_init__(self) -> None:
        _require_positive(
            self, "max_iterations", "test_days", "warmup_days", "min_train_rows"
        )


@dataclass(frozen=True)
class PickSettings:
    """Number of daily picks, per-sector quotas, and trading cost."""

    top_k: int = 5
    quotas: Mapping[str, int] = field(
        default_factory=lambda: {
            "Technology": 2,
            "Healthcare": 2,
            "Communication Services": 1,
        }
    )
    trading_cost: float = 0.001

    def __post_init__(self) -> None:
        _require_positive(self, "top_k")
        if any(
            not isinstance(quota, int) or quota < 0 for quota in self.quotas.values()
        ):
            raise ValueError(
                f"quotas must be whole numbers of at least 0, not {self.quotas!r}"
            )


@dataclass(frozen=True)
class StreamSettings:
    """Storage settings for a streaming job's tables.

    ``buckets`` is the number of buckets per month and is fixed for the job's lifetime; a batch with
    few tickers reads only their buckets. With ``remove_superseded``, a running job deletes the
    directories that it wrote itself and has since compacted.
    """

    buckets: int = 1
    remove_superseded: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "buckets")


@dataclass(frozen=True)
class Settings:
    """All settings for a run. Sections and keys omitted from a config file use their defaults."""

    download: DownloadSettings = field(default_factory=DownloadSettings)
    universe: UniverseSettings = field(default_factory=UniverseSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    model: ModelSettings = field(default_factory=ModelSettings)
    picks: PickSettings = field(default_factory=PickSettings)
    streams: StreamSettings = field(default_factory=StreamSettings)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from ``{section: {key: value}}``, rejecting unknown sections and keys."""
        sections = {f.name: f.default_factory for f in fields(cls)}
        if unknown := sorted(set(config) - set(sections)):
            raise ValueError(f"unknown settings sections: {', '.join(unknown)}")
        return cls(
            **{
                name: _parse_section(sections[name], overrides)
                for name, overrides in config.items()
            }
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file, or from JSON if the name ends in ``.json``."""
        parse = json.loads if Path(path).suffix == ".json" else tomllib.loads
        return cls.from_mapping(parse(Path(path).read_text(encoding="utf-8")))


def _parse_section(section_cls: type, overrides: Mapping[str, Any]) -> Any:
    if not isinstance(overrides, Mapping):
        raise ValueError(
            f"{section_cls.__name__} must be a table of keys, not {overrides!r}"
        )
    defaults = vars(section_cls())
    for key, value in overrides.items():
        if key not in defaults:
            raise ValueError(f"unknown key in {section_cls.__name__}: {key}")
        if not isinstance(value, _ACCEPTED_TYPES[type(defaults[key])]):
            raise ValueError(f"{key} must look like {defaults[key]!r}, not {value!r}")
    return section_cls(
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
    )


DEFAULTS = Settings()
