"""Test settings loading, default values and validation."""

from pathlib import Path

import pytest

from candlemill.settings import DEFAULTS, Settings


def test_missing_keys_use_defaults(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('[features]\nrsi_window = 9\n[universe]\nsectors = ["Energy"]\n')
    settings = Settings.from_file(path)
    assert (settings.features.rsi_window, settings.features.atr_window) == (9, 14)
    assert settings.universe.sectors == ("Energy",)
    assert settings.picks == DEFAULTS.picks


def test_loads_json_file(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"picks": {"top_k": 3, "quotas": {"Energy": 1}}}')
    assert Settings.from_file(path).picks.quotas == {"Energy": 1}


def test_example_file_matches_defaults():
    assert (
        Settings.from_file(Path(__file__).parents[1] / "settings.example.toml")
        == DEFAULTS
    )


@pytest.mark.parametrize(
    "values",
    [
        {"feature": {}},
        {"features": 3},
        {"features": {"rsi": 9}},
        {"features": {"long_window": 0}},
        {"features": {"target_move": "1"}},
        {"model": {"test_days": 2.5}},
        {"picks": {"top_k": True}},
        {"picks": {"quotas": {"Energy": -1}}},
        {"picks": {"quotas": ["Energy"]}},
        {"universe": {"sectors": "Energy"}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_mapping(values)
