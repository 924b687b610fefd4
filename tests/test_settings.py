from datetime import date
from pathlib import Path

import pytest

from shelfmeter import DAY, MONTH, YEAR, Selection, Settings, SettingsError
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.settings import (
    DEFAULT_SETTINGS,
    ColumnLabels,
    SettingsFile,
    parse_chunk_size,
)
from shelfmeter.sources.database import TrackerDatabase

EXAMPLE = Path(__file__).parents[1] / "settings.example.ini"


def make_edited_settings(output_dir: Path, old: str, new: str) -> SettingsFile:
    assert old in EXAMPLE.read_text()
    (output_dir / "settings.ini").write_text(EXAMPLE.read_text().replace(old, new))
    return SettingsFile(output_dir / "settings.ini")


def test_example_file_matches_default_settings():
    assert SettingsFile(EXAMPLE).settings() == DEFAULT_SETTINGS
    assert TrackerDatabase.from_settings(SettingsFile(EXAMPLE)).connections == 8


@pytest.mark.parametrize("value", [None, "", "abc", "0", "-1", 2.5, True])
def test_invalid_chunk_size_falls_back_to_default(value, caplog):
    assert parse_chunk_size(value) == 10_000
    assert "Chunk size" in caplog.text


def test_valid_chunk_size_is_preserved():
    assert (
        parse_chunk_size(" 25000 ") == Settings(chunk_size=25_000).chunk_size == 25_000
    )


@pytest.mark.parametrize(
    "old, new",
    [
        ("QUERY_STR =", "OTHER ="),
        ("[LABELS]", "[OTHER]"),
        ("1, 2, 3, -1", "1, 2, 3"),
        ("1, 2, 3, -1", "1, two, 3, -1"),
        ("REGEX = ^", "REGEX = (^"),
        ("{prefix}-{site}", "{prefix}"),
        ("INDEX_PREFIX = usage", "INDEX_PREFIX = ../usage"),
    ],
)
def test_missing_or_invalid_setting_is_rejected(tmp_path, old, new):
    with pytest.raises(SettingsError):
        make_edited_settings(tmp_path, old, new).settings()


@pytest.mark.parametrize(
    "choices",
    [
        {"metrics": [("views", 1), ("conversions", -1)]},
        {"metrics": [("views", 1), ("bounces", 0)]},
        {"metrics": [("views", 1), ("views", 2)]},
        {"metrics": [("year", 1)]},
        {"labels": ColumnLabels(country="two words")},
    ],
)
def test_conflicting_settings_are_rejected(choices):
    with pytest.raises(SettingsError):
        Settings(**choices)


@pytest.mark.parametrize(
    "rule",
    ["no_such_column > 1", "visit_total_actions <", "total_time", "2 < total_time < 9"],
)
def test_invalid_robot_rule_is_rejected(awkward, rule):
    with pytest.raises(SettingsError, match="robot rule"):
        with_human_flag(awkward.read("stored_visits"), Settings(human_rule=rule))


def test_database_repr_omits_password():
    # Dummy password for testing only.
    assert "sesame" not in repr(TrackerDatabase("jdbc:none", "reader", "sesame"))


@pytest.mark.parametrize(
    "arguments",
    [
        ([1], "2024"),
        (["1"], 2024),
        (7, 2024),
        ([], 2024),
        ([True], 2024),
        (None, 2024, 1.0),
        (None, None, 3),
    ]
    + [(None, 2024, 0), (None, 2024, 13), (None, 2023, 2, 29), (None, 2024, 1, 0)],
)
def test_selection_rejects_non_integers_and_invalid_dates(arguments):
    with pytest.raises(ValueError):
        Selection(*arguments)


def test_selection_derives_date_range_and_grain():
    february = Selection(None, 2024, 2)
    leap_day = Selection(None, 2024, 2, 29)
    assert (february.grain, february.dates()) == (
        MONTH,
        (date(2024, 2, 1), date(2024, 2, 29)),
    )
    assert (leap_day.grain, leap_day.dates()) == (
        DAY,
        (date(2024, 2, 29), date(2024, 2, 29)),
    )
    assert Selection(None, 2024, None, 15).grain == YEAR
