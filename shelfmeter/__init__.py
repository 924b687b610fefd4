"""Usage statistics for networks of document repositories, on Apache Spark."""

from shelfmeter.periods import DAY, MONTH, YEAR, Selection
from shelfmeter.settings import Settings, SettingsError
from shelfmeter.traffic import Logs, Traffic

__all__ = [
    "DAY",
    "MONTH",
    "YEAR",
    "Logs",
    "Selection",
    "Settings",
    "SettingsError",
    "Traffic",
]
