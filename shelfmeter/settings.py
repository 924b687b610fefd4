"""Usage statistics settings: metrics, column labels, the robot filter and the asset pattern."""

from __future__ import annotations

import configparser
import logging
import pkgutil
import re
from collections.abc import Callable
from dataclasses import astuple, dataclass
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class SettingsError(ValueError):
    """A setting is missing or invalid."""


class Metric(NamedTuple):
    """A count of visits with an event of `action_type`. A type of 0 or less marks a derived metric."""

    name: str
    action_type: int


# The tracker's action types.
VIEW, OUTLINK, DOWNLOAD, SITE_SEARCH = 1, 2, 3, 8

# Default counting rules: the metrics, the predicate for human visits, and the URL suffixes of preview images.
DEFAULT_METRICS = (
    Metric("views", VIEW),
    Metric("outlinks", OUTLINK),
    Metric("downloads", DOWNLOAD),
    Metric("conversions", -1),
)
DEFAULT_HUMAN_RULE = "visit_total_actions <= 10 or (visit_total_actions > 10 and visit_total_actions < 100 and avg_action_time > 2)"
DEFAULT_ASSET_PATTERN = r"^.\.[a-z]{3}\.(jpg|png)$|^\.jpeg\.(jpg|png)$"

# JDBC fetch size for the tracker database: the default, and the fallback for an invalid value.
DEFAULT_CHUNK_SIZE = 100_000
FALLBACK_CHUNK_SIZE = 10_000

_RESERVED_NAMES = {
    "id",
    "identifier",
    "idsite",
    "date",
    "year",
    "month",
    "day",
    "level",
}


@dataclass(frozen=True)
class ColumnLabels:
    """Output names for the library's internal columns."""

    identifier: str = "identifier"
    country: str = "country"
    stats_by_country: str = "stats_by_country"
    action_type: str = "action_type"
    idvisit: str = "idvisit"

    def apply(self, df: DataFrame) -> DataFrame:
        """Rename columns to their labels, ignoring any that are not in `df`."""
        return df.withColumnsRenamed(vars(self))


@dataclass(frozen=True)
class Settings:
    """The counting rules for a run.

    `human_rule` is a Spark SQL predicate on a visit's columns, `total_time` and `avg_action_time`.
    `asset_pattern` is a Python regular expression, matched against the suffix of each URL.
    `index_namer` overrides `index_name_format` with a function that maps the prefix and a site id to an index
    name. Sites that map to the same name share an index.
    """

    metrics: tuple[Metric, ...] = DEFAULT_METRICS
    labels: ColumnLabels = ColumnLabels()
    human_rule: str = DEFAULT_HUMAN_RULE
    asset_pattern: str = DEFAULT_ASSET_PATTERN
    index_prefix: str = "usage"
    index_name_format: str = "{prefix}-{site}"
    index_namer: Callable[[str, int], str] | None = None
    chunk_size: int = DEFAULT_CHUNK_SIZE

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "metrics", tuple(Metric(*metric) for metric in self.metrics)
        )
        object.__setattr__(self, "chunk_size", parse_chunk_size(self.chunk_size))
        self._check_names()
        self._check_derived_metrics()
        self._check_index_format()
        try:
            re.compile(self.asset_pattern)
        except re.error as error:
            raise SettingsError(
                f"invalid asset pattern {self.asset_pattern!r}: {error}"
            ) from error

    @property
    def metric_names(self) -> list[str]:
        return [metric.name for metric in self.metrics]

    @property
    def event_metrics(self) -> list[Metric]:
        """The metrics computed directly from individual events."""
        return [metric for metric in self.metrics if metric.action_type > 0]

    @property
    def derives_conversions(self) -> bool:
        return len(self.event_metrics) < len(self.metrics)

    @property
    def index_template(self) -> str:
        """The index name format with the prefix filled in and a `%s` placeholder for the site id."""
        return (
            self.index_name_format.replace("{prefix}", self.index_prefix)
            .replace("%", "%%")
            .replace("{site}", "%s")
        )

    def index_name(self, site_id: int) -> str:
        name = (
            self.index_namer(self.index_prefix, site_id)
            if self.index_namer
            else self.index_template % site_id
        )
        if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise SettingsError(
                f"an index name holds only letters, digits, '_', '.' and '-', unlike {name!r}"
            )
        return name

    def _check_index_format(self) -> None:
        if self.index_name_format.count("{site}") != 1:
            raise SettingsError("the format of an index name holds {site} once")
        if self.index_namer is None:
            self.index_name(1)

    def _check_names(self) -> None:
        names = [*self.metric_names, *astuple(self.labels)]
        for name in names:
            if not name.isidentifier() or names.count(name) > 1:
                raise SettingsError(
                    f"metrics and labels need plain names, each used once: {name!r}"
                )
        if conflicts := _RESERVED_NAMES.intersection(self.metric_names):
            raise SettingsError(
                f"a metric cannot be named like a document field: {sorted(conflicts)}"
            )

    def _check_derived_metrics(self) -> None:
        event_metric_names = {metric.name for metric in self.event_metrics}
        derived_names = set(self.metric_names) - event_metric_names
        if not event_metric_names:
            raise SettingsError("at least one metric needs an action type")
        if derived_names - {"conversions"}:
            raise SettingsError(
                f"only conversions can be derived, not {sorted(derived_names - {'conversions'})}"
            )
        if derived_names and not event_metric_names >= {
            "views",
            "outlinks",
            "downloads",
        }:
            raise SettingsError(
                "conversions need the metrics views, outlinks and downloads"
            )


def parse_chunk_size(value: object) -> int:
    """Parse `value` as a positive integer. If it is invalid, log a warning and return the fallback size."""
    text = str(value).strip()
    if text.isdecimal() and int(text) > 0:
        return int(text)
    log.warning(
        "Chunk size %r is not a positive integer; using %d", value, FALLBACK_CHUNK_SIZE
    )
    return FALLBACK_CHUNK_SIZE


DEFAULT_SETTINGS = Settings()


class SettingsFile:
    """An INI file of settings; `settings.example.ini` shows every option."""

    def __init__(self, path: str | PathLike) -> None:
        self._path = path
        self._parser = configparser.ConfigParser(interpolation=None)
        try:
            with open(path, encoding="utf-8") as file:
                self._parser.read_file(file)
        except (OSError, configparser.Error) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error

    def optional(
        self, section: str, option: str, default: str | None = None
    ) -> str | None:
        return self._parser.get(section, option, fallback="") or default

    def required(self, section: str, option: str) -> str:
        value = self.optional(section, option)
        if value is None:
            raise SettingsError(f"{self._path} lacks {option} in section [{section}]")
        return value

    def section(self, name: str) -> dict[str, str]:
        """Return a section's options with lowercase keys, or an empty dict if the section is missing."""
        return dict(self._parser[name]) if self._parser.has_section(name) else {}

    def settings(self) -> Settings:
        """Build validated `Settings` from this file."""
        return Settings(
            metrics=self._metrics(),
            labels=ColumnLabels(
                identifier=self.required("LABELS", "OAI_IDENTIFIER"),
                country=self.required("LABELS", "COUNTRY"),
                stats_by_country=self.required("LABELS", "STATS_BY_COUNTRY"),
                action_type=self.required("LABELS", "ACTION_TYPE"),
                idvisit=self.required("LABELS", "ID_VISIT"),
            ),
            human_rule=self.required("ROBOTS_FILTER", "QUERY_STR"),
            asset_pattern=self.required("ASSETS_FILTER", "REGEX"),
            index_prefix=self.optional(
                "OUTPUT", "INDEX_PREFIX", DEFAULT_SETTINGS.index_prefix
            ),
            index_name_format=self.optional(
                "OUTPUT", "INDEX_NAME", DEFAULT_SETTINGS.index_name_format
            ),
            index_namer=self._index_namer(),
            chunk_size=parse_chunk_size(
                self.optional("PROCESSING", "CHUNK_SIZE", str(FALLBACK_CHUNK_SIZE))
            ),
        )

    def _index_namer(self) -> Callable[[str, int], str] | None:
        name = self.optional("OUTPUT", "INDEX_NAMER")
        try:
            return name and pkgutil.resolve_name(name)
        except (ImportError, AttributeError, ValueError) as error:
            raise SettingsError(
                f"cannot import the function {name}: {error}"
            ) from error

    def _metrics(self) -> tuple[Metric, ...]:
        names = self.required("GENERAL", "ACTIONS").split(",")
        type_ids = self.required("GENERAL", "ACTIONS_ID").split(",")
        try:
            return tuple(
                Metric(name.strip(), int(type_id))
                for name, type_id in zip(names, type_ids, strict=True)
            )
        except ValueError as error:
            raise SettingsError(
                "ACTIONS_ID must list one integer for each name in ACTIONS"
            ) from error
