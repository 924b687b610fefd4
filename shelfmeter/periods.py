"""Aggregation grains and the selection of sites and dates that a job processes."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A grain lists the columns that identify one site and period. Operators include them in every join and
# grouping key, so one job over many sites and periods gives the same result as the union of separate jobs.
Grain = tuple[str, ...]
YEAR: Grain = ("idsite", "year")
MONTH: Grain = (*YEAR, "month")
DAY: Grain = (*MONTH, "day")


@dataclass(frozen=True)
class Selection:
    """A filter on sites and a single year, month or day. Fields left as None are unrestricted.

    A day without a month is ignored, so the selection then covers the whole year.
    """

    sites: Sequence[int] | None = None
    year: int | None = None
    month: int | None = None
    day: int | None = None

    def __post_init__(self) -> None:
        if self.sites is not None:
            if not isinstance(self.sites, (list, tuple, set, range)) or not self.sites:
                raise ValueError(
                    f"sites must be a non-empty list of integers, not {self.sites!r}"
                )
            for site in self.sites:
                _require_integer("a site", site)
            object.__setattr__(self, "sites", tuple(sorted(set(self.sites))))
        for field in ("year", "month", "day"):
            if getattr(self, field) is not None:
                _require_integer(field, getattr(self, field))
        if self.month is None:
            object.__setattr__(self, "day", None)
        elif self.year is None:
            raise ValueError("a month needs a year")
        try:
            self.dates()
        except (ValueError, OverflowError) as error:
            details = f"year={self.year}, month={self.month}, day={self.day}"
            raise ValueError(f"no such date: {details}") from error

    def require(self, *fields: str) -> Selection:
        """Return this selection, or raise ValueError if any of `fields` is None."""
        missing = [field for field in fields if getattr(self, field) is None]
        if missing:
            raise ValueError(f"missing argument: {', '.join(missing)}")
        return self

    @property
    def grain(self) -> Grain:
        """The grain of the most specific date field that is set."""
        if self.day is not None:
            return DAY
        return YEAR if self.month is None else MONTH

    def dates(self) -> tuple[date, date] | None:
        """Return the inclusive start and end dates, or None if the date range is unbounded."""
        if self.year is None:
            return None
        if self.month is None:
            return date(self.year, 1, 1), date(self.year, 12, 31)
        start_date = date(self.year, self.month, 1 if self.day is None else self.day)
        return start_date, (
            start_date
            if self.day
            else start_date.replace(day=monthrange(self.year, self.month)[1])
        )

    def prefixes(self) -> list[tuple[int | None, ...]]:
        """Return the selection as (idsite, year, month, day) partition prefixes, with None as a wildcard."""
        return [
            (site, self.year, self.month, self.day) for site in self.sites or [None]
        ]

    def has_site(self) -> Column:
        """Return a predicate matching rows from the selected sites."""
        return F.lit(True) if self.sites is None else F.col("idsite").isin(*self.sites)

    def has_time(self, column: str) -> Column:
        """Return a predicate matching timestamps within the selected period."""
        return (
            F.lit(True) if self.year is None else in_date_range(column, *self.dates())
        )

    def has_filed(self) -> Column:
        """Return a predicate on the partition columns matching the selected sites and period."""
        condition = self.has_site()
        for field in ("year", "month", "day"):
            if getattr(self, field) is not None:
                condition &= F.col(field) == getattr(self, field)
        return condition


def in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Return a predicate matching timestamps in the inclusive date range, in a form that supports pushdown."""
    start = F.lit(start_date).cast("timestamp_ntz")
    end = F.date_add(F.lit(end_date), 1).cast("timestamp_ntz")
    return (F.col(column) >= start) & (F.col(column) < end)


def _require_integer(name: str, value: object) -> None:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, not {value!r}")


SELECT_ALL = Selection()
