"""Expand batch run arguments into tasks, and match rows to those tasks.

A task covers one site for a year, month or day; unused date parts are null. The number of tasks is bounded by
the site registry and the calendar, regardless of traffic volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, join_null_safe
from shelfmeter.functions.times import date_parts, days_in_month, parse_date
from shelfmeter.periods import DAY, MONTH, Grain


def build_task_grid(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per run, selected site and period, with the site's type as `level`.

    Unknown sites, invalid dates and reversed ranges produce no tasks.
    """
    site_ids = sites.agg(F.collect_list("idsite")).scalar()
    run_sites = runs.withColumn("_sites", site_ids).withColumn(
        "idsite", F.explode(F.filter("_sites", _is_site_selected))
    )
    levels = broadcast_if_small(sites.select("idsite", F.col("type").alias("level")))
    return (
        _explode_periods(run_sites)
        .join(levels, "idsite")
        .select("run_id", *DAY, "level", "dry_run")
    )


def _is_site_selected(site: Column) -> Column:
    """Match the run's `idsite` if it is set, otherwise any site in the run's range that is not excluded."""
    in_range = site.between(F.coalesce("from_site", site), F.coalesce("to_site", site))
    is_excluded = F.array_contains("exclude_sites", site).eqNullSafe(True)
    return F.coalesce(site == F.col("idsite"), in_range & ~is_excluded)


def _explode_periods(runs: DataFrame) -> DataFrame:
    has_date = F.col("run_date").isNotNull()
    date = parse_date(F.col("run_date"))
    unset = F.array(F.lit(None).cast("int"))
    months = (
        F.when(has_date, F.array(F.month(date)))
        .when((F.col("from_month") == 0) & (F.col("to_month") == 0), unset)
        .otherwise(_clipped_range("from_month", "to_month", F.lit(12)))
    )
    days = (
        F.when(has_date, F.array(F.dayofmonth(date)))
        .when(F.col("month").isNull() | F.col("from_day").isNull(), unset)
        .otherwise(
            _clipped_range(
                "from_day", "to_day", days_in_month(F.col("year"), F.col("month"))
            )
        )
    )
    valid_runs = runs.filter(~has_date | date.isNotNull()).withColumn(
        "year", F.coalesce(F.year(date), "year")
    )
    return valid_runs.withColumn("month", F.explode(months)).withColumn(
        "day", F.explode(days)
    )


def _clipped_range(start: str, stop: str, limit: Column) -> Column:
    """Return the integers from `start` to `stop` inclusive, clipped to [1, `limit`]. A null bound is open-ended."""
    return F.filter(
        F.sequence(F.lit(1), limit),
        lambda n: n.between(F.coalesce(start, n), F.coalesce(stop, n)),
    )


def find_invalid_runs(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Return runs that select nothing due to an invalid date or unknown site, with the reason in `problem`."""
    bad_dates = runs.filter(
        F.col("run_date").isNotNull() & parse_date(F.col("run_date")).isNull()
    )
    unknown_sites = runs.filter(F.col("idsite").isNotNull()).join(
        sites, "idsite", "left_anti"
    )
    return bad_dates.select(
        "run_id", F.format_string("bad date '%s'", "run_date").alias("problem")
    ).union(
        unknown_sites.select("run_id", F.format_string("unknown site %d", "idsite"))
    )


def build_calendar(
    sites: DataFrame, start_date: Column, end_date: Column, grain: Grain
) -> DataFrame:
    """Return one row per site and month or day from `start_date` to `end_date` inclusive."""
    if grain == MONTH:
        dates = F.sequence(
            F.trunc(start_date, "month"), end_date, F.expr("INTERVAL 1 MONTH")
        )
    else:
        dates = F.sequence(start_date, end_date)
    site_dates = sites.select("idsite", dates.alias("dates"))
    return (
        site_dates.withColumn("date", F.explode("dates"))
        .withColumns(date_parts("date"))
        .select(*grain)
    )


def filter_to_periods(df: DataFrame, periods: DataFrame, grain: Grain) -> DataFrame:
    """Keep the rows that belong to one of `periods`."""
    return df.join(broadcast_if_small(periods.select(*grain)), list(grain), "left_semi")


def join_rows_to_tasks(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Emit each row once per task that covers it, replacing its month and day with the task's."""
    unset = F.lit(None).cast("int")
    month, day = F.col("month"), F.col("day")
    periods = [
        F.struct(m.alias("month"), d.alias("day"))
        for m, d in [(month, day), (month, unset), (unset, unset)]
    ]
    other_columns = [column for column in df.columns if column not in ("month", "day")]
    candidates = df.select(*other_columns, F.inline(F.array(*periods)))
    return join_null_safe(
        candidates, broadcast_if_small(tasks.select(*DAY)), DAY, "left_semi"
    )


def resolve_day_load_modes(tasks: DataFrame) -> DataFrame:
    """For each day covered by a month or day task, flag whether its latest run loads the `whole_month`."""
    is_whole_month = F.col("day").isNull()
    all_days = F.sequence(F.lit(1), days_in_month(F.col("year"), F.col("month")))
    days = F.when(is_whole_month, all_days).otherwise(F.array("day"))
    task_days = tasks.select(
        *MONTH,
        F.explode(days).alias("day"),
        "run_id",
        is_whole_month.alias("whole_month")
    )
    return task_days.groupBy(*DAY).agg(
        F.max_by("whole_month", "run_id").alias("whole_month")
    )
