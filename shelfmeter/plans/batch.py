"""Run the extract or documents job for all tasks defined by a table of batch runs.

Tasks are DataFrame rows rather than separate processes, so any number of them share one scan and one write.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmeter.frames import (
    materialize_in_memory,
    join_null_safe,
    local_frame,
    sum_columns,
    union_all,
    warn_each,
)
from shelfmeter.operators.extract import (
    extract_events,
    visits_by_last_action,
    visits_by_month,
)
from shelfmeter.operators.grid import (
    resolve_day_load_modes,
    join_rows_to_tasks,
    find_invalid_runs,
    build_task_grid,
    filter_to_periods,
)
from shelfmeter.periods import DAY, SELECT_ALL, MONTH, Selection, in_date_range
from shelfmeter.plans.documents import Publisher
from shelfmeter.plans.extract import warn_of_month_loads
from shelfmeter.schemas import (
    BIGINT,
    INT,
    LOG_ACTIONS,
    LOG_EVENTS,
    LOG_VISITS,
    TEXT,
    schema,
)
from shelfmeter.settings import DEFAULT_SETTINGS, Settings
from shelfmeter.sources.archive import Archive
from shelfmeter.sources.database import TrackerDatabase
from shelfmeter.sources.datasets import Dataset
from shelfmeter.sources.index import DocumentIndex
from shelfmeter.traffic import Logs
from shelfmeter.workspace import staged

log = logging.getLogger(__name__)

TASKS_PER_WAVE = 5_000


def plan_batch_tasks(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Expand `runs` into tasks, logging a warning for each run with an invalid date or an unknown site."""
    warn_each(
        log, find_invalid_runs(runs, sites), "Run {run_id} selects nothing: {problem}"
    )
    return build_task_grid(runs, sites)


def extract_batch(
    source: Logs | TrackerDatabase,
    archive: Archive,
    runs: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all load tasks in `runs` and return each task's `status`, `visit_rows` and `event_rows`.

    Full-year tasks are 'rejected' because loads are monthly or daily. Only 'loaded' tasks write data; 'empty'
    and 'dry_run' tasks do not. Each load overwrites its period, and the later run takes precedence on overlap.
    """
    spark = runs.sparkSession
    tasks = materialize_in_memory(plan_batch_tasks(runs, sites))
    logs, selection = _read_logs_for_tasks(source, tasks, settings)
    visits_by_load_mode = union_all(
        extract_visits(logs, selection).withColumn("whole_month", F.lit(whole_month))
        for extract_visits, whole_month in [
            (visits_by_month, True),
            (visits_by_last_action, False),
        ]
    )
    # Row counts determine which tasks write, so stage the joined rows for both the count and the write.
    with staged(spark, visits_by_load_mode) as visits, staged(
        spark, extract_events(logs, selection)
    ) as events:
        report = materialize_in_memory(_build_task_report(tasks, visits, events))
        loaded_tasks = report.filter(F.col("status") == "loaded")
        load_modes = materialize_in_memory(resolve_day_load_modes(loaded_tasks))
        warn_of_month_loads(archive, load_modes.filter(~F.col("whole_month")))
        tables = {
            "visits": filter_to_periods(visits, load_modes, (*DAY, "whole_month")).drop(
                "whole_month"
            ),
            "events": filter_to_periods(events, load_modes, DAY),
        }
        with archive.drafts(tables) as drafts:
            for draft in drafts.values():
                draft.replace(loaded_tasks.select(*DAY))
    return report


def _read_logs_for_tasks(
    source: Logs | TrackerDatabase, tasks: DataFrame, settings: Settings
) -> tuple[Logs, Selection]:
    """Return the logs, filtered at the source to the tasks' overall date range, and a selection of the tasks' sites."""
    valid_tasks = tasks.filter(
        F.col("month").isNotNull() & F.col("year").between(MINYEAR, MAXYEAR)
    )
    task_start = F.make_date("year", "month", F.coalesce("day", F.lit(1)))
    task_end = F.when(F.col("day").isNull(), F.last_day(task_start)).otherwise(
        task_start
    )
    sites, start_date, end_date = valid_tasks.agg(
        F.collect_set("idsite"), F.min(task_start), F.max(task_end)
    ).first()
    if not sites:
        empty_tables = (
            local_frame(tasks.sparkSession, [], log_schema)
            for log_schema in (LOG_VISITS, LOG_EVENTS, LOG_ACTIONS)
        )
        return Logs(*empty_tables), SELECT_ALL
    if isinstance(source, TrackerDatabase):
        return source.read_logs(
            tasks.sparkSession, sites, (start_date, end_date), settings.chunk_size
        ), Selection(sites)
    return replace(
        source,
        events=source.events.filter(in_date_range("server_time", start_date, end_date)),
    ), Selection(sites)


def _build_task_report(
    tasks: DataFrame, visits: DataFrame, events: DataFrame
) -> DataFrame:
    count_columns = ["visit_rows", "event_rows"]
    daily_counts = union_all(
        [
            visits.groupBy(*DAY, "whole_month").agg(F.count("*").alias("visit_rows")),
            events.groupBy(*DAY).agg(F.count("*").alias("event_rows")),
        ]
    )
    matches_load_mode = F.col("whole_month").isNull() | (
        F.col("whole_month") == F.col("day").isNull()
    )
    task_counts = (
        join_rows_to_tasks(daily_counts, tasks)
        .filter(matches_load_mode)
        .groupBy(*DAY)
        .agg(*sum_columns(count_columns))
    )

    is_rejected = F.col("month").isNull()
    status = (
        F.when(is_rejected, "rejected")
        .when(F.col("dry_run"), "dry_run")
        .when(F.coalesce(*count_columns).isNull(), "empty")
    )
    return join_null_safe(tasks, task_counts, DAY, "left").select(
        "run_id",
        *DAY,
        status.otherwise("loaded").alias("status"),
        *(
            F.when(~is_rejected, F.zeroifnull(column)).alias(column)
            for column in count_columns
        ),
    )


def open_task_ledger(
    spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
) -> Dataset:
    """Open the persistent ledger of completed document tasks. Use a new path to rerun completed tasks."""
    task_schema = schema(
        idsite=BIGINT, year=INT, month=INT, day=INT, status=TEXT, documents=BIGINT
    )
    return Dataset(
        spark, path, schema(task_schema, **dict.fromkeys(settings.metric_names, BIGINT))
    ).create()


def plan_document_tasks(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct monthly and daily document tasks for `runs`, excluding dry runs and full-year tasks."""
    tasks = plan_batch_tasks(runs, sites).filter(
        F.col("month").isNotNull() & ~F.col("dry_run")
    )
    return tasks.select(*DAY).distinct()


def publish_batch(
    publisher: Publisher,
    tasks: DataFrame,
    month_index: DocumentIndex,
    day_index: DocumentIndex,
    ledger: Dataset,
    *,
    stop_after: int | None = None,
    tasks_per_wave: int = TASKS_PER_WAVE,
) -> int:
    """Publish up to `stop_after` tasks from `plan_document_tasks` that are not in the ledger; return how many remain.

    Tasks run in waves of one Spark job each, and a wave is committed to the ledger only after its documents are
    written. After a failure in between, the next run repeats that wave, idempotently upserting its documents by ID.
    """
    pending_df = join_null_safe(
        tasks, ledger.recover().read().select(*DAY), DAY, "left_anti"
    )
    pending_tasks = sorted(
        pending_df.collect(), key=lambda task: (task.day is not None, *task)
    )
    scheduled_tasks = pending_tasks[:stop_after]
    for grain, index in [(MONTH, month_index), (DAY, day_index)]:
        grain_tasks = [
            task for task in scheduled_tasks if (task.day is None) == (grain == MONTH)
        ]
        for start in range(0, len(grain_tasks), tasks_per_wave):
            wave_tasks = local_frame(
                ledger.spark,
                grain_tasks[start : start + tasks_per_wave],
                pending_df.schema,
            )
            ledger.append(publisher.publish_periods(index, wave_tasks, grain))
    log.info(
        "Finished %d tasks; %d remain",
        len(scheduled_tasks),
        len(pending_tasks) - len(scheduled_tasks),
    )
    return len(pending_tasks) - len(scheduled_tasks)
