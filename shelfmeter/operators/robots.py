"""Visit timing metrics and rule-based robot detection."""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.times import seconds_between
from shelfmeter.schemas import BOOLEAN
from shelfmeter.settings import DEFAULT_SETTINGS, Settings, SettingsError


def with_visit_timing(visits: DataFrame) -> DataFrame:
    """Add `total_time` and `avg_action_time`, both in seconds.

    With 0 actions the average is infinite, with the sign of the duration. If the duration is also 0, the
    average is null rather than NaN, which Spark treats as greater than any threshold.
    """
    duration = F.col("total_time")
    action_count = F.col("visit_total_actions")
    avg_time = F.when(action_count != 0, duration / action_count).when(
        (action_count == 0) & (duration != 0), duration * math.inf
    )
    with_duration = visits.withColumn(
        "total_time",
        seconds_between("visit_first_action_time", "visit_last_action_time"),
    )
    return with_duration.withColumn("avg_action_time", avg_time)


def with_human_flag(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the timing columns and `is_human`, which is false when `settings.human_rule` evaluates to false or null."""
    timed_visits = with_visit_timing(visits)
    error_message = f"the robot rule is not a Spark SQL condition on visits: {settings.human_rule!r}"
    try:
        flagged_visits = timed_visits.withColumn(
            "is_human", F.expr(settings.human_rule)
        )
    except AnalysisException as error:
        raise SettingsError(error_message) from error
    if flagged_visits.schema["is_human"].dataType != BOOLEAN:
        raise SettingsError(error_message)
    return flagged_visits.withColumn("is_human", F.col("is_human").eqNullSafe(True))


def filter_human_visits(
    visits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the visits classified as human, with the timing columns added."""
    return with_human_flag(visits, settings).filter("is_human").drop("is_human")
