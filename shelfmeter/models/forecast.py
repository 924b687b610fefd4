"""Forecast each site's daily visits."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.frames import sum_if
from shelfmeter.functions.times import date_of
from shelfmeter.workspace import snapshot

HORIZON_DAYS = 28

# A site's level is an exponentially weighted mean with a half-life of three weeks.
_DAILY_DECAY = 0.5 ** (1 / 21)


def daily_visits(events: DataFrame) -> DataFrame:
    """Count distinct visits per site and `event_date` as `volume`."""
    by_site_and_date = events.groupBy(
        "idsite", date_of("server_time").alias("event_date")
    )
    return by_site_and_date.agg(F.count_distinct("idvisit").alias("volume"))


def forecast_visits(
    volumes: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each site's `forecast` for `horizon_days` days from `start`, based on its earlier `daily_visits`.

    The expected volume is the site's recent level times a weekday factor. Most sites have too little traffic to
    estimate weekly seasonality, so the factors use network-wide medians, which are robust to spikes and outages.
    The forecast is the median of a Poisson distribution with that mean, which minimizes absolute error.
    `baseline` is the site's unweighted mean over the `horizon_days` days before `start`.
    """
    history = volumes.filter(F.col("event_date") < start).withColumn(
        "age", F.datediff(F.lit(start), "event_date") - 1
    )
    age = F.col("age")
    weekday = F.dayofweek("event_date").alias("weekday")
    # Sum the weights of all dates since the site first appeared, including dates with no row.
    total_weight = (1 - F.pow(_DAILY_DECAY, F.max(age) + 1)) / (1 - _DAILY_DECAY)
    levels = history.groupBy("idsite").agg(
        (F.sum(F.col("volume") * F.pow(_DAILY_DECAY, age)) / total_weight).alias(
            "level"
        ),
        (sum_if(age < horizon_days, "volume") / horizon_days).alias("baseline"),
    )
    network_volumes = history.groupBy("event_date").agg(F.sum("volume").alias("volume"))
    weekday_medians = network_volumes.groupBy(weekday).agg(
        F.median("volume").alias("typical")
    )
    seasonality = weekday_medians.withColumn(
        "factor", F.col("typical") / weekday_medians.agg(F.avg("typical")).scalar()
    )

    dates = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(days=horizon_days - 1)))
    )
    future = (
        levels.withColumn("event_date", dates)
        .select("*", weekday)
        .join(seasonality, "weekday", "left")
    )
    poisson_median = F.floor(
        F.col("level") * F.coalesce("factor", F.lit(1.0)) + 1 / 3
    ).cast("double")
    return future.select(
        "idsite", "event_date", "baseline", poisson_median.alias("forecast")
    )


def backtest_forecast(events: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last `horizon_days` days of `events` and return their forecasts with the `actual` volumes."""
    volumes = snapshot(daily_visits(events))
    last_date = volumes.agg(F.coalesce(F.max("event_date"), F.current_date())).first()[
        0
    ]
    forecasts = forecast_visits(
        volumes, last_date - timedelta(days=horizon_days - 1), horizon_days
    )
    with_actuals = forecasts.join(volumes, ["idsite", "event_date"], "left")
    return with_actuals.select(
        "idsite",
        "event_date",
        F.zeroifnull("volume").alias("actual"),
        "baseline",
        "forecast",
    )
