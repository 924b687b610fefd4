"""Predict whether a visit that views an item goes on to download it or follow its outlink."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.times import partition_month
from shelfmeter.models.classification import fit_classifier, predicted_probability
from shelfmeter.operators.skew import salted_join
from shelfmeter.operators.usage import weighted_facts
from shelfmeter.periods import MONTH
from shelfmeter.traffic import Traffic
from shelfmeter.workspace import snapshot

_EXAMPLE_KEYS = [*MONTH, "idvisit", "identifier"]
_CLIENT_COLUMNS = ["referer_type", "config_device_type", "config_browser_name"]

# Smoothing strength: at this many views, an item's or visitor's own rate has the same weight as the global rate.
_PRIOR_VIEWS = 20


def predict_conversions(traffic: Traffic, test_start: date) -> DataFrame:
    """Return the `converted` label and predicted `probability` for each view from the month `test_start` onward.

    Expects cleaned traffic. The model is trained on the earlier months and uses only features known at the start
    of a visit: the site, the client, and the item's and visitor's conversion rates in those months.
    """
    facts = weighted_facts(
        traffic, visit_columns=["idvisitor", *_CLIENT_COLUMNS]
    ).filter(F.col("views") > 0)
    views = facts.groupBy(*_EXAMPLE_KEYS).agg(
        F.bool_or(F.col("conversions") > 0).alias("converted"),
        F.max(F.struct("idvisitor", *_CLIENT_COLUMNS)).alias("visit"),
    )
    examples = snapshot(
        views.select(
            *_EXAMPLE_KEYS,
            "converted",
            "visit.*",
            (partition_month() < test_start).alias("trains"),
        )
    )
    training = examples.filter("trains")
    global_rate = training.agg(F.avg(F.col("converted").cast("int"))).first()[0] or 0.0

    encoded = _with_target_encoding(
        examples, training, "identifier", "item_lift", global_rate
    )
    encoded = snapshot(
        _with_target_encoding(
            encoded, training, "idvisitor", "visitor_lift", global_rate
        )
    )
    model = fit_classifier(
        encoded.filter("trains"),
        "converted",
        ["item_lift", "visitor_lift"],
        ["idsite", *_CLIENT_COLUMNS],
    )
    scored = model.transform(encoded.filter(~F.col("trains")))
    return scored.select(
        *_EXAMPLE_KEYS, "converted", predicted_probability().alias("probability")
    )


def _with_target_encoding(
    examples: DataFrame,
    training: DataFrame,
    key: str,
    output_col: str,
    global_rate: float,
) -> DataFrame:
    """Add a leave-one-out target encoding: each key's smoothed training conversion rate minus the global rate."""
    key_stats = training.groupBy(key).agg(
        F.count("*").alias("tries"), F.count_if("converted").alias("successes")
    )
    trials = F.zeroifnull("tries") - F.col("trains").cast("int")
    successes = F.zeroifnull("successes") - (F.col("trains") & F.col("converted")).cast(
        "int"
    )
    lift = (successes - global_rate * trials) / (trials + _PRIOR_VIEWS)
    joined = salted_join(examples, key_stats, [key], "left", like=training)
    return joined.withColumn(output_col, lift).drop("tries", "successes")
