"""Train a classifier on manually labelled visits to detect robots that the rule-based filter misses."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.functions.times import date_of, epoch_seconds, seconds_between
from shelfmeter.models.classification import (
    area_under_roc,
    fit_classifier,
    predicted_probability,
)
from shelfmeter.operators.robots import with_human_flag
from shelfmeter.settings import DOWNLOAD, DEFAULT_SETTINGS, VIEW, Settings
from shelfmeter.workspace import snapshot

log = logging.getLogger(__name__)

_CLIENT_COLUMNS = ["referer_type", "config_device_type", "config_browser_name"]
_NUMERIC_FEATURES = [
    "fails_rule",
    "log_actions",
    "log_events",
    "log_gap",
    "evenness",
    "view_share",
    "download_share",
]
_CATEGORICAL_FEATURES = [*_CLIENT_COLUMNS, "tempo"]


def visit_features(
    visits: DataFrame, events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one feature row per `idvisit` from its latest state and distinct events, with its `started` date."""
    state = F.struct(
        "visit_last_action_time", "visit_total_actions", "is_human", *_CLIENT_COLUMNS
    )
    latest_states = with_human_flag(visits, settings).groupBy("idvisit")
    latest_states = latest_states.agg(
        F.min(date_of("visit_first_action_time")).alias("started"),
        F.max(state).alias("state"),
    )

    distinct_events = events.select(
        "idlink_va", "idvisit", "server_time", "action_type"
    ).distinct()
    event_stats = distinct_events.groupBy("idvisit").agg(
        F.count("*").alias("events"),
        F.min("server_time").alias("first"),
        F.max("server_time").alias("last"),
        F.stddev_pop(epoch_seconds("server_time")).alias("scatter"),
        F.count_if(F.col("action_type") == VIEW).alias("views"),
        F.count_if(F.col("action_type") == DOWNLOAD).alias("downloads"),
    )
    return latest_states.join(event_stats, "idvisit", "left").select(
        "idvisit", "started", *_feature_columns()
    )


def _feature_columns() -> list[Column]:
    event_count = F.col("events").cast("double")
    mean_gap = F.try_divide(seconds_between("first", "last"), event_count - 1)
    # Robots send requests at regular intervals. Evenly spaced timestamps have exactly this standard deviation.
    uniform_stddev = mean_gap * F.sqrt((event_count * event_count - 1) / 12)
    irregularity = F.round(F.abs(F.try_divide("scatter", uniform_stddev) - 1), 3)
    numeric_features = {
        "fails_rule": (~F.col("state.is_human")).cast("double"),
        "log_actions": F.log1p(F.greatest("state.visit_total_actions", F.lit(0))),
        "log_events": F.log1p(event_count),
        "log_gap": F.log1p(mean_gap),
        "evenness": F.when(event_count > 2, F.exp(-20 * irregularity)),
        "view_share": F.col("views") / event_count,
        "download_share": F.col("downloads") / event_count,
    }
    categorical_features = {
        **{name: F.col(f"state.{name}") for name in _CLIENT_COLUMNS},
        "tempo": F.floor(F.log1p(mean_gap)),
    }
    return [
        *(
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in numeric_features.items()
        ),
        # A missing client attribute is informative, so encode null as its own category.
        *(
            F.coalesce(value.cast("string"), F.lit("none")).alias(name)
            for name, value in categorical_features.items()
        ),
    ]


def classify_visits(
    visits: DataFrame,
    events: DataFrame,
    labels: DataFrame,
    test_start: date,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a model, save it to `model_path`, and reload it to compute a `robot_score` for every visit.

    Labelled visits that started before `test_start` form the training set, and the later ones the test set.
    The test ROC AUC is logged for both the model and the rule-based filter.
    """
    split = F.when(F.col("is_robot").isNull(), "unlabelled").when(
        F.col("started") >= test_start, "test"
    )
    labelled = visit_features(visits, events, settings).join(labels, "idvisit", "left")
    examples = snapshot(labelled.withColumn("split", split.otherwise("train")))
    fit_classifier(
        examples.filter(F.col("split") == "train"),
        "is_robot",
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    ).save(model_path)

    scored = score_visits(examples, model_path)
    test_set = scored.filter(F.col("split") == "test")
    auc_scores = [
        area_under_roc(test_set, "is_robot", score_col)
        for score_col in ("robot_score", "fails_rule")
    ]
    log.info(
        "Area under the ROC curve on test visits: model %s, fixed rule %s", *auc_scores
    )
    return scored.select("idvisit", "split", "is_robot", "robot_score")


def score_visits(features: DataFrame, model_path: str) -> DataFrame:
    """Add a `robot_score` to the output of `visit_features` using a saved model."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns, predicted_probability().alias("robot_score")
    )
