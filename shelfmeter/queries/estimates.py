"""Approximate queries and ML models, validated by error bounds or holdout scores rather than SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmeter.analytics import sketches
from shelfmeter.functions.times import partition_month
from shelfmeter.models.conversions import predict_conversions
from shelfmeter.models.forecast import backtest_forecast
from shelfmeter.models.recommendations import recommend_items
from shelfmeter.models.robots import classify_visits
from shelfmeter.models.segments import segment_visits, build_visit_profiles
from shelfmeter.operators.cleaning import identify_items
from shelfmeter.operators.robots import filter_human_visits
from shelfmeter.operators.usage import used_item_facts
from shelfmeter.queries.inputs import clean_traffic
from shelfmeter.sources.tables import Tables
from shelfmeter.workspace import create_scratch_folder

# Default train/test split: models are trained on traffic before this date and evaluated on the rest.
TEST_FROM = date(2024, 9, 1)


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique human visitors per site-month, site-year and year to within 5% from stored monthly sketches."""
    sketch_table = sketches.visitor_sketch_table(
        spark, create_scratch_folder(spark, "sketches")
    )
    sketch_table.append(
        sketches.build_visitor_sketches(
            filter_human_visits(Tables(spark, folder).read("stored_visits"))
        )
    )
    return sketches.estimate_unique_visitors(sketch_table.read())


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-site quantiles of visit size, duration and time per action, for tuning the robot thresholds."""
    return sketches.visit_quantiles(Tables(spark, folder).read("stored_visits"))


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: raw identifiers that account for at least 0.1% of the network's unfiltered events."""
    tables = Tables(spark, folder)
    return sketches.find_frequent_items(
        identify_items(tables.read("stored_events"), tables.sites())
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the human visitors shared by each pair of sites, to within 3% of their combined audience."""
    return sketches.estimate_audience_overlap(
        filter_human_visits(Tables(spark, folder).read("stored_visits"))
    )


def robot_classifier(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each stored visit's robot probability with a classifier trained on the manual labels."""
    inputs = map(
        Tables(spark, folder).read, ["stored_visits", "stored_events", "visit_labels"]
    )
    return classify_visits(
        *inputs, test_from, f"{create_scratch_folder(spark, 'robots')}/model"
    )


def visit_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster logged visits into five behavioral segments by size, duration and mix of actions."""
    tables = Tables(spark, folder)
    return segment_visits(
        build_visit_profiles(tables.read("log_events"), tables.read("log_actions"))
    )


def item_recommendations(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Recommend ten unseen items to each visitor with a model trained on human usage."""
    interactions = used_item_facts(
        clean_traffic(spark, folder), visit_columns=["idvisitor"]
    )
    return recommend_items(interactions.filter(partition_month() < test_from))


def site_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each site's daily visit forecast against a naive baseline and actuals for the latest four weeks."""
    return backtest_forecast(Tables(spark, folder).read("stored_events"))


def conversion_propensity(
    spark: SparkSession, folder: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict, for each view, the probability that the visit also downloads the item or follows its outlink."""
    return predict_conversions(clean_traffic(spark, folder), test_from)
