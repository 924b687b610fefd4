"""Inputs shared across queries."""

from pyspark.sql import SparkSession

from shelfmeter.operators.cleaning import clean
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.sources.tables import Tables
from shelfmeter.traffic import Traffic


def clean_traffic(spark: SparkSession, folder: str) -> Traffic:
    """Return the stored traffic with the default filters applied."""
    return clean(Tables(spark, folder).traffic())


def identifier_rules(spark: SparkSession, folder: str) -> IdentifierRules:
    """Load and validate the site registry's identifier rules and their map files."""
    tables = Tables(spark, folder)
    return IdentifierRules.load(tables.sites(), tables.read("map_lines"))
