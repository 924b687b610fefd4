"""Decode tracking requests, batch them for import, and aggregate usage directly from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmeter.frames import broadcast_if_small, sum_columns
from shelfmeter.functions.text import is_blank, strip
from shelfmeter.functions.times import date_parts, parse_time, time_bucket
from shelfmeter.functions.urls import (
    query_param_values,
    form_decode,
    is_asset,
    query_params,
)
from shelfmeter.operators.ordering import with_running_line_aggregates
from shelfmeter.operators.robots import filter_human_visits
from shelfmeter.operators.sessions import (
    VISIT_TIMEOUT_SECONDS,
    bucket_into_spans,
    assign_session_numbers,
    sessionize,
)
from shelfmeter.operators.usage import metric_flags
from shelfmeter.periods import MONTH
from shelfmeter.schemas import BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP_NTZ, schema
from shelfmeter.settings import DOWNLOAD, OUTLINK, DEFAULT_SETTINGS, VIEW, Settings
from shelfmeter.workspace import snapshot

DEFAULT_BATCH_SIZE = 100

# Map output columns to the tracking protocol's query parameter and custom variable names.
_TEXT_PARAMETERS = {
    "visitor_id": "_id",
    "url": "url",
    "action_name": "action_name",
    "referrer": "urlref",
    "user_agent": "ua",
    "client_ip": "cip",
}
_CUSTOM_VARIABLES = {
    "identifier": "oaipmhID",
    "repository_id": "repositoryID",
    "country": "countryID",
}
_OTHER_PARAMETERS = ("idsite", "cdt", "download", "link", "cvar")

DECODED_REQUESTS = schema(
    idsite=BIGINT,
    request_time=TIMESTAMP_NTZ,
    **dict.fromkeys(_TEXT_PARAMETERS, TEXT),
    action_type=INT,
    **dict.fromkeys(_CUSTOM_VARIABLES, TEXT),
    valid=BOOLEAN,
)

# Matches a JSON object of [name, value] string pairs. `from_json` alone would accept numbers and trailing text.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = rf'{_JSON_WHITESPACE}"(?:[^"\\]++|\\.)*+"{_JSON_WHITESPACE}'
_CUSTOM_VARIABLE_ENTRY = rf"{_JSON_STRING}:{_JSON_WHITESPACE}\[{_JSON_STRING},{_JSON_STRING}\]{_JSON_WHITESPACE}"
_CUSTOM_VARIABLES_PATTERN = rf"\A{_JSON_WHITESPACE}\{{{_CUSTOM_VARIABLE_ENTRY}(?:,{_CUSTOM_VARIABLE_ENTRY})*+\}}{_JSON_WHITESPACE}\z"

_VISITOR_KEY = ["idsite", "visitor_id"]
_VISIT_COLUMNS = {
    "session_no": "visit_no",
    "first_time": "visit_first_action_time",
    "last_time": "visit_last_action_time",
    "events": "visit_total_actions",
}


def request_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and trim surrounding whitespace from the rest."""
    return lines.filter(~is_blank("line")).withColumn("line", strip("line"))


def decode_requests(lines: DataFrame) -> DataFrame:
    """Parse each trimmed `line` and add the `DECODED_REQUESTS` columns. Supports streaming DataFrames.

    Missing, empty or undecodable values become null. A request is `valid` if it has a site, a timestamp and a URL.
    """
    parameters = {**_TEXT_PARAMETERS, **{name: name for name in _OTHER_PARAMETERS}}
    site_id = F.col("idsite")
    action_type = F.when(F.col("download").isNotNull(), DOWNLOAD).when(
        F.col("link").isNotNull(), OUTLINK
    )
    typed_columns = {
        "idsite": F.when(site_id.rlike(r"\A[0-9]{1,18}\z"), site_id.try_cast("bigint")),
        "request_time": parse_time(F.col("cdt")),
        "action_type": action_type.otherwise(VIEW),
        "cvar": _parse_custom_variables(F.col("cvar")),
    }
    return (
        lines.withColumn("_fields", query_params(F.col("line")))
        # The generator blocks predicate pushdown. Otherwise each pushed-down filter would parse the line again.
        .select(
            *lines.columns,
            F.inline(F.array(query_param_values(F.col("_fields"), parameters))),
        )
        .withColumns({column: form_decode(F.col(column)) for column in parameters})
        .withColumns(typed_columns)
        .withColumns(
            {
                column: _first_value(F.col("cvar"), name)
                for column, name in _CUSTOM_VARIABLES.items()
            }
        )
        .withColumn(
            "valid",
            site_id.isNotNull()
            & F.col("request_time").isNotNull()
            & F.col("url").isNotNull(),
        )
        .select(*lines.columns, *DECODED_REQUESTS.names)
    )


def _parse_custom_variables(text: Column) -> Column:
    return F.map_values(
        F.from_json(
            F.when(text.rlike(_CUSTOM_VARIABLES_PATTERN), text),
            "map<string, array<string>>",
        )
    )


def _first_value(pairs: Column, name: str) -> Column:
    return F.get(F.get(F.filter(pairs, lambda pair: pair[0] == name), 0), 1)


def batch_requests(lines: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Split each file's requests into ordered batches of up to `batch_size`, with a 1-based `batch_no`."""
    if (
        isinstance(batch_size, bool)
        or not isinstance(batch_size, int)
        or batch_size < 1
    ):
        raise ValueError(
            f"the batch size must be a positive integer, not {batch_size!r}"
        )
    indexed_lines = with_running_line_aggregates(
        request_lines(lines), totals={"earlier": F.lit(1)}
    )
    batch_no = F.call_function("div", F.col("earlier"), F.lit(batch_size)) + 1
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return indexed_lines.groupBy("file_name", batch_no.alias("batch_no")).agg(
        sorted_lines.alias("requests")
    )


def extract_visitor_requests(lines: DataFrame) -> DataFrame:
    """Deduplicate lines across all files, decode them, and return the valid requests that have a visitor ID."""
    decoded = decode_requests(request_lines(lines).select("line").distinct())
    return decoded.filter(F.col("valid") & F.col("visitor_id").isNotNull())


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Group `extract_visitor_requests` output into visits using the tracker's 30-minute inactivity timeout."""
    return sessionize(
        requests, _VISITOR_KEY, "request_time", VISIT_TIMEOUT_SECONDS
    ).withColumnsRenamed(_VISIT_COLUMNS)


def aggregate_request_usage(
    requests: DataFrame, sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate `extract_visitor_requests` output into monthly item usage, for human visits to registered sites."""
    hits = snapshot(
        requests.join(
            broadcast_if_small(sites.select("idsite")), "idsite", "left_semi"
        ).select(
            *_VISITOR_KEY,
            "request_time",
            "action_type",
            F.when(
                ~is_asset(F.col("url"), settings.asset_pattern), F.col("identifier")
            ).alias("identifier"),
        )
    )
    human_item_hits = (
        hits.filter(F.col("identifier").isNotNull())
        .withColumns(
            {
                "slot": time_bucket("request_time", VISIT_TIMEOUT_SECONDS),
                **date_parts("request_time"),
            }
        )
        .join(_human_time_buckets(hits, settings), [*_VISITOR_KEY, "slot"])
    )
    flags = metric_flags(
        human_item_hits, [*MONTH, "identifier", "visitor_id", "session_no"], settings
    )
    return flags.groupBy(*MONTH, "identifier").agg(*sum_columns(settings.metric_names))


def _human_time_buckets(hits: DataFrame, settings: Settings) -> DataFrame:
    """Return each visitor's time buckets that belong to a human visit, with that visit's `session_no`."""
    spans = bucket_into_spans(hits, _VISITOR_KEY, "request_time", VISIT_TIMEOUT_SECONDS)
    visit_window = Window.partitionBy(*_VISITOR_KEY, "session_no")
    enriched_spans = assign_session_numbers(
        spans, _VISITOR_KEY, VISIT_TIMEOUT_SECONDS
    ).withColumns(
        {
            "slot": time_bucket("first_time", VISIT_TIMEOUT_SECONDS),
            "visit_first_action_time": F.min("first_time").over(visit_window),
            "visit_last_action_time": F.max("last_time").over(visit_window),
            "visit_total_actions": F.sum("events").over(visit_window),
        }
    )
    return filter_human_visits(enriched_spans, settings).select(
        *_VISITOR_KEY, "slot", "session_no"
    )
