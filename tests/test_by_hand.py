"""Tests for report and audit queries on small synthetic datasets with hand-computed results.

Each case is named after its query and returns the input tables, expected rows and, optionally, the columns to compare.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count
from typing import NamedTuple

import pytest

from shelfmeter.queries.catalog import QUERIES
from tests.made_up import (
    PAGE_ACTIONS,
    at,
    make_event,
    lines,
    make_request_url,
    make_site,
    make_visit,
)
from tests.support import assert_rows_equal, write_tables

VIEW, OUTLINK, DOWNLOAD = 1, 2, 3
THUMBNAIL = "https://library.example/paper.pdf.jpg"
START = at("2024-03-05 10:00")
CASES = {}
_visit_ids = count(100)


class Case(NamedTuple):
    tables: dict
    expected: list[tuple]
    columns: str = "*"


def case(function):
    CASES[function.__name__] = function
    return function


def time_after_start(seconds: float):
    return START + timedelta(seconds=seconds)


def make_item_visits(
    item,
    *action_types,
    times=1,
    month="2024-03",
    idsite=1,
    record=None,
    **visit_columns,
) -> list[tuple]:
    """Build `times` (visit, events) pairs, each with one event per action type for the item."""
    time = f"{month}-05 10:00"
    return [
        (
            make_visit(idvisit, time, idsite=idsite, **visit_columns),
            [
                make_event(
                    idvisit,
                    item,
                    action_type,
                    time,
                    idsite=idsite,
                    custom_var_v2=record,
                )
                for action_type in action_types
            ],
        )
        for _, idvisit in zip(range(times), _visit_ids)
    ]


def make_stored_tables(
    *usage: list[tuple], sites=(make_site(),), **extra_tables
) -> dict:
    visits, events = zip(*(pair for pairs in usage for pair in pairs))
    return {
        "stored_visits": list(visits),
        "stored_events": sum(events, []),
        "site_sources": list(sites),
        **extra_tables,
    }


def make_single_site_tables(visits: list[dict], events: list[dict]) -> dict:
    return {
        "stored_visits": visits,
        "stored_events": events,
        "site_sources": [make_site()],
    }


@case
def top_items():
    usage = [make_item_visits(item, DOWNLOAD) for item in "abcdefghijk"] + [
        make_item_visits("K", VIEW),
        make_item_visits("z", DOWNLOAD, times=5),
    ]
    usage += [
        make_item_visits("", DOWNLOAD),
        make_item_visits("a", VIEW, month="2024-04"),
        make_item_visits("b", OUTLINK, month="2024-04"),
    ]
    remaining_rows = [
        (3, position, item, 1 / 16) for position, item in enumerate("kabcdefgh", 2)
    ]
    return Case(
        make_stored_tables(*usage),
        [(3, 1, "z", 5 / 16), *remaining_rows, (4, 1, "a", None)],
        "month position identifier download_share",
    )


@case
def trending_items():
    prior_usage = [
        make_item_visits("a", VIEW, times=2, month="2023-11"),
        make_item_visits("b", VIEW, month="2023-12"),
        make_item_visits("f", VIEW, times=9, month="2024-02"),
    ]
    usage = [make_item_visits(item, VIEW, times=3) for item in "abcf"] + [
        make_item_visits("e", VIEW, times=2)
    ]
    expected = [
        (2, 1, "f", 0, 9.0),
        (3, 1, "a", 0, 3.0),
        (3, 2, "c", 0, 3.0),
        (3, 3, "b", 1, 8 / 3),
    ]
    return Case(
        make_stored_tables(*prior_usage, *usage),
        expected,
        "month position identifier earlier_views rise",
    )


@case
def network_item_usage():
    usage = [
        make_item_visits("a", VIEW, DOWNLOAD),
        make_item_visits("A", VIEW, times=2, idsite=2),
        make_item_visits("a", VIEW, times=2, idsite=4),
        make_item_visits("", VIEW),
    ]
    return Case(
        make_stored_tables(
            *usage, sites=[make_site(1), make_site(2, "N"), make_site(4, None)]
        ),
        [(2024, "a", 3, 5, 0, 1, 1, 1, 2, 0, 2)],
    )


@case
def item_monthly_series():
    usage = [
        make_item_visits("a", DOWNLOAD, times=3, month="2023-12"),
        make_item_visits("a", DOWNLOAD, month="2024-02"),
        make_item_visits("b", VIEW),
    ]
    expected = [
        ("a", 12, 3, 3, 3.0),
        ("a", 1, 0, 3, 1.5),
        ("a", 2, 1, 4, 4 / 3),
        ("a", 3, 0, 4, 1 / 3),
        ("b", 3, 0, 0, 0.0),
    ]
    return Case(
        make_stored_tables(*usage),
        expected,
        "identifier month downloads total_downloads avg_downloads_3m",
    )


@case
def site_growth():
    usage = [
        make_item_visits("a", DOWNLOAD, times=2, month="2023-03"),
        make_item_visits("a", DOWNLOAD, times=3),
        make_item_visits("b", VIEW),
    ]
    usage += [
        make_item_visits("b", VIEW, month="2024-04"),
        make_item_visits("c", DOWNLOAD, month="2024-05"),
    ]
    expected = [
        (1, 2023, 3, 2, 1, 1, None, None),
        (1, 2024, 3, 3, 2, 1, None, 0.5),
        (1, 2024, 4, 0, 1, 0, -1.0, None),
        (1, 2024, 5, 1, 1, 1, None, None),
    ]
    return Case(make_stored_tables(*usage), expected)


@case
def usage_concentration():
    usage = [
        make_item_visits(item, DOWNLOAD, times=times)
        for item, times in {"a": 4, "b": 2, "c": 2}.items()
    ]
    expected = [(1, 2023, 1, 0, None, None, 0), (1, 2024, 4, 8, 24 / 64, 1, 2)]
    return Case(
        make_stored_tables(
            *usage,
            make_item_visits("d", VIEW),
            make_item_visits("a", VIEW, month="2023-01"),
        ),
        expected,
    )


@case
def country_flow_matrix():
    usage = [
        make_item_visits("a", DOWNLOAD, country=country)
        for country in ("ar", "AR", "br", "", None)
    ]
    usage.append(make_item_visits("b", VIEW, idsite=2, record="AR"))
    expected = [
        ("AR", "AR", 2, 0.4, True),
        ("AR", "BR", 1, 0.2, False),
        ("AR", "XX", 2, 0.4, None),
        ("XX", "AR", 0, None, None),
    ]
    columns = "item_country visitor_country downloads download_share domestic"
    return Case(
        make_stored_tables(*usage, sites=[make_site(1), make_site(2, "L")]),
        expected,
        columns,
    )


@case
def usage_rollup():
    april = "2024-04-01 00:00"
    tables = make_single_site_tables(
        [make_visit(1), make_visit(1, april), make_visit(2, idsite=2)],
        [make_event(1), make_event(1, time=april), make_event(2, idsite=2)],
    )
    periods = [
        ("all", None, None),
        ("year", 2024, None),
        ("month", 2024, 3),
        ("month", 2024, 4),
    ]
    visits_and_views = {
        ("network", None, None): [(2, 3), (2, 3), (2, 2), (1, 1)],
        ("level", "R", None): [(1, 2), (1, 2), (1, 1), (1, 1)],
        ("site", "R", 1): [(1, 2), (1, 2), (1, 1), (1, 1)],
        ("level", None, None): [(1, 1)] * 3,
        ("site", None, 2): [(1, 1)] * 3,
    }
    expected = [
        (scope, grain, level, idsite, year, month, visits, 1, views, 0, 0, 0)
        for (scope, level, idsite), metrics in visits_and_views.items()
        for (grain, year, month), (visits, views) in zip(periods, metrics)
    ]
    return Case(
        {**tables, "site_sources": [make_site(1), make_site(2, None)]}, expected
    )


@case
def referrer_usage():
    duplicated_usage = make_item_visits("a", VIEW, OUTLINK, referer_type=2) * 2
    expected = [
        (1, 2024, 2, None, 2, 3, 2, 0, 2, 2 / 3),
        (1, 2024, None, 1, 1, 0, 0, 1, 0, None),
    ]
    return Case(
        make_stored_tables(
            duplicated_usage,
            make_item_visits("a", VIEW, referer_type=2),
            make_item_visits("a", DOWNLOAD, config_device_type=1),
        ),
        expected,
    )


@case
def visitor_retention():
    visits = [
        make_visit(1, "2023-12-31 23:59:30", idvisitor="p"),
        make_visit(2, "2023-12-01", idvisitor="q"),
    ]
    visits += [
        make_visit(3, "2024-02-01", idvisitor="p"),
        make_visit(4, "2024-02-29", idvisitor="p"),
    ]
    visits += [
        make_visit(5, "2024-01-10", 22, 11, idvisitor="q"),
        make_visit(6, "2024-01-10", 23, 11, idvisitor="P"),
    ]
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    expected = [
        (1, december, 0, 2, 2, 1.0),
        (1, december, 2, 1, 2, 0.5),
        (1, january, 0, 1, 1, 1.0),
    ]
    return Case({"stored_visits": visits}, expected)


@case
def documents_country_report():
    usage = [
        make_item_visits("b", DOWNLOAD, month="2024-01"),
        make_item_visits("b", DOWNLOAD),
        make_item_visits("c", DOWNLOAD, times=2),
        make_item_visits("a", DOWNLOAD),
    ]
    usage += [
        make_item_visits("a", VIEW, country=None),
        make_item_visits("c", DOWNLOAD, month="2024-04"),
    ]
    expected = [(1, "ar", 3, 5, "b"), (1, None, 1, 0, None), (2, "ar", 1, 1, "c")]
    return Case(
        make_stored_tables(*usage),
        expected,
        "quarter visitor_country items downloads top_identifier",
    )


@case
def filter_funnel():
    visits = [
        make_visit(1),
        make_visit(1, actions=100),
        make_visit(2, actions=100),
        make_visit(3, month=4),
    ]
    events = [
        make_event(1, idsite=9),
        make_event(3),
        make_event(2, action_url=THUMBNAIL),
        make_event(1, None, action_url=THUMBNAIL),
    ]
    events += [
        make_event(1, None, 8),
        make_event(1, "a", None),
        *[make_event(1, "")] * 3,
    ]
    excluded = [
        (1, outcome, 1, 1 / 8)
        for outcome in ("no_visit", "robot", "asset", "no_identifier", "no_metric")
    ]
    expected = [*excluded, (1, "counted", 3, 3 / 8), (9, "unknown_site", 1, 1.0)]
    return Case(
        make_single_site_tables(visits, events), expected, "idsite outcome events share"
    )


@case
def extract_loss_audit():
    actions = [
        {"idaction": n, "name": name}
        for n, name in enumerate(["a.pdf.JPG", None, "a.pdf.jpg"], 1)
    ]
    visits = [make_visit(1), make_visit(2, idsite=2), make_visit(3, "2024-03-05 23:59")]
    events = [
        make_event(1, idaction_url=action) for action in (None, 9, 2, 3, 1, 1)
    ] + [make_event(2), make_event(3), make_event(4)]
    dropped = [
        (outcome, 1, 1)
        for outcome in (
            "no_action_id",
            "unknown_action",
            "null_name",
            "thumbnail",
            "other_day",
        )
    ]
    tables = {"log_actions": actions, "log_visits": visits, "log_events": events}
    return Case(
        tables,
        [*dropped, ("no_visit", 2, 2), ("usable", 2, 1)],
        "outcome events visits",
    )


@case
def repeated_load_inflation():
    events = [
        make_event(1, "a"),
        make_event(1, "b", DOWNLOAD),
        *[make_event(2, "a")] * 2,
    ]
    return Case(
        make_single_site_tables(
            [make_visit(1)] * 3 + [make_visit(2), make_visit(2, actions=100)], events
        ),
        [(1, 2024, 3, 7, 3, 4, 2, 3, 1, 1, 7 / 3)],
    )


@case
def orphaned_usage():
    visits = [
        make_visit(1),
        make_visit(2, month=4),
        make_visit(3, month=4, actions=100),
    ]
    events = [
        make_event(1),
        make_event(2, "a"),
        make_event(2, "b"),
        make_event(2, "b", DOWNLOAD),
        make_event(3),
        make_event(4),
        make_event(5),
    ]
    expected = [
        ("human_elsewhere", 1, 2, 1),
        ("robot_elsewhere", 1, 1, 0),
        ("never_stored", 2, 2, 0),
    ]
    return Case(
        make_single_site_tables(visits, events),
        expected,
        "cause visits views conversions",
    )


@case
def day_month_reconcile():
    end_of_day = "2024-03-05 23:59:59"
    actions = [*PAGE_ACTIONS, {"idaction": 2, "name": "paper.pdf", "type": DOWNLOAD}]
    events = [
        make_event(1, time=end_of_day),
        make_event(1, time="2024-03-06", idaction_url=2),
        make_event(2, "b"),
    ]
    logs = {
        "log_visits": [make_visit(1, end_of_day), make_visit(2)],
        "log_events": events,
        "log_actions": actions,
    }
    return Case(
        {**logs, "site_sources": [make_site()]},
        [(1, 2024, 3, "a", 1, 0, 0, 0, 1, 1, 1, 0)],
    )


@case
def load_gap_report():
    events = [
        make_event(1, time=day) for day in ("2024-02-27", "2024-03-01", "2024-03-02")
    ] + [make_event(1, time="2024-03-03", idsite=2)]
    visits = [
        *[make_visit(2, "2024-02-27 23:59")] * 2,
        make_visit(3, "2024-02-29 23:59"),
        make_visit(4, "2024-02-28", idsite=2),
    ]
    expected = [
        (1, date(2024, 2, 28), date(2024, 2, 29), 2, False, 1),
        (1, date(2024, 3, 3), date(2024, 3, 3), 1, True, 0),
    ]
    return Case(make_single_site_tables(visits, events), expected)


@case
def late_arrival_profile():
    days = (
        ["2024-03-05"] * 5
        + ["2099-01-01"]
        + ["2024-03-05"] * 34
        + ["2024-03-06"] * 58
        + ["2024-03-03"]
    )
    events = [make_event(1, time=day) for day in days] + [
        make_event(1, time="2024-03-05", idlink_va=2**60)
    ]
    return Case(
        {"log_events": events[::-1]},
        [(1, 0, 98, 0.98), (1, 1, 1, 0.99), (1, 3, 1, 1.0)],
    )


@case
def visit_log_consistency():
    visits = [
        make_visit(1, seconds=0),
        make_visit(2),
        make_visit(3, actions=None),
        make_visit(4, seconds=0, actions=2),
    ]
    events = [
        make_event(1),
        make_event(3),
        make_event(4),
        make_event(4, idsite=2),
        make_event(5),
    ]
    expected = [
        (2, "no_events", 1, 0),
        (3, "count_mismatch", None, 1),
        (3, "time_mismatch", None, 1),
    ]
    return Case(
        {"log_visits": visits, "log_events": events},
        [*expected, (4, "site_mismatch", 2, 2), (5, "no_visit_row", None, 1)],
    )


@case
def asset_suffix_audit():
    urls = [
        "x/a.PDF",
        "x/a.PDF",
        "x/b.pdf?c.d/e",
        "x/a.pdf.JPG",
        "x/a.pdf.jpg#top",
        "x.y/readme",
        None,
    ]
    events = [
        make_event(1, action_type=DOWNLOAD, action_url=url) for url in urls
    ] * 2 + [make_event(1)]
    return Case(
        {"stored_events": events},
        [
            (1, "pdf", 3, 2, 0),
            (1, "jpg", 2, 2, 1),
            (1, "", 1, 1, 0),
            (1, None, 1, 0, 0),
        ],
    )


@case
def robot_threshold_sweep():
    usage = [
        make_item_visits("a", VIEW, actions=10, seconds=0),
        make_item_visits("a", DOWNLOAD, actions=50, seconds=100),
        make_item_visits("a", VIEW, actions=None),
    ]
    expected = [
        (
            free_actions,
            action_limit,
            min_seconds,
            int(free_actions >= 10),
            int(action_limit > 50 and min_seconds < 2),
        )
        for free_actions in (5, 10, 20)
        for action_limit in (50, 100, 200)
        for min_seconds in (1, 2, 5)
    ]
    return Case(
        make_stored_tables(*usage),
        expected,
        "free_actions action_limit min_seconds views downloads",
    )


@case
def daily_volume_anomalies():
    daily_counts_by_site = {
        1: [4] * 28 + [10, 11, 1, 0, 4],
        2: [2, 6] * 14 + [17],
        3: [1] * 27 + [50],
    }
    events = [
        make_event(1, time=at("2024-02-01") + timedelta(day_offset), idsite=idsite)
        for idsite, counts in daily_counts_by_site.items()
        for day_offset, event_count in enumerate(counts)
        for _ in range(event_count)
    ]
    expected = [
        (1, date(2024, 3, 1), 11, 4.0, 0.0, 7.0, "spike"),
        (1, date(2024, 3, 3), 0, 4.0, 0.0, -4.0, "drop"),
        (2, date(2024, 2, 29), 17, 4.0, 2.0, 6.5, "spike"),
    ]
    return Case({"stored_events": events + events[:9]}, expected)


@case
def inflated_download_items():
    visitors_by_item = {"most": "pppqq", "half": "pppqqr", "few": "pp"}
    usage = [
        make_item_visits(item, DOWNLOAD, idvisitor=visitor) * 2
        for item, visitors in visitors_by_item.items()
        for visitor in visitors
    ]
    return Case(
        make_stored_tables(*usage, make_item_visits("most", VIEW, times=3)),
        [(1, 2024, "most", 5, "p", 3, 0.6)],
    )


@case
def view_to_download_delay():
    events = [
        make_event(1, item, VIEW, time_after_start(seconds))
        for item in "abcde"
        for seconds in (10, 20)
    ]
    downloads = [
        ("a", 10),
        ("b", 9),
        ("b", 12.5),
        ("b", 99),
        ("c", 40),
        ("d", 70),
        ("e", 9),
        ("f", 50),
    ]
    events += [
        make_event(1, item, DOWNLOAD, time_after_start(seconds))
        for item, seconds in downloads
    ] + [make_event(2, time="2024-04-01")]
    return Case(
        make_single_site_tables([make_visit(1), make_visit(2, "2024-04-01")], events),
        [(1, 2024, 3, 5, 4, 2.5, 60.0), (1, 2024, 4, 1, 0, None, None)],
    )


@case
def double_click_usage():
    events = [
        make_event(1, time=time_after_start(seconds))
        for seconds in (0, 0, 30, 60, 90.000001)
    ] * 2
    events += [
        make_event(2),
        make_event(1, action_type=DOWNLOAD),
        make_event(1, action_type=8),
    ]
    return Case(
        make_single_site_tables([make_visit(1), make_visit(2)], events),
        [(VIEW, 6, 3, 2), (DOWNLOAD, 1, 1, 1)],
        "action_type hits counted_hits visits",
    )


@case
def item_navigation_rank():
    """The only edge is a -> b, so b and c are dangling nodes. Both a and c score 0.05 + 0.85 * (1 - a) / 3, converging to 20/77."""
    events = [
        make_event(1, item, time=time_after_start(seconds))
        for seconds, item in enumerate(["a", "a", "", "b"])
    ] + [make_event(2, "c")]
    return Case(
        make_single_site_tables([make_visit(1), make_visit(2)], events),
        [(1, "a", 20 / 77), (1, "b", 37 / 77), (1, "c", 20 / 77)],
    )


@case
def usage_by_dump_record():
    dump = lines(
        "1.sql",
        ["INSERT INTO `t` VALUES (1,'1','old'),(2,'1','r'),(3,'1',''),(4,'2','r');"],
    )
    usage = [
        make_item_visits(item, VIEW)
        for item in (
            "oai:dnet:1",
            "oai:dnet:2",
            "oai:dnet:2",
            "oai:dnet:3",
            "OAI:DNET:1",
        )
    ]
    return Case(
        make_stored_tables(*usage, dump_lines=dump),
        [("r", True, 2, 3), ("oai:dnet:3", False, 1, 1)],
        "record mapped identifiers views",
    )


def make_mapped_item_tables() -> dict:
    """Build tables for a regional portal whose map file maps x and y to n and has no entry for n or Z."""
    usage = [
        make_item_visits("x", VIEW, times=2, record="BR_1"),
        make_item_visits("y", VIEW, record="CL_1"),
        make_item_visits("n", VIEW, times=4),
        make_item_visits("Z", DOWNLOAD),
    ]
    entries = lines("m", ["x,n", "y,n", "same,same", "unused,u", "x,n"])
    return make_stored_tables(
        *usage,
        make_item_visits("same", VIEW),
        sites=[make_site(kind="L", rule=2, file="m")],
        map_lines=entries,
    )


@case
def map_file_gaps():
    return Case(
        make_mapped_item_tables(),
        [("m", 1, "n", 1, 4, 0, 0, 0), ("m", 1, "Z", 1, 0, 0, 1, 0)],
    )


@case
def identifier_collisions():
    expected = [
        ("n", "n", 3, False, 4),
        ("x", "n", 3, False, 2),
        ("y", "n", 3, True, 1),
    ]
    return Case(
        make_mapped_item_tables(),
        expected,
        "identifier new_identifier group_size wins views",
    )


@case
def usage_remapped_sum():
    expected = [("n", 3, "CL", 7), ("z", 1, "XX", 0), ("same", 1, "XX", 1)]
    return Case(
        make_mapped_item_tables(), expected, "identifier raw_identifiers country views"
    )


@case
def remap_counters():
    return Case(make_mapped_item_tables(), [(1, 2024, 3, 5, 3, 3, 4, 3)])


@case
def requests_to_visits():
    timestamps = ["2024-03-05 23:45:00", "2024-03-06 00:15:00", "2024-03-06 00:45:01"]
    first, second, third = (make_request_url(cdt=timestamp) for timestamp in timestamps)
    log_lines = lines("1.log", [third, first, make_request_url(_id="")]) + lines(
        "2.log", [second, f" {first}"]
    )
    return Case(
        {"request_lines": log_lines},
        [
            (1, "00ff", 1, at(timestamps[0]), at(timestamps[1]), 2),
            (1, "00ff", 2, at(timestamps[2]), at(timestamps[2]), 1),
        ],
    )


@case
def requests_to_usage():
    urls = [
        make_request_url(),
        make_request_url(download="d"),
        make_request_url("b", url=THUMBNAIL),
        make_request_url(idsite=9),
    ]
    urls += [
        make_request_url(_id=visitor, rand=i)
        for visitor, request_count in (("quick", 10), ("robot", 11))
        for i in range(request_count)
    ]
    urls += [
        make_request_url(cdt="2024-03-31 23:59:59"),
        make_request_url(cdt="2024-04-01 00:00:00", link="l"),
    ]
    expected = [(1, 2024, 3, "a", 3, 0, 1, 1), (1, 2024, 4, "a", 0, 1, 0, 0)]
    return Case(
        {"request_lines": lines("1.log", urls), "site_sources": [make_site()]}, expected
    )


@case
def robot_visitor_purge():
    """Visitor p has two robot labels and one human label, so its unlabelled visit is purged too. The labels for q are tied."""
    visits = [
        make_visit(idvisit, idvisitor=visitor)
        for idvisit, visitor in enumerate("pppqq", 1)
    ] + [make_visit(6, "2024-04-01", idvisitor="p")]
    events = [
        *[make_event(1, "a")] * 2,
        make_event(3, "b"),
        make_event(4, "a"),
        make_event(5, "c"),
        make_event(6, time="2024-04-01"),
    ]
    labels = [
        {"idvisit": idvisit, "is_robot": idvisit in (1, 2, 4)}
        for idvisit in range(1, 6)
    ]
    expected = [
        (1, 2024, 3, 3, 4, 3, 2, 1, 1, 2, 4, 0, 0, 0),
        (1, 2024, 4, 1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0),
    ]
    return Case(
        {
            **make_single_site_tables(visits + visits[3:4] * 2, events),
            "visit_labels": labels,
        },
        expected,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    """Run the selected cases concurrently in separate Spark sessions and yield their futures by name."""

    def run_case(name: str, data_dir: str, query_case: Case) -> None:
        assert_rows_equal(
            QUERIES[name](spark.newSession(), data_dir).select(
                query_case.columns.split()
            ),
            query_case.expected,
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(5), {}
    for name in names:
        query_case = CASES[name]()
        futures[name] = pool.submit(
            run_case,
            name,
            write_tables(tmp_path_factory.mktemp(name), **query_case.tables),
            query_case,
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(comparisons, name):
    comparisons[name].result()
