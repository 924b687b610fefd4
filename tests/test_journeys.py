"""Tests for visitor journey reports and COUNTER metrics, with hand-computed expected values."""

from shelfmeter.analytics import journeys
from shelfmeter.analytics.counter import counter_metrics
from shelfmeter.operators.cleaning import clean
from shelfmeter.settings import DOWNLOAD, OUTLINK, SITE_SEARCH, VIEW
from tests.made_up import make_event, make_site, make_visit
from tests.support import collect_sorted_rows


def make_hit(
    time_of_day: str,
    action_type: int,
    url: str | None = "x/a",
    idvisit: int = 1,
    item: str | None = "a",
) -> dict:
    return make_event(
        idvisit, item, action_type, f"2024-03-05 {time_of_day}", action_url=url
    )


def clean_test_events(tables, events: list[dict]):
    visits = [make_visit(1), make_visit(1), make_visit(2), make_visit(3, actions=500)]
    return clean(
        tables(
            stored_visits=visits, stored_events=events * 2, site_sources=[make_site()]
        ).traffic()
    )


def test_download_is_attributed_to_latest_search_in_same_visit(tables):
    events = [
        make_hit("09:00", DOWNLOAD),
        make_hit("09:01", SITE_SEARCH, "Cats ", item=None),
        make_hit("09:02", SITE_SEARCH, "dogs"),
        make_hit("09:02", DOWNLOAD),
        make_hit("09:03", SITE_SEARCH, None),
        make_hit("12:00", DOWNLOAD),
        make_hit("12:01", SITE_SEARCH, "cats"),
        make_hit("12:02", DOWNLOAD, idvisit=2),
        make_hit("12:03", SITE_SEARCH, "robots", idvisit=3),
    ]
    report_df = journeys.search_terms(clean_test_events(tables, events))
    assert collect_sorted_rows(
        report_df, "term", "searches", "fruitful", "downloads"
    ) == [("cats", 2, 0, 0), ("dogs", 1, 1, 2)]


def test_visit_returning_to_entry_item_is_not_a_bounce(tables):
    events = [
        make_hit("09:00", VIEW),
        make_hit("09:01", VIEW, item="b"),
        make_hit("09:02", VIEW),
        make_hit("09:00", VIEW, idvisit=2),
    ]
    report_df = journeys.entrances_and_exits(clean_test_events(tables, events))
    assert collect_sorted_rows(
        report_df, "identifier", "entrances", "exits", "bounces"
    ) == [("a", 2, 2, 1)]


def test_outlinks_are_grouped_by_host_regardless_of_url_format(tables):
    urls = [
        "https://Journal.example:8443/1",
        "journal.example/2?from=//x",
        "//me@journal.example",
        None,
    ]
    events = [
        make_hit("09:00", OUTLINK, url, item=str(i)) for i, url in enumerate(urls)
    ]
    report_df = journeys.outlink_hosts(clean_test_events(tables, events))
    assert collect_sorted_rows(report_df, "host", "visits", "items") == [
        (None, 1, 1),
        ("journal.example", 1, 3),
    ]


def test_counter_keeps_last_hit_of_double_click_and_counts_hourly_sessions(tables):
    events = [
        make_hit("09:59:00", VIEW),
        make_hit("09:59:40", DOWNLOAD, "x/a.pdf"),
        make_hit("10:00:10", DOWNLOAD, "x/a.pdf"),
        make_hit("10:00:11", DOWNLOAD, "x/appendix.pdf"),
    ]
    assert collect_sorted_rows(counter_metrics(clean_test_events(tables, events))) == [
        (1, 2024, 3, "a", 3, 2, 2, 1)
    ]
