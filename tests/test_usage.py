import re

from pyspark.sql import functions as F

from shelfmeter import MONTH, YEAR, Selection
from shelfmeter.operators.cleaning import clean, drop_repeated_visits, drop_robots
from shelfmeter.operators.identifiers import IdentifierRules
from shelfmeter.operators.usage import item_countries, usage_counts
from shelfmeter.plans.diagnostics import event_volume, item_statistics, volume_table
from shelfmeter.queries.inputs import identifier_rules
from shelfmeter.settings import DEFAULT_SETTINGS
from tests.made_up import make_event, lines, make_site, make_visit
from tests.support import make_df, collect_sorted_rows


def test_metrics_count_visits_not_hits(tables):
    actions_by_item = {
        "twice": [1, 1, 3],
        "download": [3],
        "reversed": [2, 1],
        "search": [8],
        "": [1],
        None: [1],
    }
    events = [
        make_event(1, item, action_type)
        for item, action_types in actions_by_item.items()
        for action_type in action_types
    ]
    traffic = tables(
        stored_visits=[make_visit(1)], stored_events=events, site_sources=[make_site()]
    ).traffic()
    assert collect_sorted_rows(
        usage_counts(clean(traffic)), "identifier", *DEFAULT_SETTINGS.metric_names
    ) == [
        ("", 1, 0, 0, 0),
        ("download", 0, 0, 1, 0),
        ("reversed", 1, 1, 0, 1),
        ("search", 0, 0, 0, 0),
        ("twice", 1, 0, 1, 1),
    ]


def test_filters_apply_in_the_order_given(tables):
    visit_snapshots = [
        make_visit(1, actions=2),
        make_visit(1, actions=2),
        make_visit(1, seconds=90, actions=500),
    ]
    traffic = tables(
        stored_visits=visit_snapshots,
        stored_events=[make_event(1)],
        site_sources=[make_site()],
    ).traffic()

    def count_views(*filters) -> list:
        return collect_sorted_rows(
            usage_counts(clean(traffic, filters=filters)), "views"
        )

    assert (count_views(), count_views(drop_robots)) == ([(3,)], [(2,)])
    assert (
        count_views(drop_robots, drop_repeated_visits),
        count_views(drop_repeated_visits, drop_robots),
    ) == ([(1,)], [])


def test_regional_item_uses_latest_event_with_valid_country(tables):
    custom_var_by_time = {"10:01": "BR_2", "10:00": "AR_1", "10:02": "CL", "10:03": ""}
    events = [
        make_event(1, time=f"2024-03-05 {event_time}", custom_var_v2=value)
        for event_time, value in custom_var_by_time.items()
    ]
    traffic = tables(
        stored_visits=[make_visit(1)],
        stored_events=events,
        site_sources=[make_site(kind="L")],
    ).traffic()
    assert collect_sorted_rows(
        item_countries(clean(traffic)), "country", "countries_seen"
    ) == [("BR", 2)]


def test_regex_rules_match_python_semantics_inside_and_outside_jvm(spark, tables):
    regexes = {
        1: (r"^oai:([^:]+):(\d+)$", r"oai:\1/\2"),
        2: (r"(?i)(?<=:)(A)\.", r"\1\n"),
        3: ("", "-"),
    }
    data = tables(
        site_sources=[
            make_site(idsite, rule=1, regex=rule[0], replacement=rule[1])
            for idsite, rule in regexes.items()
        ]
    )
    raw_df = make_df(
        spark,
        "idsite long, identifier string",
        [(idsite, "oai:a.B:123") for idsite in regexes],
    )
    remapped_df = identifier_rules(spark, data.folder).apply(raw_df)
    assert collect_sorted_rows(remapped_df, "idsite", "new_identifier") == [
        (idsite, re.sub(*regexes[idsite], "oai:a.B:123")) for idsite in regexes
    ]


def test_identifier_rules_accept_custom_normalizer(spark, tables):
    data = tables(
        site_sources=[make_site(rule=2, file="m")], map_lines=lines("m", ["a,b", "b,c"])
    )
    rules = IdentifierRules.load(
        data.sites(), data.read("map_lines"), normalize=F.upper
    )
    remapped_df = rules.apply(
        make_df(spark, "idsite long, identifier string", [(1, "a"), (1, "x")])
    )
    assert collect_sorted_rows(remapped_df) == [
        (1, "a", "b", "file"),
        (1, "x", "X", "normalized"),
    ]


def test_item_statistics_by_raw_and_remapped_identifier(spark, tables, caplog):
    april = "2024-04-01 00:00"
    data = tables(
        stored_visits=[make_visit(1), make_visit(1, april), make_visit(2)],
        stored_events=[
            make_event(1, "a"),
            make_event(1, "a", time=april),
            make_event(2, "A"),
        ],
        site_sources=[make_site()],
    )

    def get_item_views(identifier: str, **kwargs) -> list:
        statistics_df = item_statistics(
            data.archive(), data.sites(), identifier, Selection([1], 2024), **kwargs
        )
        return collect_sorted_rows(statistics_df, "month", "views")

    assert get_item_views("a", grains=[YEAR, MONTH]) == [(None, 2), (3, 1), (4, 1)]
    assert get_item_views("a", rules=identifier_rules(spark, data.folder)) == [
        (None, 3)
    ]
    assert "No statistics" not in caplog.text
    assert (
        get_item_views("b") == []
        and "No statistics for the identifier 'b'" in caplog.text
    )


def test_event_volume_is_saved_per_month_and_logs_unregistered_sites(
    spark, tables, tmp_path, caplog
):
    events = [
        make_event(1),
        make_event(1),
        make_event(2, time="2024-04-02"),
        make_event(3, idsite=9),
    ]
    data = tables(stored_events=events, site_sources=[make_site()])
    output_table = volume_table(spark, str(tmp_path))
    for month in (3, 4, 4):
        event_volume(
            data.archive(), data.sites(), Selection([1, 9], 2024, month), output_table
        )
    assert collect_sorted_rows(output_table.read()) == [
        (1, 2024, 3, 2, 16),
        (1, 2024, 4, 1, 8),
    ]
    assert "Site 9 is not registered" in caplog.text
