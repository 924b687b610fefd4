"""Test data builders. All visitors, URLs, requests and dump lines are synthetic; malformed ones are intentional."""

import json
import random
from datetime import datetime, timedelta
from itertools import count
from urllib.parse import urlencode

_event_ids = count(1)


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def date_partition_values(time: datetime) -> dict:
    return {"year": time.year, "month": time.month, "day": time.day}


def make_site(
    idsite=1, kind="R", country="AR", rule=0, regex=None, replacement=None, file=None
) -> dict:
    return {
        "idsite": idsite,
        "type": kind,
        "country_iso": country,
        "identifier_map_type": rule,
        "identifier_map_regex": regex,
        "identifier_map_replace": replacement,
        "identifier_map_filename": file,
    }


def make_visit(
    idvisit, start="2024-03-05 10:00", seconds=60, actions=1, country="ar", **overrides
) -> dict:
    """Build a visit row usable in both `log_visits` and `stored_visits`."""
    end = at(start) + timedelta(seconds=seconds)
    return {
        "idvisit": idvisit,
        "idsite": 1,
        "idvisitor": f"{idvisit:016x}",
        "visit_first_action_time": at(start),
        "visit_last_action_time": end,
        "visit_total_actions": actions,
        "location_country": country,
        **date_partition_values(end),
        **overrides,
    }


def make_event(
    idvisit, item="a", action_type=1, time="2024-03-05 10:00", **overrides
) -> dict:
    """Build an event row usable in both `log_events` and `stored_events`."""
    return {
        "idlink_va": next(_event_ids),
        "idvisit": idvisit,
        "idsite": 1,
        "server_time": at(time),
        "idaction_url": 1,
        "custom_var_v1": item,
        "custom_var_v6": item,
        "action_type": action_type,
        "action_url": "https://library.example/paper.pdf",
        **date_partition_values(at(time)),
        **overrides,
    }


PAGE_ACTIONS = [
    {"idaction": 1, "name": "library.example/paper", "type": 1, "url_prefix": 2}
]


def run(run_id, **overrides) -> dict:
    return {"run_id": run_id, "year": 2024, "dry_run": False, **overrides}


def lines(file_name: str, texts, step: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": 1 + index * step, "line": text}
        for index, text in enumerate(texts)
    ]


def make_request_url(item="a", **overrides) -> str:
    custom_variables = json.dumps({"1": ["oaipmhID", item], "3": ["countryID", "AR"]})
    defaults = {
        "idsite": 1,
        "_id": "00ff",
        "cdt": "2024-03-05 10:00:00",
        "url": "https://library.example/",
    }
    return "https://tracker.example/track?" + urlencode(
        {**defaults, "cvar": custom_variables, **overrides}
    )


_ITEMS = ["a", "a", "A", " a ", "b", "b.v1", "b.v22", "AÑO", "año", "c", "", None]
_ITEMS += ["oai:dnet:1", "oai:dnet:2", "𝒳", "ｘ"]
_URLS = [
    "x/a",
    "x/a.pdf",
    "x/b.pdf",
    "x/a.pdf.jpg",
    "x/a.pdf.JPG",
    "x/a.jpeg.png",
    "x.y/a.TXT?b.c/d#e",
    "",
    None,
]
_START_TIMES = [
    "2023-03-15 12:00",
    "2023-12-31 23:59",
    "2024-01-31 23:45",
    "2024-02-29 23:59:30",
    "2024-03-01 00:00",
    "2024-03-31 01:59:50",
    "2024-04-02 08:00",
    "2024-09-07 23:59:55",
    "2024-10-10 10:00",
    "2024-10-27 02:30",
]
_GAP_SECONDS = [0, 0, 0.5, 2, 30, 30.000001, 45, 1800, 1800.000001]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables, sampling from small value pools so that ties, collisions and boundary cases are common."""
    rng = random.Random(seed)
    url_type_pairs = [
        (url, action_type)
        for url in _URLS
        for action_type in (1, 1, 1, 2, 3, 3, 3, 10, None)
    ]
    actions = [
        {"idaction": n, "name": url, "type": action_type, "url_prefix": n % 3}
        for n, (url, action_type) in enumerate(url_type_pairs)
    ]
    visits, events = _generate_traffic(rng, actions)
    return {
        "log_visits": visits,
        "log_events": events,
        "log_actions": actions,
        "stored_visits": _generate_stored_visits(rng, visits),
        "stored_events": events + rng.choices(events, k=len(events) // 4),
        "visit_labels": [
            {"idvisit": row["idvisit"], "is_robot": rng.random() < 0.3}
            for row in visits[::3]
        ],
        "site_sources": [
            make_site(1),
            make_site(2, "L", None, 1, r"\.v(?P<number>\d+)$", r"$\g<number>"),
            make_site(3, "N", "", 2, file="maps/good.csv"),
            make_site(4, None, "br", None, regex="("),
            make_site(5, rule=1, regex="(a)", replacement=r"\2"),
            make_site(6, rule=2, file="maps/bad +%ñ.csv"),
            make_site(7, rule=2, file="\t"),
            make_site(8, rule=2, file="maps/absent.csv"),
        ],
        "batch_runs": [
            run(1, from_month=2, to_month=3, exclude_sites=[4, None], to_site=5),
            run(2, from_month=0, to_month=0, from_site=2, to_site=3),
            run(
                3,
                idsite=1,
                exclude_sites=[1],
                from_month=-5,
                to_month=2,
                from_day=29,
                to_day=40,
            ),
            run(4, run_date="2024-03-01", to_site=2),
            run(5, run_date="2023-02-29"),
            run(6, run_date="2024-3-1"),
            run(7, idsite=99),
            run(8, idsite=2, from_month=10, dry_run=True),
            run(9, from_month=5, to_month=3),
        ],
        "request_lines": _generate_request_files(rng),
        "map_lines": _MAP_LINES,
        "dump_lines": _DUMP_LINES,
    }


def _generate_traffic(
    rng: random.Random, actions: list[dict]
) -> tuple[list[dict], list[dict]]:
    visits, events = [], []
    for idvisit in range(2**33, 2**33 + 260):
        idsite = rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 5, 9])
        time = start = at(rng.choice(_START_TIMES))
        event_count = rng.choice([0, 1, 2, 4, 6, 12])
        for _ in range(event_count):
            action = rng.choice(actions)
            overrides = {
                "idsite": idsite if rng.random() < 0.97 else 1,
                "idaction_url": rng.choice([action["idaction"]] * 18 + [None, 999]),
                "action_url": action["name"],
                "custom_var_v2": rng.choice(["AR_1", "br_2", "ñu_3", "AR", "", None]),
                "custom_var_v1" if idsite in (2, 3, 4) else "custom_var_v6": "unused",
            }
            events.append(
                make_event(
                    idvisit, rng.choice(_ITEMS), action["type"], time, **overrides
                )
            )
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
        duration_seconds = rng.choice(
            [(time - start).total_seconds()] * 6 + [0, -5, 22, 22.5]
        )
        reported_action_count = rng.choice(
            [event_count] * 8 + [None, 0, 10, 11, 99, 100]
        )
        overrides = {
            "idsite": idsite,
            "idvisitor": rng.choice(["aa", "aa", "aa", "AA", "bb", f"{idvisit:x}"]),
            "referer_type": rng.choice([1, 2, None]),
            "config_device_type": rng.choice([0, None]),
        }
        if rng.random() < 0.95:
            country = rng.choice(["ar", "AR", "xx", "", None])
            visits.append(
                make_visit(
                    idvisit,
                    start,
                    duration_seconds,
                    reported_action_count,
                    country,
                    **overrides,
                )
            )
    for idlink_va, row in zip(
        rng.sample(range(2**34, 2**34 + 10**7), len(events)), events
    ):
        row["idlink_va"] = idlink_va
    return visits, events


def _generate_stored_visits(rng: random.Random, visits: list[dict]) -> list[dict]:
    monthly_partition_rows = [
        {**row, **date_partition_values(row["visit_first_action_time"]), "day": 1}
        for row in visits[::2]
    ]
    overrides = {"visit_total_actions": 1, "location_country": "es", "idvisitor": "cc"}
    conflicting_versions = [{**row, **overrides} for row in visits[::9]]
    return (
        visits
        + monthly_partition_rows
        + conflicting_versions
        + rng.choices(visits, k=20)
    )


def _generate_request_files(rng: random.Random) -> list[dict]:
    texts = []
    for _ in range(150):
        time = at(rng.choice(_START_TIMES[2:6])) + timedelta(
            seconds=rng.choice([0, 1, 1800, 3601, 5401])
        )
        action_params = rng.choice(
            [
                {},
                {},
                {"download": "d"},
                {"link": "l"},
                {"download": ""},
                {"url": "x/a.pdf.JPG"},
            ]
        )
        visitor_params = {
            "idsite": rng.choice([1, 1, 2, 9]),
            "_id": rng.choice(["00ff", "00aa", ""]),
        }
        texts.append(
            make_request_url(
                rng.choice(_ITEMS), cdt=str(time), **visitor_params, **action_params
            )
        )
    texts += [make_request_url(_id="robot", rand=index) for index in range(11)]
    texts += [
        "",
        " \t ",
        "# a comment",
        f" {texts[0]}\t",
        "?",
        "?idsite=1&idsite",
        make_request_url()[:-7],
    ]
    texts += [
        make_request_url() + suffix
        for suffix in ("&ua=%C3", "&ua=%EF%BF%BD", "&ua=%+1", "&ua=a=b?c", "&idsite=-1")
    ]
    rng.shuffle(texts)
    return (
        lines("in/1.log", texts[:130], step=5000)
        + lines("in/2.log.gz", texts[120:])
        + lines("in/3.log", [" "])
    )


_MAP_LINES = lines(
    "maps/good.csv",
    [
        "b,x",
        " b.v1\t, b ",
        "b,c",
        "c,c",
        "A,AÑO",
        "año,",
        ",a",
        "p,q",
        "q,r",
        "r,p",
        "o,p",
        "c,c",
    ],
    step=9000,
) + lines("maps/bad +%ñ.csv", ["a,b", "", "a,b,c", "k,l"])

_DUMP_LINES = lines(
    "dumps/1.sql",
    [
        "-- it's a comment (with an open quote);",
        r"INSERT INTO `t` VALUES (1,'1','first'),(2,NULL,'x'),(3,'3',NULL),(4,'4'),( 5 , '5' , 'a\'b\\' );",
        "(9,'outside','any statement');",
        "INSERT INTO `t` VALUES",
        "(6,'6','two",
        '(lines), "quoted"\'),',
        "(7,",
        "  7,' padded ')",
        ",(8,'2','');",
        "INSERT INTO `t` VALUES (10,'cut','by the next insert'),",
        "INSERT INTO `t` VALUES (11,'no','comma')",
        "(12,'between','tuples');",
        "INSERT INTO `t` VALUES (13,'cut','by the end'),",
    ],
    step=7000,
) + lines(
    "dumps/2.sql",
    [
        "(14,'continues','nothing');",
        "INSERT INTO `t` VALUES (1,'1','c'),(1,'1','last'),(1,'1','');",
    ],
)
