"""Pure-Python reference implementation for building the usage documents."""

import re
from collections import Counter, defaultdict
from datetime import date

import xxhash

METRICS = ("views", "outlinks", "downloads", "conversions")


def is_human(visit: dict) -> bool:
    actions = visit["visit_total_actions"]
    seconds = (
        visit["visit_last_action_time"] - visit["visit_first_action_time"]
    ).total_seconds()
    return actions is not None and (
        actions <= 10 or (actions < 100 and seconds > 2 * actions)
    )


def is_asset(url: str | None) -> bool:
    return bool(
        re.fullmatch(r"(.\.[a-z]{3}|\.jpeg)\.(jpg|png)", (url or "")[-9:].lower())
    )


def build_identifier_mapper(site: dict, map_lines: list[dict], use_maps: bool):
    """Return the site's identifier mapping function, or None if its rule is invalid."""
    mapping = {}
    if site["identifier_map_type"] == 1:
        rule = site["identifier_map_regex"], site["identifier_map_replace"]
        try:
            re.sub(*rule, "")
        except (re.error, TypeError, IndexError):
            return None
        return lambda raw: re.sub(*rule, raw)
    if site["identifier_map_type"] == 2:
        site_lines = [
            row
            for row in map_lines
            if row["file_name"] == site["identifier_map_filename"]
        ]
        pairs = [
            row["line"].split(",")
            for row in sorted(site_lines, key=lambda row: row["line_no"])
        ]
        if {len(pair) for pair in pairs} != {2}:
            return None
        mapping = {old.strip(): new.strip() for old, new in pairs if use_maps}
    return lambda raw: mapping.get(raw, raw.strip(" ").lower())


def get_latest_visits(visits: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        actions = row["visit_total_actions"]
        return (
            row["visit_last_action_time"],
            actions is not None,
            actions or 0,
            row["day"],
        )

    latest = {
        (row["idsite"], row["year"], row["month"], row["idvisit"]): row
        for row in sorted(visits, key=sort_key)
    }
    return list(latest.values())


def documents(
    visits,
    events,
    sites,
    map_lines,
    *,
    daily=False,
    use_maps=True,
    summed=False,
    carried=False,
) -> dict:
    """Return the expected usage documents as field tuples, keyed by document id."""

    def period_key(row: dict) -> tuple:
        return row["idsite"], row["year"], row["month"], row["day"] if daily else 1

    registry = {site["idsite"]: site for site in sites}
    mappers = {
        idsite: build_identifier_mapper(site, map_lines, use_maps)
        for idsite, site in registry.items()
    }
    countries = defaultdict(list)
    for visit in filter(is_human, visits):
        countries[period_key(visit), visit["idvisit"]].append(visit["location_country"])

    hits = defaultdict(list)
    variants = defaultdict(set)
    for event in events:
        if mapper := mappers.get(event["idsite"]):
            raw = event[
                (
                    "custom_var_v1"
                    if registry[event["idsite"]]["type"] == "R"
                    else "custom_var_v6"
                )
            ]
            if (
                raw is not None
                and not is_asset(event["action_url"])
                and countries[period_key(event), event["idvisit"]]
            ):
                hits[period_key(event), raw].append(event)
                variants[period_key(event), mapper(raw)].add(raw)

    result = {}
    for (period, mapped_id), raw_ids in variants.items():
        idsite, year, month, day = period
        primary = max(
            raw_ids,
            key=lambda raw: (
                raw != mapped_id,
                min(hit["idvisit"] for hit in hits[period, raw]),
                raw,
            ),
        )
        counts = defaultdict(Counter)
        for raw in raw_ids if summed else [primary]:
            for idvisit in {hit["idvisit"] for hit in hits[period, raw]}:
                actions = {
                    hit["action_type"]
                    for hit in hits[period, raw]
                    if hit["idvisit"] == idvisit
                }
                flags = (
                    1 in actions,
                    2 in actions,
                    3 in actions,
                    1 in actions and bool(actions & {2, 3}),
                )
                for country in countries[period, idvisit]:
                    counts[country].update(
                        name for name, flag in zip(METRICS, flags) if flag
                    )
        sorted_countries = sorted(
            counts, key=lambda country: (country is not None, country)
        )
        entries = [
            (country, *(counts[country][name] for name in METRICS))
            for country in sorted_countries
        ]
        totals = [sum(column) for column in list(zip(*entries))[1:]]
        item_hits = [
            hit
            for raw in (raw_ids if carried else [mapped_id])
            for hit in hits.get((period, raw), [])
        ]
        doc_id = xxhash.xxh64_hexdigest(
            f"{idsite}-{mapped_id}-{year}-{month}-{day}".encode()
        )
        dimensions = (
            doc_id,
            mapped_id,
            idsite,
            date(year, month, day),
            year,
            month,
            day,
            registry[idsite]["type"],
        )
        result[doc_id] = (
            *dimensions,
            _item_country(registry[idsite], item_hits),
            *totals,
            entries,
        )
    return result


def _item_country(site: dict, hits: list[dict]) -> str:
    if site["type"] != "L":
        return site["country_iso"] if hits and site["country_iso"] else "XX"
    hits_with_country = [hit for hit in hits if len(hit["custom_var_v2"] or "") > 2]
    latest = max(
        hits_with_country,
        key=lambda hit: (hit["server_time"], hit["idlink_va"]),
        default=None,
    )
    return latest["custom_var_v2"][:2] if latest else "XX"
