"""Remap raw item identifiers using each site's rule: normalization, a regex or a map file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmeter.frames import (
    group_by_hashed_keys,
    join_on_hashed_keys,
    local_frame,
    union_all,
)
from shelfmeter.functions.patterns import is_valid_rule, to_jvm_rule, python_replace
from shelfmeter.functions.text import WHITE_SPACE, normalize_identifier, strip
from shelfmeter.schemas import TEXT, schema

# Values of identifier_map_type that select a rule. Any other value falls back to normalization.
REGEX_RULE, MAP_FILE_RULE = 1, 2

BROADCAST_MAP_BYTES = 32 << 20
_ENTRY_OVERHEAD_BYTES = 100


def _is_well_formed() -> Column:
    return F.array_size(F.split("line", ",", 3)) == 2


def parse_map_entries(map_lines: DataFrame) -> DataFrame:
    """Parse each map file's `old,new` pairs, keeping the last entry per identifier and counting its `definitions`."""
    pairs = map_lines.filter(_is_well_formed()).select(
        "file_name",
        "line_no",
        strip(F.substring_index("line", ",", 1)).alias("old_identifier"),
        strip(F.substring_index("line", ",", -1)).alias("new_identifier"),
    )
    last_target = F.max_by("new_identifier", "line_no").alias("new_identifier")
    return group_by_hashed_keys(
        pairs,
        ["file_name", "old_identifier"],
        last_target,
        F.count("*").alias("definitions"),
    )


def validate_map_files(map_lines: DataFrame) -> DataFrame:
    """Report each map file's `malformed_lines` (not exactly one comma), `file_ok` flag and estimated `bytes`."""
    malformed_line_no = F.when(~_is_well_formed(), F.col("line_no"))
    file_stats = map_lines.groupBy("file_name").agg(
        F.count(malformed_line_no).alias("malformed_lines"),
        F.min(malformed_line_no).alias("first_malformed_line"),
        F.sum(
            F.octet_length(F.concat_ws("", "file_name", "line")) + _ENTRY_OVERHEAD_BYTES
        ).alias("bytes"),
    )
    return file_stats.withColumn("file_ok", F.col("malformed_lines") == 0)


def map_file_name(site: Row) -> str | None:
    """Return the name of the map file used by a registry row, or None if it has none."""
    name = site.identifier_map_filename
    return (
        name
        if site.identifier_map_type == MAP_FILE_RULE
        and name
        and name.strip(WHITE_SPACE)
        else None
    )


@dataclass(frozen=True)
class IdentifierRules:
    """Validated identifier rules from the site registry. Create instances with `load`.

    `regex_sites` and `map_sites` list the usable site ids for each (pattern, replacement) and each map file.
    """

    sites: DataFrame
    regex_sites: Mapping[tuple[str, str], list[int]]
    map_sites: Mapping[str, list[int]]
    entries: DataFrame
    entry_bytes: int
    normalize: Callable[[Column], Column]

    @classmethod
    def load(
        cls,
        sites: DataFrame,
        map_lines: DataFrame,
        normalize: Callable[[Column], Column] = normalize_identifier,
    ) -> IdentifierRules:
        """Validate each site's rule and set its `status` to 'ok' or an error code."""
        registry = sites.collect()
        map_lines = map_lines.filter(
            F.col("file_name").isin(set(map(map_file_name, registry)) - {None})
        )
        file_stats = {
            file.file_name: file for file in validate_map_files(map_lines).collect()
        }
        status_rows = []
        regex_sites = defaultdict(list)
        map_sites = defaultdict(list)
        for site in registry:
            status_rows.append((*site, status := _rule_status(site, file_stats)))
            if status == "ok" and site.identifier_map_type == REGEX_RULE:
                regex_sites[
                    site.identifier_map_regex, site.identifier_map_replace
                ].append(site.idsite)
            elif status == "ok" and site.identifier_map_type == MAP_FILE_RULE:
                map_sites[site.identifier_map_filename].append(site.idsite)
        return cls(
            local_frame(
                sites.sparkSession, status_rows, schema(sites.schema, status=TEXT)
            ),
            dict(regex_sites),
            dict(map_sites),
            parse_map_entries(
                map_lines.filter(F.col("file_name").isin(list(map_sites)))
            ),
            sum(file_stats[name].bytes for name in map_sites),
            normalize,
        )

    @property
    def usable_sites(self) -> DataFrame:
        """Registry rows of the sites that have a valid rule."""
        return self.sites.filter(F.col("status") == "ok")

    def statuses(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join each site's `status` to `df`, using 'unknown_site' for sites missing from the registry."""
        site_statuses = self.sites.select("idsite", "status")
        return df.join(site_statuses, "idsite", how).fillna({"status": "unknown_site"})

    def without_map_files(self) -> IdentifierRules:
        """Return a copy with map lookups disabled, so that map file sites fall back to normalization."""
        return replace(self, map_sites={})

    def map_sizes(self) -> DataFrame:
        """Return the number of map entries (`map_size`) for each usable site that has a map file."""
        sizes = self.entries.groupBy("file_name").agg(F.count("*").alias("map_size"))
        site_files = self.sites.select(
            "idsite", self._map_file().alias("file_name")
        ).dropna()
        return site_files.join(sizes, "file_name", "left").select(
            "idsite", F.zeroifnull("map_size").alias("map_size")
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `new_identifier` and the `method` that produced it. Rows of sites that are not 'ok' are dropped.

        Regexes apply to the raw identifier, and map file targets are used verbatim. Identifiers missing from the
        map file are normalized. Each rule is applied once; mappings are not resolved transitively.

        Only rows of sites that need Python's regex engine go through Python. Small maps are broadcast; for larger
        ones, only the rows of sites that use them are shuffled.
        """
        raw_id = F.col("identifier")
        usable_ids = {site.idsite for site in self.usable_sites.collect()}
        translated = [
            (sites, rule, to_jvm_rule(*rule))
            for rule, sites in self.regex_sites.items()
        ]
        jvm_cases = [
            (sites, F.regexp_replace(raw_id, *jvm_rule))
            for sites, _, jvm_rule in translated
            if jvm_rule
        ]
        python_cases = [
            (sites, F.lit(list(rule)))
            for sites, rule, jvm_rule in translated
            if not jvm_rule
        ]
        python_sites = set(chain.from_iterable(sites for sites, _ in python_cases))
        shuffled_sites = (
            set(chain(*self.map_sites.values()))
            if self.entry_bytes > BROADCAST_MAP_BYTES
            else set()
        )

        def select_sites(sites: set[int]) -> DataFrame:
            return df.filter(F.col("idsite").isin(sorted(sites))).withColumn(
                "_file", self._map_file()
            )

        join_keys = ["_file", "identifier"]
        lookup = self.entries.select(
            "file_name", "old_identifier", "new_identifier"
        ).toDF(*join_keys, "_target")
        jvm_rows = select_sites(usable_ids - python_sites - shuffled_sites).withColumn(
            "_replaced", _case_by_site(jvm_cases)
        )
        if self.map_sites and not shuffled_sites:
            parts = [jvm_rows.join(F.broadcast(lookup), join_keys, "left")]
        else:
            parts = [jvm_rows.withColumn("_target", F.lit(None).cast(TEXT))]
        if shuffled_sites:
            parts.append(
                join_on_hashed_keys(
                    select_sites(shuffled_sites), lookup, join_keys, "left"
                )
            )
        if python_sites:
            rule = _case_by_site(python_cases)
            parts.append(
                select_sites(python_sites).withColumn(
                    "_replaced", python_replace(raw_id, rule[0], rule[1])
                )
            )

        uses_regex = F.col("idsite").isin(list(chain(*self.regex_sites.values())))
        target = F.col("_target")
        return union_all(parts).select(
            *df.columns,
            F.coalesce("_replaced", target, self.normalize(raw_id)).alias(
                "new_identifier"
            ),
            F.when(uses_regex, "regex")
            .when(target.isNotNull(), "file")
            .otherwise("normalized")
            .alias("method"),
        )

    def _map_file(self) -> Column:
        return _case_by_site(
            (sites, F.lit(name)) for name, sites in self.map_sites.items()
        )


def _case_by_site(cases: Iterable[tuple[list[int], Column]]) -> Column:
    """Build a CASE expression that selects a value by `idsite`, or null for unlisted sites."""
    branches = [(F.col("idsite").isin(sites), value) for sites, value in cases]
    if not branches:
        return F.lit(None).cast(TEXT)
    return reduce(
        lambda acc, branch: acc.when(*branch), branches[1:], F.when(*branches[0])
    )


def _rule_status(site: Row, file_stats: Mapping[str, Row]) -> str:
    if site.identifier_map_type == REGEX_RULE:
        return (
            "ok"
            if is_valid_rule(site.identifier_map_regex, site.identifier_map_replace)
            else "bad_regex"
        )
    if site.identifier_map_type != MAP_FILE_RULE:
        return "ok"
    if (name := map_file_name(site)) is None:
        return "no_map_name"
    if name not in file_stats:
        return "map_missing"
    return "ok" if file_stats[name].file_ok else "map_malformed"
