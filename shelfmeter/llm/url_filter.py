"""Filter URLs using host and path rules and a blocklist of individual URLs.

Rules and blocklist entries are combined into one lookup table with canonical keys. Each URL is expanded into a
few candidate keys, and a blocked Bloom filter discards nearly all keys that are not in the table. Only the
remaining candidates reach the exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmeter.llm.arrays import lengths_to_offsets, segment_sums
from shelfmeter.llm.batches import as_lists, map_batches
from shelfmeter.llm.bloom import build_bloom_filter, may_contain
from shelfmeter.llm.tables import lookup_join, store
from shelfmeter.llm.urls import canonical_url, host_of, lower_ascii, path_of
from shelfmeter.workspace import snapshot

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    *,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Mark each `url` in `pages` as allowed or blocked by `rules` (`host`, `path`, `verdict`) and `blocklist` (`url`).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest matching
    rule wins; ties go to the longer host, then to `block`. If no rule matches, a URL is blocked when its canonical
    form matches that of a blocklist entry. The output columns are `page_id`, `host`, `path`, `rule` (the winning
    rule or null), `verdict`, `canonical_url` and `listed`. `max_filter_bytes` caps the size of the broadcast Bloom
    filter and never affects the result.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. Rules without a host and
    blocklist URLs without a canonical form are ignored. A rule without a path matches every path, and any verdict
    other than `allow` blocks. URLs are never truncated. Duplicate pages are preserved, while duplicate rules and
    blocklist entries have no effect. Any input may be empty. Other columns are ignored.
    """
    lookup_table = store(_build_lookup_entries(rules, blocklist))
    bloom_filter = build_bloom_filter(
        lookup_table.rows.select(F.xxhash64("key").alias("hash")),
        max_bytes=max_filter_bytes,
    )
    url = F.col("url")
    url_columns = (
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    keyed_df = pages.select("page_id", *url_columns).withColumn(
        "keys", _keys(lookup_table.rows)
    )
    probed_df = snapshot(_apply_bloom_filter(keyed_df, bloom_filter))

    # Pages on the same site tend to share their hits, so look up each distinct combination only once.
    candidates_df = probed_df.filter(F.size("hits") > 0)
    no_hits_df = probed_df.filter(F.size("hits") == 0)
    candidate_keys_df = (
        candidates_df.select("hits").distinct().withColumn("key", F.explode("hits"))
    )
    grouped_matches = lookup_join(
        candidate_keys_df, lookup_table, ["key"], hint="shuffle_hash"
    ).groupBy("hits")
    matches_df = grouped_matches.agg(
        F.max("ruling").alias("ruling"), F.max(F.col("ruling").isNull()).alias("listed")
    )
    result_df = lookup_join(
        candidates_df, store(matches_df), ["hits"], "left"
    ).unionByName(no_hits_df, allowMissingColumns=True)

    is_listed = F.coalesce("listed", F.lit(False))
    verdict = (
        F.when(F.coalesce("ruling.blocks", is_listed), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    return result_df.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict,
        "canonical_url",
        is_listed.alias("listed"),
    )


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(F.lit("rule "), host, F.lit("/"), path)


def _url_key(canonical: Column) -> Column:
    return F.concat(F.lit("url "), canonical)


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build one lookup row per `key`. Rule rows have a `ruling` struct with their sizes; the greatest `ruling` wins."""
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_struct = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (~F.col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
        F.concat(host, path).alias("rule"),
        F.size(F.split(host, r"\.")).alias("labels"),
    )
    entries_df = rules.filter(host != "").select(
        _rule_key(host, path).alias("key"), rule_struct.alias("ruling")
    )
    entries_df = entries_df.groupBy("key").agg(F.max("ruling").alias("ruling"))
    if blocklist is None:
        return entries_df
    blocklist_keys_df = (
        blocklist.select(_url_key(canonical_url(F.col("url"))).alias("key"))
        .distinct()
        .dropna()
    )
    return entries_df.unionByName(blocklist_keys_df, allowMissingColumns=True)


def _keys(entries_df: DataFrame) -> Column:
    """Build a URL's candidate keys: its blocklist key, plus a rule key for each host suffix and path prefix pair.

    Only label counts and path lengths that occur in a rule are used. The number of each is bounded by the length
    of the longest rule, regardless of how many rules there are.
    """
    path_length = F.col("ruling.length") - F.col("ruling.host_length")
    rule_sizes = entries_df.agg(
        F.collect_set("ruling.labels"), F.collect_set(path_length)
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_sizes
    )
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    hosts = F.array_distinct(host_suffixes)
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda n: F.left("path", n))
    )
    rule_keys = F.flatten(
        F.transform(
            hosts,
            lambda host: F.transform(path_prefixes, lambda path: _rule_key(host, path)),
        )
    )
    return F.array_compact(F.array_append(rule_keys, _url_key(F.col("canonical_url"))))


def _apply_bloom_filter(keyed_df: DataFrame, bloom_filter: np.ndarray) -> DataFrame:
    """Replace each row's `keys` with `hits`, the keys that pass the Bloom filter."""
    broadcast_filter = keyed_df.sparkSession.sparkContext.broadcast(bloom_filter)
    passthrough_schema = keyed_df.drop("keys").schema.toNullable()

    def filter_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            is_hit = may_contain(
                broadcast_filter.value, batch["hashes"].flatten().to_numpy()
            )
            hit_counts = segment_sums(
                is_hit, lengths_to_offsets(batch["keys"].value_lengths().to_numpy())
            )
            hits = as_lists(
                batch["keys"].flatten().filter(is_hit), lengths_to_offsets(hit_counts)
            )
            yield *batch.select(passthrough_schema.names).columns, hits

    hashed_df = keyed_df.withColumn(
        "hashes", F.transform("keys", lambda key: F.xxhash64(key))
    )
    return map_batches(
        hashed_df, f"{passthrough_schema.toDDL()}, hits array<string>", filter_keys
    )
