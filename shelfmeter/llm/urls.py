"""Column expressions for parsing and canonicalizing URLs. Malformed URLs never raise an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that track the traffic source and do not affect which page is served.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the path between the host and any `?` or `#`; empty if absent."""
    return _extract_url_part(url, 2)


def canonical_host(url: Column) -> Column:
    """Return the host without credentials, a leading `www.`, a trailing dot or a default port."""
    return F.regexp_replace(
        F.substring_index(host_of(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )


def canonical_resource(url: Column) -> Column:
    """Return the path without repeated or trailing slashes, plus the sorted query without tracking parameters."""
    path = F.regexp_replace(
        F.concat(F.lit("/"), F.btrim(path_of(url), F.lit("/"))), "//+", "/"
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    return F.concat_ws(
        "?", path, F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, without its scheme or fragment; null if it has no host."""
    return F.concat(F.nullif(canonical_host(url), F.lit("")), canonical_resource(url))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
