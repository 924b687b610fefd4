"""URL classification and query string parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmeter.functions.patterns import matches_start

# The PDF thumbnail suffix, and the number of trailing URL characters matched against the asset pattern.
THUMBNAIL_SUFFIX = ".pdf.jpg"
ASSET_SUFFIX_LENGTH = 9

# One percent-encoded character: the well-formed UTF-8 byte sequences of RFC 3629, section 4.
_HEX = "[0-9A-F]"
_CONTINUATION_BYTE = f"%[89AB]{_HEX}"
_ESCAPED_CHARACTER = "|".join(
    [
        f"%[0-7]{_HEX}",
        f"%(?:C[2-9A-F]|D{_HEX}){_CONTINUATION_BYTE}",
        f"%(?:E0%[AB]{_HEX}|ED%[89]{_HEX}|E[1-9ABCEF]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}",
        f"%(?:F0%[9AB]{_HEX}|F4%8{_HEX}|F[1-3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    ]
)


def is_thumbnail(url: Column, ignore_case: bool = False) -> Column:
    """Check whether a URL points to a PDF thumbnail; null for a null URL."""
    return (F.lower(url) if ignore_case else url).endswith(THUMBNAIL_SUFFIX)


def is_asset(url: Column, pattern: str) -> Column:
    """Check whether `pattern` matches at the start of the URL's lowercased suffix; false for a null URL."""
    return matches_start(F.lower(F.right(url, F.lit(ASSET_SUFFIX_LENGTH))), pattern)


def file_suffix(url: Column) -> Column:
    """Extract the lowercased file extension from a URL; empty if the filename has no dot."""
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    filename = F.substring_index(path, "/", -1)
    return F.when(~filename.contains("."), "").otherwise(
        F.lower(F.substring_index(filename, ".", -1))
    )


def host_name(url: Column) -> Column:
    """Extract the lowercased host from a URL, with or without a scheme."""
    return F.lower(F.regexp_extract(url, r"\A(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1))


def query_params(url: Column) -> Column:
    """Return the `name=value` strings after the first '?' in reverse order; null if there is no query string."""
    return F.reverse(F.split(F.get(F.split(url, r"\?", 2), 1), "&"))


def query_param_values(params: Column, names_by_alias: Mapping[str, str]) -> Column:
    """Build a struct mapping each alias to the last value of its query parameter, still URL-encoded."""

    def get_last_value(name: str) -> Column:
        prefix = f"{name}="
        last_param = F.get(
            F.filter(params, lambda param: param.startswith(prefix) | (param == name)),
            0,
        )
        return F.substr(last_param, F.lit(len(prefix) + 1))

    return F.struct(
        *(get_last_value(name).alias(alias) for alias, name in names_by_alias.items())
    )


def form_decode(value: Column) -> Column:
    """Decode '+' and percent escapes; null if the value is empty, malformed or not valid UTF-8."""
    # Validate first: the JVM decodes invalid UTF-8 to replacement characters and accepts "%+1" as an escape.
    return F.when(
        value.rlike(rf"(?i)\A(?:[^%]++|{_ESCAPED_CHARACTER})++\z"), F.url_decode(value)
    )
