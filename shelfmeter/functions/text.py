"""String cleaning and encoding expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or all whitespace. Much cheaper than comparing the stripped string."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def is_non_empty(column: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def normalize_identifier(identifier: Column) -> Column:
    """Lowercase an item identifier and trim its leading and trailing spaces."""
    return F.lower(F.trim(identifier))


def pack_pair(text: Column) -> Column:
    """Pack a two-character string into a bigint so Spark can use hash aggregation instead of sort aggregation."""
    return F.shiftleft(F.ascii(text).cast("bigint"), 32) + F.ascii(
        F.substring(text, 2, 1)
    )


def unpack_pair(packed: Column) -> Column:
    """Decode a `pack_pair` value back into its two-character string."""
    byte_order_mark = F.lit("0000FEFF")
    return F.decode(
        F.unhex(F.concat(byte_order_mark, F.lpad(F.hex(packed), 16, "0"))), "UTF-32"
    )
