"""XXH64 with seed 0, computed inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed of the next. This is the
# only 64-bit integer that hashes to 0 with seed 42, so the next argument is hashed with seed 0.
_ZERO_HASH_INPUT = -365884300664092260


def xxh64_hex(text: Column) -> Column:
    """Return the XXH64 hash (seed 0) of a non-null string's UTF-8 bytes as 16 lowercase hex digits."""
    hex_digest = F.hex(F.xxhash64(F.lit(_ZERO_HASH_INPUT), text))
    return F.lower(F.lpad(hex_digest, 16, "0"))
