"""Id expressions: kind prefixes and the recommender's nine-digit hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind codes of the archive's id prefix "t<digit>_", as the archive defines them.
KIND_NAMES = {
    1: "Comment",
    2: "Account",
    3: "Link",
    4: "Message",
    5: "Subreddit",
    6: "Award",
    8: "PromoCampaign",
}
UNKNOWN_KIND = "Unknown"


def kind_code(value: Column) -> Column:
    """The digit of a leading ``t<digit>_`` prefix as int, else 0 (null included)."""
    digit = F.regexp_extract(value, r"^t([0-9])_", 1)
    return F.coalesce(F.when(digit != "", digit.cast("int")), F.lit(0))


def kind_name(code: Column) -> Column:
    """Name of a kind code; any code without a name is 'Unknown'."""
    mapping = F.create_map(*[x for k, v in KIND_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, code), F.lit(UNKNOWN_KIND))


def hash_id(value: Column, modulus: int = 1_000_000_000) -> Column:
    """Integer of the first 15 hex digits of MD5(UTF-8 bytes), modulo ``modulus``."""
    prefix = F.substring(F.md5(value), 1, 15)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(modulus)).cast("bigint")
