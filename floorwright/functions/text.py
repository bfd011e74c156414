"""String expressions for countries and ad unit names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(value: Column | str) -> Column:
    """Check whether ``value`` contains anything other than Unicode whitespace and the separators U+001C to U+001F."""
    return F.rlike(value, F.lit(r"[^\p{IsWhite_Space}\x1c-\x1f]"))


def name_number(name: Column | str) -> Column:
    """Extract a name's ``_digits`` suffix without leading zeros, defaulting to 0. Uses a string to avoid overflow."""
    digits = F.regexp_extract(name, r"_0*+([0-9]++)\z", 1)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit("0"))
