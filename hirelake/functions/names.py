"""Name matching that ignores case and trailing spaces but not accents or leading spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Normalise a name for use as a join or grouping key."""
    return F.lower(F.rtrim(name))


def composite_key(*names: Column | str) -> Column:
    """Build a string key that is equal only when all names match, and null if any name is null.

    Every name but the last is length-prefixed, so separators inside names cannot cause collisions.
    """
    *leading_keys, last_key = map(name_key, names)
    prefixed_parts = [
        part
        for key in leading_keys
        for part in (F.length(key).cast("string"), F.lit(":"), key)
    ]
    return F.concat(*prefixed_parts, last_key) if prefixed_parts else last_key


def name_matches(name: Column | str, expected: str) -> Column:
    """Check whether a name equals ``expected`` after normalising both."""
    return name_key(name) == name_key(F.lit(expected))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""
