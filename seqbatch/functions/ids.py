"""Sample id lists: comma-separated GUID strings in any accepted form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_items(text: Column) -> Column:
    """Leading and trailing commas removed, then split on ',' with items kept
    as written and repeats once; an empty list gives one empty item."""
    return F.array_distinct(F.split(F.regexp_replace(text, r"^,+|,+$", ""), ",", -1))


def guid_digits(item: Column) -> Column:
    """The item without a leading 'urn:uuid:' (any case), surrounding braces
    and hyphens; a valid GUID leaves 32 hexadecimal digits."""
    no_urn = F.regexp_replace(item, r"^(?i)urn:uuid:", "")
    no_braces = F.regexp_replace(no_urn, r"^\{(.*)\}$", "$1")
    return F.regexp_replace(no_braces, "-", "")


def is_guid(item: Column) -> Column:
    return F.coalesce(guid_digits(item).rlike(r"^[0-9a-fA-F]{32}\z"), F.lit(False))


def normalise_guid(item: Column) -> Column:
    """Lower-case 8-4-4-4-12 hyphenated form, null when not a GUID."""
    d = F.lower(guid_digits(item))
    hyphenated = F.concat_ws("-", F.substring(d, 1, 8), F.substring(d, 9, 4),
                             F.substring(d, 13, 4), F.substring(d, 17, 4), F.substring(d, 21, 12))
    return F.when(is_guid(item), hyphenated)
