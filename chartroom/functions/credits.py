"""Helpers for artist credits: (id, name) arrays in the catalog, comma-separated names in charts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    get,
    sort_array,
    split,
)

NAME_SEPARATOR = ", "


def lead_id(credits: Column | str = "artists") -> Column:
    """Return the ID of the first credited artist, or null if the array is null or empty."""
    return get(credits, 0)["id"]


def credited_ids(credits: str = "artists") -> Column:
    """Return the distinct non-null IDs of the credited artists, in ascending order."""
    return sort_array(array_distinct(array_compact(col(credits)["id"])))


def credited_names(joined_names: Column | str = "artist_names") -> Column:
    """Split a chart credit such as "A, B" into its distinct non-empty names."""
    return array_distinct(array_remove(split(joined_names, NAME_SEPARATOR), ""))
