"""Object key naming conventions for feed buckets."""

from typing import NamedTuple

# Columns that uniquely identify an object.
OBJECT_KEY = ["feed_id", "object_key"]

# Key prefix for series files, and the object keys of the two report inputs.
SERIES_FILE_PREFIX = "pr.data."
CURRENT_SERIES_KEY = "pr.data.0.Current"
POPULATION_KEY = "population.json"

# Maps each lookup file's object key to its (code column, label column).
LOOKUP_FILES = {
    "pr.catalog": ("series_id", "title"),
    "pr.sectors": ("code", "label"),
    "pr.measures": ("code", "label"),
    "pr.periods": ("code", "label"),
    "pr.remarks": ("code", "label"),
}


class InputKeys(NamedTuple):
    """Object keys of the two inputs to a feed's reports."""

    series: str = CURRENT_SERIES_KEY
    population: str = POPULATION_KEY
