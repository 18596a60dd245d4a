"""Incrementally merge new releases and API responses into stored tables.

Each merge reads only the affected partitions, writes only the affected keys, and commits
atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, struct, when

from seriesmill.cluster import materialize
from seriesmill.operators.cleaning import OBSERVATION_KEY, parse_valid_lines
from seriesmill.operators.figures import extract_response_figures
from seriesmill.operators.responses import RESPONSE_ORDER
from seriesmill.operators.revisions import classify_merge_actions, newest_values
from seriesmill.sources.partitions import by_id, by_year_and_series
from seriesmill.sources.tables import Table

_RELEASES_SCHEMA = (
    "series_id string, year bigint, period string, value double, released_at timestamp, "
    "previous_value double, action string, merge int"
)
_POPULATION_MERGE_KEY = ["feed_id", "year", "population"]
_POPULATION_SCHEMA = (
    "feed_id bigint, year bigint, population bigint, "
    "fetched_at timestamp, response_id bigint, first_fetched_at timestamp"
)


class ReleaseTable:
    """Table of current observation values, updated incrementally from batches of releases."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            OBSERVATION_KEY,
            schema=_RELEASES_SCHEMA,
            partitioning=by_year_and_series(),
            is_new=col("action") == "inserted",
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest value of each observation in the raw ``lines``."""
        version = self.table.next_version()
        batch = newest_values(parse_valid_lines(lines)).drop("line_id", "lines_seen")
        if version:
            batch = materialize(batch)
        changes = classify_merge_actions(batch, self.table.matching(batch, exact=False))
        self.table.upsert(changes.withColumn("merge", lit(version)), version)

    def read(self) -> DataFrame:
        """Return all observations, with ``action`` and ``previous_value`` as of the last merge."""
        is_untouched = col("merge") < self.table.next_version() - 1
        as_of_last_merge = {
            "previous_value": when(is_untouched, col("value")).otherwise(
                col("previous_value")
            ),
            "action": when(is_untouched, "untouched").otherwise(col("action")),
        }
        return self.table.read().withColumns(as_of_last_merge).drop("merge")


class PopulationTable:
    """History of the population values returned by the API for each feed and year.

    Each distinct value is stored with its first and last fetch times. Merges use only min and max
    aggregates, so they are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            _POPULATION_MERGE_KEY,
            schema=_POPULATION_SCHEMA,
            partitioning=by_id("feed_id"),
        )

    def merge(self, responses: DataFrame) -> None:
        """Merge the population values from the accepted ``responses``."""
        records = extract_response_figures(responses).select(
            "feed_id",
            inline("figures"),
            *RESPONSE_ORDER,
            col("fetched_at").alias("first_fetched_at"),
        )
        self.table.merge(self._combined(records), self._combined)

    def read(self) -> DataFrame:
        """Return the latest value and distinct value count (``figures``) per feed and year."""
        latest = F.max(struct(*RESPONSE_ORDER, "population")).alias("newest")
        first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
        return (
            self.table.read()
            .groupBy("feed_id", "year")
            .agg(latest, first_fetched_at, count("*").alias("figures"))
            .select(
                "feed_id",
                "year",
                "newest.population",
                "newest.response_id",
                "newest.fetched_at",
                "first_fetched_at",
                "figures",
            )
        )

    @staticmethod
    def _combined(records: DataFrame) -> DataFrame:
        latest = F.max(struct(*RESPONSE_ORDER)).alias("last")
        first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
        aggregated = records.groupBy(*_POPULATION_MERGE_KEY).agg(
            latest, first_fetched_at
        )
        return aggregated.select(*_POPULATION_MERGE_KEY, "last.*", "first_fetched_at")
