"""Shared query inputs: cleaned series, recorded HTTP responses and bucket directories."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.cluster import new_scratch_dir
from seriesmill.functions.cells import trimmed
from seriesmill.operators.cleaning import strict_series
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.datasets import load
from seriesmill.sources.web import ReplayWebClient, RequestPolicy

USER_AGENT_SETTING = "spark.seriesmill.userAgent"
LIMIT_SETTINGS = {
    "max_concurrent_requests": "spark.seriesmill.maxRequests",
    "max_requests_per_host": "spark.seriesmill.maxRequestsPerHost",
}
_DEFAULT_USER_AGENT = "seriesmill"


def load_series(spark: SparkSession, data_dir: str, **filters: str) -> DataFrame:
    """Load and strictly clean the observations; ``filters`` selects a series ID or period."""
    lines = load(spark, data_dir, "observations")
    for column, value in filters.items():
        # A predicate on a trimmed column cannot be pushed down to Parquet, but contains() can,
        # which lets the reader skip row groups without a match.
        lines = lines.filter(
            col(column).contains(value) & (trimmed(col(column)) == value)
        )
    return strict_series(lines)


def get_request_policy(spark: SparkSession) -> RequestPolicy:
    """Build the request policy (user agent and concurrency limits) from the session config."""
    if not (user_agent := spark.conf.get(USER_AGENT_SETTING, None)):
        warnings.warn(
            f"publishers may block requests without a contact in {USER_AGENT_SETTING}"
        )
    raw_limits = {
        name: spark.conf.get(setting, None) for name, setting in LIMIT_SETTINGS.items()
    }
    limits = {name: int(value) for name, value in raw_limits.items() if value}
    return RequestPolicy(user_agent or _DEFAULT_USER_AGENT, **limits)


def load_recorded_web(
    spark: SparkSession, data_dir: str, policy: RequestPolicy | None = None
) -> ReplayWebClient:
    """Return a client that replays the dataset's recorded HTTP responses."""
    policy = policy or RequestPolicy(
        spark.conf.get(USER_AGENT_SETTING, _DEFAULT_USER_AGENT)
    )
    tables = ("index_pages", "remote_files", "api_responses")
    return ReplayWebClient(policy, *[load(spark, data_dir, name) for name in tables])


def restore_buckets(objects: DataFrame) -> BucketStore:
    """Restore bucket directories from a snapshot table into a new scratch directory."""
    store = BucketStore(
        objects.sparkSession, new_scratch_dir(objects.sparkSession, "buckets")
    )
    store.write(objects)
    return store
