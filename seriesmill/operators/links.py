"""Extract file links from index pages and build the download manifest."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, first, posexplode, row_number, sha2, when

from seriesmill.functions.evaluation import evaluate_once
from seriesmill.functions.markup import anchor_hrefs, decode_entities
from seriesmill.functions.urls import file_name, resolve_url, strip_fragment
from seriesmill.layout import OBJECT_KEY
from seriesmill.operators.responses import is_success

# File names that are invalid as object keys because they refer to a directory.
INVALID_KEYS = ("", ".", "..")


def build_index_requests(feeds: DataFrame) -> DataFrame:
    """Build the request for each feed's index page."""
    return feeds.select("feed_id", col("index_url").alias("url"))


def make_link_extractor(*passthrough_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that explodes pages with ``url`` and ``html`` into one row per link.

    The output includes ``passthrough_columns``. The expressions are large, so build the transform
    once and reuse it when looping.
    """
    href = col("href")
    anchors = posexplode(anchor_hrefs(col("html"))).alias("pos", "raw")
    decoded_href = evaluate_once(decode_entities(col("raw")))
    target_url = evaluate_once(resolve_url(col("url"), href))
    file_columns = (~href.endswith("/")).alias("is_file"), file_name(href).alias(
        "file_name"
    )

    def extract_links(pages: DataFrame) -> DataFrame:
        return (
            pages.select(*passthrough_columns, "url", anchors)
            .withColumn("href", decoded_href)
            .withColumn("target_url", target_url)
            .select(*passthrough_columns, "pos", href, *file_columns, "target_url")
        )

    return extract_links


def file_links(index_pages: DataFrame) -> DataFrame:
    """Return each feed's file links, using the file name as a flat ``object_key``.

    For duplicate names, the last link is accepted. The others get a ``rejection`` and the accepted
    URL as ``kept_url``. All links for a key come from one page, which bounds the window partition.
    """
    key_window = Window.partitionBy(*OBJECT_KEY).orderBy(desc("pos"))
    rejection = when(col("object_key").isin(*INVALID_KEYS), "no file name").when(
        row_number().over(key_window) > 1, "a later link has the same name"
    )
    return (
        index_pages.transform(make_link_extractor("feed_id"))
        .filter("is_file")
        .selectExpr("feed_id", "file_name AS object_key", "pos", "target_url AS url")
        .withColumns(
            {"rejection": rejection, "kept_url": first("url").over(key_window)}
        )
    )


def manifest(links: DataFrame) -> DataFrame:
    """Return the files to fetch, with one link per feed and object key."""
    return links.filter(col("rejection").isNull()).select(*OBJECT_KEY, "pos", "url")


def rejected_links(links: DataFrame) -> DataFrame:
    """Return the file links excluded from the manifest."""
    return links.filter(col("rejection").isNotNull())


def find_key_collisions(links: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Find URLs superseded by another URL with the same key, and compare their content hashes."""
    is_superseded = ~col("object_key").isin(*INVALID_KEYS) & (
        col("url") != col("kept_url")
    )
    collisions = links.filter(is_superseded).selectExpr(
        *OBJECT_KEY, "url AS lost_url", "kept_url"
    )
    digests = remote_files.filter(is_success(col("status"))).select(
        "url", sha2("content", 256)
    )
    comparison_df = collisions.distinct()
    for side in ("lost", "kept"):
        side_digests = digests.toDF(f"{side}_address", f"{side}_sha256")
        join_condition = strip_fragment(col(f"{side}_url")) == col(f"{side}_address")
        comparison_df = comparison_df.join(side_digests, join_condition, "left")
    same_content = col("lost_sha256") == col("kept_sha256")
    return comparison_df.select(*collisions.columns, same_content.alias("same_content"))
