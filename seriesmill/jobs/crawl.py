"""Crawl the directory tree under each feed's index page and list its files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, substr

from seriesmill.cluster import new_scratch_dir
from seriesmill.functions.urls import strip_fragment
from seriesmill.operators.joins import prevent_broadcast
from seriesmill.operators.links import make_link_extractor
from seriesmill.sources.web import WebClient

_DISCOVERED_URLS_SCHEMA = "feed_id bigint, index_url string, url string, depth int"


def crawl(feeds_df: DataFrame, client: WebClient) -> DataFrame:
    """List every file under each ``index_url``, with the minimum ``depth`` at which it is linked.

    All feeds are crawled together, breadth-first, until no new directories are found. Each level
    is written to shared scratch storage, so no page is fetched twice and the plan does not grow.
    """
    spark = feeds_df.sparkSession
    url = col("url")
    index_url = col("index_url")
    crawl_dir = new_scratch_dir(spark, "crawl")
    reader = spark.read.schema(_DISCOVERED_URLS_SCHEMA)
    is_in_scope = url.startswith(index_url) & ~url.contains("?")
    is_directory = url.endswith("/")
    is_root = is_directory & (url == index_url)
    extract_links = make_link_extractor("feed_id", "index_url")

    frontier_df = feeds_df.select("feed_id", index_url, index_url.alias("url"))
    depth = 0
    while True:
        discovered_df = (
            extract_links(client.pages(frontier_df))
            .select(
                "feed_id", index_url, strip_fragment(col("target_url")).alias("url")
            )
            .filter(is_in_scope & ~is_root)
            .distinct()
        )
        if depth:
            visited_df = reader.parquet(crawl_dir).filter(is_directory)
            discovered_df = discovered_df.join(
                prevent_broadcast(visited_df), ["feed_id", "url"], "left_anti"
            )
        discovered_df.write.parquet(f"{crawl_dir}/depth={depth}")
        frontier_df = (
            reader.parquet(f"{crawl_dir}/depth={depth}")
            .filter(is_directory)
            .drop("depth")
        )
        if frontier_df.isEmpty():
            break
        depth += 1

    relative_path = substr(url, length(index_url) + 1).alias("relative_path")
    files_df = reader.parquet(crawl_dir).filter(~is_directory)
    return files_df.groupBy("feed_id", relative_path).agg(F.min("depth").alias("depth"))
