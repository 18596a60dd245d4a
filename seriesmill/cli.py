"""Run the jobs from a shell or a scheduler."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import materialize
from seriesmill.jobs.analytics import analyse_files, log_reports
from seriesmill.jobs.daily_chain import report_on_arrivals, run_daily_chain
from seriesmill.jobs.housekeeping import IDLE_FOR, publish_expirable
from seriesmill.jobs.ingest import ingest_feeds
from seriesmill.jobs.landing import land_validated, land_verbatim
from seriesmill.jobs.mirror import mirror_feeds
from seriesmill.jobs.quarantine import InvalidDataPolicy
from seriesmill.layout import InputKeys
from seriesmill.operators.cleaning import CleaningProfile
from seriesmill.operators.reports import (
    DEFAULT_SETTINGS,
    ReportSettings,
    summarize_reports,
)
from seriesmill.plans import discover_queries
from seriesmill.plans.inputs import load_recorded_web
from seriesmill.session import build_session
from seriesmill.sources.buckets import BucketStore
from seriesmill.sources.datasets import load
from seriesmill.sources.tables import Table
from seriesmill.sources.web import LiveWebClient, RequestPolicy, WebClient


def _build_report_settings(args: argparse.Namespace) -> ReportSettings:
    return ReportSettings(args.first_year, args.last_year, args.series_id, args.period)


def _build_feed_context(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, WebClient, BucketStore, str]:
    policy = RequestPolicy(
        args.user_agent, args.max_requests, args.max_requests_per_host
    )
    client = (
        load_recorded_web(spark, args.dataset, policy)
        if args.recorded
        else LiveWebClient(policy)
    )
    return (
        load(spark, args.dataset, "feeds"),
        client,
        BucketStore(spark, args.buckets),
        args.output,
    )


def _mirror(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mirror each feed's web directory into its bucket."""
    return (
        mirror_feeds(*_build_feed_context(spark, args), args.protect)
        .actions.groupBy("action")
        .count()
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each feed's population API response to its bucket and emit an arrival notification."""
    feeds_df, client, store, output_dir = _build_feed_context(spark, args)
    responses_df = materialize(client.population(feeds_df))
    if args.verbatim:
        return land_verbatim(responses_df, store, output_dir).groupBy("status").count()
    return land_validated(responses_df, store, output_dir)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mirror each feed, then land its population document and emit an arrival notification."""
    return ingest_feeds(*_build_feed_context(spark, args)).groupBy("status").count()


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest each feed and refresh the reports for the successfully ingested feeds."""
    return run_daily_chain(
        *_build_feed_context(spark, args), args.profile, _build_report_settings(args)
    ).population_stats


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh a feed's reports and write their log whenever its population document arrives."""
    store = BucketStore(spark, args.buckets)
    keys = InputKeys(args.series_key, args.population_key)
    options = (
        args.profile,
        _build_report_settings(args),
        args.every,
        args.notifications,
        keys,
    )
    return (
        report_on_arrivals(store, args.output, *options)
        .summary()
        .groupBy("status")
        .count()
    )


def _expirable(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List stale directories from previous runs that are no longer needed."""
    store = BucketStore(spark, args.buckets)
    min_age = timedelta(days=args.idle_days)
    return publish_expirable(store, args.output, min_age)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the three reports from a series file and a population document."""
    options = args.profile, _build_report_settings(args), args.on_junk
    reports = analyse_files(spark, args.series, args.population, args.output, *options)
    log_reports(reports, args.output)
    return summarize_reports(reports)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a dataset."""
    result_df = discover_queries()[args.name](spark, args.dataset)
    return Table(spark, args.output).replace(result_df) if args.output else result_df


def _add_bucket_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--buckets", required=True, help="folder that holds a bucket per feed"
    )
    parser.add_argument(
        "--output", required=True, help="folder for tables and arrival notices"
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    _add_bucket_options(parser)
    parser.add_argument(
        "--dataset", required=True, help="folder that holds feeds.parquet"
    )
    parser.add_argument(
        "--user-agent", required=True, help="your name and contact address"
    )
    parser.add_argument(
        "--max-requests", type=int, help="most requests in flight at once"
    )
    parser.add_argument(
        "--max-requests-per-host",
        type=int,
        default=RequestPolicy.max_requests_per_host,
        help="most requests in flight to one host",
    )
    parser.add_argument(
        "--recorded",
        action="store_true",
        help="answer requests from the dataset, not the network",
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--profile", choices=list(CleaningProfile), default=CleaningProfile.STRICT
    )
    for name, default in vars(DEFAULT_SETTINGS).items():
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, type=type(default), default=default, help=f"default {default}"
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    mirror = add_command("mirror", _mirror)
    land = add_command("land", _land)
    ingest = add_command("ingest", _ingest)
    daily = add_command("daily", _daily)
    for subparser in (mirror, land, ingest, daily):
        _add_feed_options(subparser)
    mirror.add_argument("--protect", nargs="*", default=(), help="keys to leave alone")
    land.add_argument(
        "--verbatim", action="store_true", help="store even errors and invalid JSON"
    )

    watch = add_command("watch", _watch)
    _add_bucket_options(watch)
    watch.add_argument("--every", help="keep running at an interval such as '1 minute'")
    watch.add_argument(
        "--notifications", help="Parquet table of the store's own notifications"
    )
    for name, key in InputKeys()._asdict().items():
        watch.add_argument(f"--{name}-key", default=key, help=f"default {key}")

    expirable = add_command("expirable", _expirable)
    _add_bucket_options(expirable)
    expirable.add_argument(
        "--idle-days",
        type=float,
        default=IDLE_FOR.days,
        help="longer than any job runs",
    )

    analyse = add_command("analyse", _analyse)
    analyse.add_argument(
        "--series", required=True, help="tab-separated file, or a folder of them"
    )
    analyse.add_argument("--population", required=True, help="JSON document")
    analyse.add_argument(
        "--output", required=True, help="folder for the reports and their log"
    )
    analyse.add_argument(
        "--on-junk",
        choices=list(InvalidDataPolicy),
        default=InvalidDataPolicy.QUARANTINE,
    )
    for subparser in (daily, watch, analyse):
        _add_report_options(subparser)

    queries = dict(sorted(discover_queries().items()))
    query_help = [
        f"{name}\n    {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in queries
    ]
    formatter = argparse.RawDescriptionHelpFormatter
    query = add_command(
        "query", _query, epilog="\n".join(query_help), formatter_class=formatter
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--dataset", required=True, help="folder that holds the input tables"
    )
    query.add_argument("--output", help="table to replace with the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark, args).show(truncate=False)
