"""Extract population figures from documents and compare them between documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    map_filter,
    map_from_entries,
    map_keys,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
)

from seriesmill.functions.cells import to_integer, to_year
from seriesmill.functions.delimited import decode_utf8
from seriesmill.functions.documents import parse_document
from seriesmill.functions.evaluation import evaluate_once
from seriesmill.operators.records import FIGURE_COLUMNS, extract_record_fields
from seriesmill.operators.responses import (
    INVALID_JSON,
    RESPONSE_ORDER,
    get_latest_responses,
    parse_responses,
)


def _with_figures(parsed_df: DataFrame) -> DataFrame:
    """Add ``figures``, the last non-null population per year in each ``document``."""

    def is_last_of_year(figure: Column, index: Column) -> Column:
        return ~figure["year"].eqNullSafe(get("stated", index + 1)["year"])

    def parse_figure(fields: Column, pos: Column) -> Column:
        year = to_year(fields["year"])
        population = to_integer(fields["population"])
        return struct(
            year.alias("year"), pos.alias("pos"), population.alias("population")
        )

    records = transform(
        "document.records", lambda record: struct(*extract_record_fields(record))
    )
    valid_figures = F.filter(
        transform(records, parse_figure),
        lambda figure: figure["year"].isNotNull() & figure["population"].isNotNull(),
    )
    figures = transform(
        F.filter("stated", is_last_of_year), lambda figure: figure.dropFields("pos")
    )
    sorted_figures_df = parsed_df.withColumn(
        "stated", evaluate_once(coalesce(sort_array(valid_figures), array()))
    )
    return sorted_figures_df.withColumn("figures", figures).drop("stated")


def extract_response_figures(responses: DataFrame) -> DataFrame:
    """Return each accepted response with its ``figures``, the last non-null population per year."""
    accepted_df = parse_responses(responses, FIGURE_COLUMNS).filter(
        col("rejection").isNull()
    )
    return _with_figures(accepted_df).select("feed_id", *RESPONSE_ORDER, "figures")


def _diff_years(current: Column, previous: Column) -> dict[str, Column]:
    """Return arrays of the added, removed and revised years, each in ascending order."""
    by_year = map_zip_with(
        map_from_entries(current),
        map_from_entries(coalesce(previous, array())),
        lambda _, new, old: struct(new.alias("new"), old.alias("old")),
    )

    def filter_years(predicate: Callable[[Column], Column]) -> Column:
        return sort_array(
            map_keys(map_filter(by_year, lambda _, figure: predicate(figure)))
        )

    return {
        "years_added": filter_years(lambda figure: figure["old"].isNull()),
        "years_removed": filter_years(lambda figure: figure["new"].isNull()),
        "years_revised": filter_years(lambda figure: figure["new"] != figure["old"]),
    }


def _figures_changed(current: Column, previous: Column) -> Column:
    return current != coalesce(previous, array())


def count_figure_changes(responses_with_previous: DataFrame) -> DataFrame:
    """Count the years added, removed and revised in each response relative to ``previous``."""
    figures_pair = col("figures"), col("previous.figures")
    year_diffs = _diff_years(*figures_pair)
    return responses_with_previous.select(
        "response_id",
        "feed_id",
        col("previous.response_id").alias("previous_response_id"),
        *[
            array_size(year_diffs[name]).cast("bigint").alias(name)
            for name in year_diffs
        ],
        _figures_changed(*figures_pair).alias("changed"),
    )


def find_outdated_documents(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Find feeds whose figures in stored ``content`` differ from their latest accepted response.

    The years the response adds, removes and revises are returned as comma-separated strings.
    """
    latest_df = get_latest_responses(extract_response_figures(responses))
    document = parse_document(decode_utf8(col("content")), FIGURE_COLUMNS)
    stored_df = _with_figures(
        documents.withColumn("document", evaluate_once(document))
    ).selectExpr("feed_id", "document.valid", "figures AS stored_figures")
    is_valid = col("valid")
    finding = (
        when(is_valid.isNull(), "absent")
        .when(~is_valid, INVALID_JSON)
        .otherwise("outdated")
    )
    figures_pair = col("figures"), col("stored_figures")
    year_diffs = _diff_years(*figures_pair)
    diff_columns = [
        array_join(year_diffs[name].cast("array<string>"), ",").alias(name)
        for name in year_diffs
    ]
    return (
        latest_df.join(stored_df, "feed_id", "left")
        .filter(_figures_changed(*figures_pair))
        .select("feed_id", "response_id", finding.alias("finding"), *diff_columns)
    )
