"""Cleaning profiles that convert raw series lines and population records into typed rows.

``strict`` trims strings, drops incomplete rows and deduplicates observations, keeping the last.
``lenient`` preserves all rows and whitespace, and converts unparseable values to null.
A year, value or population is invalid ("junk") if it is neither missing nor numeric.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
)

from seriesmill.functions.calendar import ANNUAL_AVERAGE, QUARTERS
from seriesmill.functions.cells import (
    is_missing,
    to_integer,
    to_number,
    to_year,
    trimmed,
)
from seriesmill.functions.evaluation import evaluate_once
from seriesmill.operators.columns import (
    missing_to_null,
    require_columns,
    trim_strings,
    drop_null_rows,
)

SERIES_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]
OBSERVATION_KEY = ["series_id", "year", "period"]


class CleaningProfile(StrEnum):
    """Supported cleaning profiles."""

    STRICT = "strict"
    LENIENT = "lenient"


def _with_parsed_numbers(df: DataFrame, numeric_exprs: dict[str, Column]) -> DataFrame:
    for name, parsed in numeric_exprs.items():
        df = df.withColumn(name, evaluate_once(parsed))
    return df


def _quarantine_reason(parsed_and_raw: dict[str, tuple[Column, Column]]) -> Column:
    reasons = [
        when(parsed.isNull() & ~is_missing(raw), f"junk {name}")
        for name, (parsed, raw) in parsed_and_raw.items()
    ]
    return coalesce(*reasons)


def _get_invalid_rows(df: DataFrame, numeric_exprs: dict[str, Column]) -> DataFrame:
    reason = _quarantine_reason(
        {name: (parsed, col(name)) for name, parsed in numeric_exprs.items()}
    )
    return drop_null_rows(df.withColumn("reason", reason), ["reason"])


def _parse_series_numbers() -> dict[str, Column]:
    return {"year": to_year(col("year")), "value": to_number(col("value"))}


def _parse_population_numbers() -> dict[str, Column]:
    return {"year": to_year(col("year")), "population": to_integer(col("population"))}


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse and trim observation columns, dropping incomplete lines; other columns pass through."""
    series_id = col("series_id")
    period = col("period")
    trimmed_df = (
        require_columns(lines, SERIES_COLUMNS)
        .filter(~is_missing(series_id) & ~is_missing(period))
        .withColumn("series_id", evaluate_once(trimmed(series_id)))
        .withColumn("period", evaluate_once(trimmed(period)))
    )
    return drop_null_rows(
        _with_parsed_numbers(trimmed_df, _parse_series_numbers()),
        [*OBSERVATION_KEY, "value"],
    )


def last_lines(
    usable: DataFrame,
    columns: Sequence[str],
    order: str = "line_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null ``columns`` of each observation's last valid line by ``order``.

    Partial aggregation keeps the duplicates of a hot series from landing in a single task. A
    year's standard periods are pivoted into one group, which cuts the shuffled rows to about a
    fifth; any other period code is grouped separately.
    """
    period = col("period")
    standard_periods = (*QUARTERS, ANNUAL_AVERAGE)
    slot = coalesce(
        *[when(period == code, index) for index, code in enumerate(standard_periods)]
    )
    slots = [
        (lit(code), col("_slot") == index)
        for index, code in enumerate(standard_periods)
    ]
    slots.append((col("_code"), col("_slot").isNull()))
    observations = [
        struct(
            code.alias("period"),
            *[max_by(name, when(in_slot, col(order))).alias(name) for name in columns],
        )
        for code, in_slot in slots
    ]
    return (
        usable.withColumn("_slot", slot)
        .withColumn("_code", when(col("_slot").isNull(), period).otherwise(""))
        .groupBy(*by, "series_id", "year", "_code")
        .agg(array(*observations).alias("observations"))
        .select(*by, "series_id", "year", inline_outer("observations"))
        .dropna(subset=list(columns))
    )


def strict_series(
    lines: DataFrame, order: str = "line_id", by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``by``, series, year and period, keeping the last valid value by ``order``."""
    return last_lines(parse_valid_lines(lines), ["value"], order, by)


def lenient_series(lines: DataFrame) -> DataFrame:
    """Parse every line without trimming, and drop the footnote column."""
    lines = require_columns(lines, SERIES_COLUMNS).drop("footnote_codes")
    return missing_to_null(
        _with_parsed_numbers(lines, _parse_series_numbers()), ["series_id", "period"]
    )


def junk_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines with an invalid year or value, adding a ``reason`` column."""
    return _get_invalid_rows(
        require_columns(lines, SERIES_COLUMNS), _parse_series_numbers()
    )


def parse_lines(lines: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Parse every line according to ``profile``, for jobs that reuse the parsed values.

    ``junk`` holds the ``junk_lines`` output for invalid lines and is null otherwise.
    """
    parsed_df = lenient_series(lines.withColumn("junk", struct(*lines.columns)))
    raw = col("junk")
    reason = _quarantine_reason(
        {name: (col(name), raw[name]) for name in _parse_series_numbers()}
    )
    parsed_df = parsed_df.withColumn(
        "junk", when(reason.isNotNull(), raw.withField("reason", reason))
    )
    if CleaningProfile(profile) is CleaningProfile.LENIENT:
        return parsed_df
    return parsed_df.withColumns(
        {name: trimmed(col(name)) for name in ("series_id", "period")}
    )


def clean_parsed_lines(parsed_df: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Clean the output of ``parse_lines``, producing the same result as ``clean_series``."""
    if CleaningProfile(profile) is CleaningProfile.LENIENT:
        return parsed_df.select(*OBSERVATION_KEY, "value")
    return last_lines(drop_null_rows(parsed_df, [*OBSERVATION_KEY, "value"]), ["value"])


def clean_population_strict(records: DataFrame) -> DataFrame:
    """Parse year and population as integers, drop records missing either, and trim strings."""
    return trim_strings(
        drop_null_rows(clean_population_lenient(records), ["year", "population"])
    )


def clean_population_lenient(records: DataFrame) -> DataFrame:
    """Parse year and population as nullable integers, keeping every record."""
    numeric_exprs = _parse_population_numbers()
    return _with_parsed_numbers(require_columns(records, numeric_exprs), numeric_exprs)


def junk_records(records: DataFrame) -> DataFrame:
    """Return the raw records with an invalid year or population, adding a ``reason`` column."""
    return _get_invalid_rows(records, _parse_population_numbers())


def clean_series(
    lines: DataFrame,
    profile: CleaningProfile,
    order: str = "line_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean series lines according to ``profile``; both profiles return the same columns."""
    if CleaningProfile(profile) is CleaningProfile.STRICT:
        return strict_series(lines, order, by)
    return lenient_series(lines).select(*by, *OBSERVATION_KEY, "value")


def clean_population(records: DataFrame, profile: CleaningProfile) -> DataFrame:
    """Clean population records according to ``profile``; both profiles return the same columns."""
    if CleaningProfile(profile) is CleaningProfile.STRICT:
        return clean_population_strict(records)
    return clean_population_lenient(records)
