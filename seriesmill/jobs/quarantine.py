"""Handle invalid input by quarantining it for inspection or failing the job."""

from enum import StrEnum

from pyspark.sql import DataFrame


class InvalidDataPolicy(StrEnum):
    """Policy for handling non-numeric values in numeric fields."""

    QUARANTINE = "quarantine"
    FAIL = "fail"


class InvalidDataError(ValueError):
    """Raised when the input contains invalid rows and the policy is ``FAIL``."""


def check_invalid_rows(
    invalid_rows: DataFrame, on_invalid: InvalidDataPolicy
) -> DataFrame:
    """Return ``invalid_rows`` for quarantine, or raise on the first row under ``FAIL``."""
    if InvalidDataPolicy(on_invalid) is InvalidDataPolicy.FAIL and (
        row := invalid_rows.first()
    ):
        raise InvalidDataError(f"{row.reason} in {row.asDict()}")
    return invalid_rows
