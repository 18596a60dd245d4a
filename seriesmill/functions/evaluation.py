"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, which would parse every cell
    or document twice. Spark does not push down filters on a generator's output.
    Like any generator, this must be the outermost expression of its column.
    """
    return explode(array(expression))


def bound(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expression`` once and pass it to ``func``, which may reference it repeatedly."""
    return transform(array(expression), func)[0]
