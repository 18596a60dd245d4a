"""Weighted source mixing by balanced sampling with the cube method (Deville and Tillé, 2004).

At a sampling rate of 1.4, each document gets one guaranteed copy and a second with probability
0.4. Independent Bernoulli sampling would miss the target by many long documents. The cube method
instead runs a random walk on the inclusion probabilities, preserving the expected token and
document counts, until all but two are 0 or 1. This *flight phase* runs in bounded-size blocks,
whose undecided units are merged for the next round. A source's last round stops slightly earlier,
and the *landing phase* picks the best rounding of the remaining dozen documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from seriesmill.cluster import materialize
from seriesmill.llm.frames import integer_divide, document_key, join_lookup, row_struct
from seriesmill.llm.text import word_count
from seriesmill.operators.ordering import with_row_number

_PROBABILITY_TOLERANCE = 1e-9

# The landing phase enumerates all roundings of this many units. With only the minimum of two left
# by the flight phase, one long document could keep a small source far from its target.
_LANDING_UNITS = 12

# Relative token error above which a sample is redrawn, and the maximum number of attempts.
_NEAR_ENOUGH, _APPROACHES = 0.001, 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence
    assigned cyclically to the sources in code point order, nulls last. The output is ``share``
    times the corpus size, provided no source has to be repeated more than ``most_repeats`` times.
    Each task balances about ``block_documents`` documents at a time.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    most_repeats: int = 3
    seed: int = 0
    block_documents: int = 1_024

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.block_documents < 8:
            raise ValueError(
                "a recipe needs weights of 0 or more, and blocks of 8 or more"
            )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    source = col("source")
    if isinstance(config.weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in config.weights])
    numbered = with_row_number(sources, [source.isNull(), source], "place")
    weight_index = ((col("place") - 1) % len(config.weights)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("place")


def with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` size column to rows of ``source`` and ``source_size``.

    Allocations exceeding ``most_repeats`` are redistributed to the other sources by weight until
    none exceeds its cap. Each iteration is one aggregation, regardless of the number of sources.
    """
    weighted = materialize(_with_weights(sources, config))
    limit = config.most_repeats * col("source_size")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = limit <= weight * scale
        total_size, capped_size, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (config.share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(limit.cast("double"), weight * scale)
            return weighted.withColumn("target", target).drop("weight")
        scale = next_scale


def _balanced_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project an increase in the first probability onto the null space of both constraints.

    Probabilities close to 0 or 1 absorb only a small part of the adjustment.
    """
    weights = chances * (1 - chances)
    weights /= weights.sum()
    deviations = sizes - sizes[0]
    deviations -= weights @ deviations
    variance = weights @ deviations**2
    direction = -weights * (
        1 + deviations * (deviations[0] / variance if variance else 0)
    )
    direction[0] += 1
    return direction


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, leave: int = 2
) -> np.ndarray:
    """Run the flight phase until at most ``leave`` inclusion probabilities are fractional.

    Preserves the token and document totals and each probability's expected value. Documents are
    given and decided in descending size order, leaving the short ones for the landing phase.
    """
    chances = chances.astype(float)
    sizes = sizes.astype(float)
    while (
        len(
            undecided := np.flatnonzero(
                np.minimum(chances, 1 - chances) > _PROBABILITY_TOLERANCE
            )
        )
        > leave
    ):
        if sizes[undecided[1]] == sizes[undecided[-1]]:
            # Units of equal size can offset each other, but not a unit of a different size.
            undecided = undecided[1:]
        current = chances[undecided]
        direction = _balanced_direction(current, sizes[undecided])
        slack = np.where(direction > 0, 1 - current, current)
        magnitude = np.abs(direction)
        max_forward = 1 / (magnitude / slack).max()
        max_backward = 1 / (magnitude / (1 - slack)).max()
        step = (
            max_forward
            if random.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        chances[undecided] = current + step * direction
    rounded = chances.round()
    rounded[undecided] = chances[undecided]
    return rounded


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the landing phase, rounding the few remaining fractional probabilities.

    Minimizes the token error while keeping the document count error below two.
    """
    undecided = np.flatnonzero(chances % 1)
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    residuals = roundings - chances[undecided]
    token_errors = np.abs(residuals @ sizes[undecided])
    doc_errors = np.abs(residuals.sum(axis=1))
    sample = chances.copy()
    sample[undecided] = roundings[
        np.lexsort((doc_errors, token_errors, doc_errors >= 2))[0]
    ]
    return sample


def fly_and_land(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run both phases and return the first sample within the token tolerance, or else the closest.

    The flight phase can exhaust the short documents before a very long one is decided. Rejecting
    such a sample biases that document's inclusion probability, but keeps its source on target.
    """

    def compute_token_error(sample: np.ndarray) -> float:
        return abs((sample - chances) @ sizes)

    samples = []
    for _ in range(_APPROACHES):
        samples.append(land(fly(chances, sizes, random, _LANDING_UNITS), sizes))
        if compute_token_error(samples[-1]) <= max(_NEAR_ENOUGH * chances @ sizes, 1):
            break
    return min(samples, key=compute_token_error)


def _balance_block(units: pa.Table) -> pa.Table:
    units = units.sort_by([("size", "descending"), ("draw", "ascending")])
    chances = units["chance"].to_numpy()
    sizes = units["size"].to_numpy()
    num_blocks = units["blocks"][0].as_py()
    rng = np.random.default_rng([abs(units["draw"][0].as_py()), num_blocks])
    chances = (fly_and_land if num_blocks == 1 else fly)(chances, sizes, rng)
    return units.set_column(
        units.schema.get_field_index("chance"), "chance", pa.array(chances)
    )


def _compute_copy_counts(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the row count (``matches``), total ``copies`` and source statistics per ``key``.

    The expected copy counts of duplicate rows are summed. The integer part is guaranteed and the
    fraction is sampled as one unit, so duplicates count as a single document in the landing phase.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("matches")
    )
    targets = with_targets(sources, config).withColumns(
        {
            "group": struct("source"),
            "blocks": ceil(col("matches") / config.block_documents),
        }
    )
    max_blocks = targets.agg(F.max("blocks")).first()[0] or 1
    units = doc_sizes.groupBy("key", struct("source").alias("group")).agg(
        avg("size").alias("size"), count("*").alias("matches")
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)) * col(
        "matches"
    )
    undecided = join_lookup(units, targets.drop("source"), "group").withColumns(
        {
            "chance": expected_copies - floor(expected_copies),
            "draw": xxhash64("key", lit(config.seed)),
        }
    )
    decided_dfs = []
    is_decided = col("chance") % 1 == 0
    while True:
        blocks = undecided.withColumn("block", pmod("draw", "blocks"))
        balanced = blocks.groupBy("group", "block").applyInArrow(
            _balance_block, blocks.schema.toNullable()
        )
        round_result = materialize(balanced.drop("block"))
        decided_dfs.append(round_result.filter(is_decided))
        if max_blocks == 1:
            break
        max_blocks = math.ceil(2 * max_blocks / config.block_documents)
        next_num_blocks = ceil(2 * col("blocks") / config.block_documents)
        undecided = round_result.filter(~is_decided).withColumn(
            "blocks", next_num_blocks
        )
    copies = (floor(expected_copies) + col("chance").cast("long")).alias("copies")
    decided = reduce(DataFrame.unionByName, decided_dfs)
    return decided.select("key", "matches", "source_size", "target", copies)


def _with_copies(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join ``copy_counts`` on ``key``, distributing each key's ``copies`` evenly over its rows."""
    copies = col("copies")
    matches = col("matches")
    remainder = col("spare")
    per_row_counts = {
        "copies": integer_divide(copies, matches).cast("int"),
        "spare": copies % matches,
    }
    copy_counts = copy_counts.withColumns(per_row_counts)
    evenly_split = join_lookup(
        df, copy_counts.filter(remainder == 0).drop("spare"), "key"
    )
    if copy_counts.filter(remainder > 0).isEmpty():
        return evenly_split
    duplicates = join_lookup(df, copy_counts.filter(remainder > 0), "key")
    with_ids = materialize(
        duplicates.withColumn("row_id", monotonically_increasing_id())
    )
    numbered = with_row_number(with_ids, ["row_id"], "number", keys=["key"])
    extra_copy = (col("number") <= remainder).cast("int")
    return evenly_split.union(
        numbered.withColumn("copies", copies + extra_copy).select(evenly_split.columns)
    )


def _materialize_sizes(docs: DataFrame, size: Column | None) -> DataFrame:
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    return materialize(
        docs.select(document_key("text", "source"), "source", size.alias("size"))
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``size`` (word count by default), ``source_size``, ``target``, ``taken``,
    ``copies`` and ``source``. A source misses its target by at most half of its largest document.
    The result depends on the rows and the seed, not on row order or partitioning.

    Null or empty texts have size 0, and sources of size 0 are excluded. Null is treated as its own
    source. Rows with the same id, text and source are interchangeable, and their copy counts may
    differ by one. Size ties are broken by hash. Ids may be null, other columns are ignored, and
    empty input produces empty output.
    """
    doc_sizes = _materialize_sizes(docs, size)
    sampled_size = (col("size") * col("copies")).alias("taken")
    return _with_copies(doc_sizes, _compute_copy_counts(doc_sizes, config)).select(
        "key.doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving all columns unchanged."""
    copy_counts = _compute_copy_counts(_materialize_sizes(docs, size), config).filter(
        col("copies") > 0
    )
    keyed_docs = docs.select(document_key("text", "source"), row_struct())
    return (
        _with_copies(keyed_docs, copy_counts.select("key", "matches", "copies"))
        .select("row", explode(array_repeat(lit(0), "copies")))
        .select("row.*")
    )
