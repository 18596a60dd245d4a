"""Quality rules whose thresholds adapt to each language and source.

Symbols are normal in source code and long words in German, so no fixed cutoff suits a mixed corpus.
Instead, each signal is summarised per language and source in a DDSketch (Masson, Rim and Lee,
2019): counts over logarithmic buckets, which merge by addition and therefore give the same
quantiles regardless of partitioning. A document is rejected if a signal lies far outside the
interquartile range of its group. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    min_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from seriesmill.cluster import materialize
from seriesmill.llm.frames import document_key, join_lookup, row_struct
from seriesmill.llm.text import WORD, null_to_empty, words

SYMBOL, CAPITAL = r"[#*$%&|<>]", r"\p{Lu}"
WINDOW_WORDS = 3

# Width ratio of consecutive sketch buckets; keeps the relative error of quantiles within 1%.
_BUCKET_GROWTH_FACTOR = 1.02
_SMALLEST_VALUE = 1e-9


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two per-document counts.

    Most documents in a group may have the same value, such as zero symbols. ``least_spread`` sets
    a minimum interquartile range so that small deviations are not flagged as outliers.
    """

    name: str
    count: str
    per: str
    least_spread: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.25, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.025),
    Signal("capitals", "n_capitals", "word_chars", 0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.075),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.075),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the fixed base rules and the thresholds derived from sketches.

    A threshold lies ``fence`` interquartile ranges beyond the quartile. A group with fewer than
    ``least_documents`` falls back to the merged sketches of its language, then of the whole corpus.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    fence: float = 6.0
    least_documents: int = 50
    signals: tuple[Signal, ...] = SIGNALS

    @property
    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.most_repeated_percent * n_words
        )
        return (n_words < self.least_words) | is_repetitive


def _sorted_ngrams(all_words: Column) -> Column:
    def build_ngram(first_word: Column, start: Column) -> Column:
        rest = [all_words[start + offset] for offset in range(1, WINDOW_WORDS)]
        return struct(
            concat_ws(" ", first_word, *rest).alias("words"), start.alias("start")
        )

    ngram_count = greatest(size(all_words) - (WINDOW_WORDS - 1), lit(0))
    return sort_array(transform(F.slice(all_words, 1, ngram_count), build_ngram))


def _repeated_word_count(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(ngrams, index + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    def get_word_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(WINDOW_WORDS)])

    repeated_positions = flatten(
        transform(F.filter(ngrams, is_repeated), get_word_positions)
    )
    return size(array_distinct(repeated_positions))


def measure(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, ``lang``, ``source`` and the counts used by the signals.

    Repeated word n-grams are found by sorting them within each row, which avoids a shuffle.
    """
    text = null_to_empty("text")
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_word_count(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
    }
    tokenized = docs.select(
        document_key("text", "lang", "source"),
        "lang",
        "source",
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        regexp_count(text, lit(CAPITAL)).alias("n_capitals"),
    )
    return tokenized.withColumn("windows", _sorted_ngrams(col("words"))).select(
        "key",
        "lang",
        "source",
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def build_sketches(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build sketches as rows of ``lang``, ``source``, ``signal``, ``bucket`` and ``documents``.

    Only documents that pass the base rules are included. To merge the sketches of several corpora
    or days, union their rows.
    """

    def bucketize(signal: Signal) -> Column:
        value = greatest(signal.value, lit(_SMALLEST_VALUE))
        bucket = ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
        return struct(lit(signal.name).alias("signal"), bucket.alias("bucket"))

    return (
        metrics.filter(~rules.base_failed)
        .select("lang", "source", inline(array(*map(bucketize, rules.signals))))
        .groupBy("lang", "source", "signal", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def compute_quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` and return each signal's ``lower`` and ``upper`` quartile.

    Each window partition holds one sketch, which has at most a few thousand buckets.
    """
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    sketch_window = Window.partitionBy(*keys, "signal")
    doc_count = F.sum("documents")
    cdf = doc_count.over(sketch_window.orderBy("bucket")) / doc_count.over(
        sketch_window
    )

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(when(col("share") >= probability, col("bucket")))
        return (
            2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), bucket) / (_BUCKET_GROWTH_FACTOR + 1)
        )

    lower = estimate_quantile(0.25).alias("lower")
    upper = estimate_quantile(0.75).alias("upper")
    with_cdf = merged.withColumn("share", cdf)
    return with_cdf.groupBy(*keys, "signal").agg(
        doc_count.alias("documents"), lower, upper
    )


def _scopes() -> Column:
    """Explode each row into three scopes, most specific first: group, language and corpus."""

    def build_scope(level: int, lang: Column, source: Column) -> Column:
        return struct(
            lit(level).alias("width"), lang.alias("lang"), source.alias("source")
        )

    lang = col("lang")
    source = col("source")
    wildcard = lit(None).cast("string")
    scopes = array(
        build_scope(0, lang, source),
        build_scope(1, lang, wildcard),
        build_scope(2, wildcard, wildcard),
    )
    return explode(scopes)


def with_thresholds(
    groups: DataFrame, sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``limits``, a map from signal to ``low`` and ``high``, to each (lang, source) row."""
    low = high = lit(None)
    for signal in rules.signals:
        iqr = greatest(col("upper") - col("lower"), lit(signal.least_spread))
        matches_signal = col("signal") == signal.name
        high = when(matches_signal, col("upper") + rules.fence * iqr).otherwise(high)
        if signal.can_be_too_low:
            low = when(matches_signal, col("lower") - rules.fence * iqr).otherwise(low)
    bounds = struct(coalesce(low, lit(0.0)).alias("low"), high.alias("high"))
    limits = (
        compute_quartiles(sketches.withColumn("scope", _scopes()), "scope")
        .filter((col("documents") >= rules.least_documents) | (col("scope.width") == 2))
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("signal", bounds))).alias("limits"))
    )
    eligible_level = when(col("limits").isNotNull(), col("scope.width"))
    return (
        groups.withColumn("scope", _scopes())
        .join(materialize(limits), "scope", "left")
        .groupBy(*groups.columns)
        .agg(min_by("limits", eligible_level).alias("limits"))
    )


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, sketches: DataFrame | None
) -> DataFrame:
    metrics = materialize(measure(docs)).withColumn("group", struct("lang", "source"))
    groups = metrics.groupBy("group", "lang", "source").agg(
        F.count("*").alias("matches")
    )
    sketches = build_sketches(metrics, rules) if sketches is None else sketches
    thresholds = with_thresholds(groups, sketches, rules).drop("lang", "source")

    def flag_outlier(signal: Signal) -> Column:
        limits = col("limits")[signal.name]
        return when(~signal.value.between(limits["low"], limits["high"]), signal.name)

    outliers = array_compact(array(*map(flag_outlier, rules.signals)))
    result_cols = {
        "base_failed": rules.base_failed,
        "kept": ~rules.base_failed & (size(outliers) == 0),
        "outlier_in": array_join(outliers, ","),
    }
    return (
        join_lookup(metrics, thresholds, "group")
        .withColumns(result_cols)
        .drop("group", "limits")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    Returns ``doc_id``, the counts from ``measure``, ``base_failed``, ``kept`` and ``outlier_in``,
    which lists the signals outside their thresholds. Thresholds are derived from ``sketches`` if
    provided, otherwise from ``docs``.

    Null or empty text has no words and fails the base rules. A null language or source is a valid
    grouping key. Rows with null or duplicate ids are each evaluated on their own content.
    Thresholds are inclusive, text is never truncated, and empty input produces empty output.
    """
    results = _compute_verdicts(docs, rules, sketches).drop("lang", "source")
    return results.select("key.doc_id", "*").drop("key")


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns."""
    passed = _compute_verdicts(docs, rules, sketches).filter("kept")
    passed_keys = passed.groupBy("key").agg(F.count("*").alias("matches"))
    keyed_docs = docs.select(document_key("text", "lang", "source"), row_struct())
    return join_lookup(keyed_docs, passed_keys, "key").select("row.*")
