"""Test quality metrics against a pure-Python reference and check per-group thresholds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from seriesmill.cluster import materialize
from seriesmill.llm import quality
from seriesmill.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    simulate_cluster,
    collect_multiset,
    documents,
    get_physical_plan,
    generate_text,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        len(tokens) < 50 or 100 * len(repeat_positions) > 50 * len(tokens),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "| ")


def test_metrics_match_python_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\n \n \na b\na b\r\n",
        "a b c b c b A b c",
    ]
    texts += [
        f"{generate_text(1, 25)} {generate_text(2, length)} {generate_text(1, 25)}"
        for length in (49, 50)
    ]
    rows = EDGE_CASE_ROWS + [(i, text, "en", "a") for i, text in enumerate(texts)]
    with simulate_cluster(spark):
        actual = collect_multiset(
            quality.evaluate_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
    assert actual == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _, _ in rows
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(i, generate_text(i, 100), "en", "news") for i in range(300)]
    rows += [
        (300 + i, with_symbols(generate_text(i, 100)), "en", "code") for i in range(60)
    ]
    symbol_heavy_text = with_symbols(generate_text(999, 100))
    group_keys = [("en", "code"), ("en", "news"), ("en", "rare"), (None, None)]
    rows += [(1000 + i, symbol_heavy_text, *key) for i, key in enumerate(group_keys)]
    rejected_df = quality.evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert set(collect_multiset(rejected_df, "doc_id", "outlier_in")) == {
        (1001 + i, "symbols") for i in range(3)
    }


def test_merged_sketches_approximate_overall_quartiles(spark):
    rows = [(i, generate_text(i, 60) + " " + "y" * i, "en", "a") for i in range(200)]
    splits = documents(spark, rows[:70]), documents(spark, rows[70:])
    first, second = (quality.build_sketches(quality.measure(df)) for df in splits)
    merged = (
        quality.compute_quartiles(first.union(second))
        .filter("signal = 'word_length'")
        .first()
    )
    lengths = [np.mean([*map(len, words(text))]) for _, text, _, _ in rows]
    exact = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    assert merged.documents == 200
    assert [merged.lower, merged.upper] == pytest.approx(exact, rel=0.01)


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = quality.filter_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = Counter(
        row for row in EDGE_CASE_ROWS if not reference_quality_metrics(row[1])[-1]
    )
    assert collect_multiset(filtered_df, *docs.columns[:4]) == expected


def test_filter_spreads_duplicate_rows_across_partitions(spark):
    row = {"doc_id": 1, "text": generate_text(1, 60), "lang": "en", "source": "a"}
    docs = spark.range(0, 8_000, 1, 16).withColumns(
        {name: lit(row[name]) for name in row}
    )
    with simulate_cluster(spark):
        partition_sizes = collect_multiset(
            quality.filter_quality(materialize(docs)).select(spark_partition_id())
        )
    assert partition_sizes.total() == 8_000
    assert max(partition_sizes.values()) < 8_000


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_quality_labels_within_tolerance(spark, data_root):
    verdicts_df = quality_verdicts(spark, f"{data_root}/sf0.01")
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    confusion_matrix = collect_multiset(
        verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for df in (verdicts_df, quality.measure(docs)):
        assert "Python" not in get_physical_plan(
            df
        ) and "Arrow" not in get_physical_plan(df)
