"""Tests for language identification on unseen text."""

from collections import Counter

import numpy as np
import pytest

from seriesmill.llm import language
from seriesmill.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    documents,
    generate_text,
)

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 60, lang), lang, "a")
    for lang in SYLLABLES
    for doc_id in range(100, 160)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(documents(spark, TRAINING_ROWS + EDGE_CASE_ROWS))


def test_groups_related_languages_by_family_and_distinguishes_them(spark, model):
    families = {name: members for name, (members, _) in model.within_family.items()}
    assert families == {"germanic": ["de", "en"], "romance": ["es", "pt"]}
    langs = list(SYLLABLES) * 50
    # The language and source labels are intentionally wrong; predictions must not depend on them.
    rows = [
        (doc_id, generate_text(1000 + doc_id, 15, lang).upper(), "xx", "b")
        for doc_id, lang in enumerate(langs)
    ]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert sum(row.lang_pred == langs[row.doc_id] for row in predictions) >= 198
    assert all(0 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 150_000, "de") + " " + generate_text(2, 600_000, "es")
    predictions_df = language.identify_languages(
        documents(spark, [(1, text, None, None)]), model
    )
    assert predictions_df.first().lang_pred == "es"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.identify_languages(
        documents(spark, EDGE_CASE_ROWS), model
    )
    assert collect_multiset(predictions_df, "doc_id") == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )
    undetermined = collect_multiset(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == Counter(
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004, None)
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    english_rows = [
        (doc_id, generate_text(doc_id, 20), "en", "a") for doc_id in range(3_000)
    ]
    docs_df = documents(spark, english_rows + TRAINING_ROWS, clashing=False)
    sample_counts = collect_multiset(
        language._balanced_sample(docs_df.select("lang", "text"), 160), "lang"
    )
    assert sample_counts.total() <= 160 and min(sample_counts.values()) > 20
    first_model, second_model = (
        language.fit_language_model(docs_df.repartition(n), 160) for n in (1, 7)
    )
    assert np.array_equal(first_model.families[1], second_model.families[1])


def test_filter_keeps_target_languages_and_preserves_columns(spark, model):
    english_rows = [row for row in EDGE_CASE_ROWS if row[0] in (9009, None) and row[1]]
    docs_df = documents(
        spark,
        [
            *english_rows,
            *EDGE_CASE_ROWS[:4],
            (1, generate_text(1, 40, "pt"), "en", "a"),
        ],
    )
    filtered_df = language.filter_languages(docs_df, model, wanted=["en"])
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df, *docs_df.columns[:4]) == Counter(english_rows)


def test_handles_zero_or_one_training_language(spark):
    docs_df = documents(spark, [(1, "Some words", None, None), (2, "42", None, None)])
    empty_model = language.fit_language_model(docs_df)
    assert set(
        collect_multiset(language.identify_languages(docs_df, empty_model), "lang_pred")
    ) == {("und",)}
    assert set(
        collect_multiset(language.filter_languages(docs_df, empty_model), "doc_id")
    ) == {(1,)}
    single_lang_model = language.fit_language_model(
        documents(spark, [(1, "abc", "zz", None)])
    )
    assert set(
        collect_multiset(language.identify_languages(docs_df, single_lang_model))
    ) == {(1, "zz", 1.0), (2, "und", 0.0)}
    assert language.identify_languages(
        documents(spark, []), single_lang_model
    ).isEmpty()


def test_held_out_accuracy_on_dataset(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    predictions_df = (
        document_languages(spark, f"{data_root}/sf0.01")
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    outcomes = collect_multiset(predictions_df.selectExpr("lang = lang_pred"))
    assert outcomes.total() > 300 and outcomes[True,] >= 0.98 * outcomes.total()
