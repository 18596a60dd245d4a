"""Test handling of invalid UTF-8, which Spark strings allow and web crawls contain."""

import pytest
from pyspark.sql.functions import col, lit

from seriesmill.llm.extraction import extract_main_text, fit_labeller
from seriesmill.llm.language import fit_language_model, identify_languages
from seriesmill.llm.page_blocks import split_blocks
from seriesmill.llm.queries import COUNTING_VOCABULARY, document_pieces
from seriesmill.llm.tokens import Vocabulary, count_tokens
from seriesmill.llm.warc import read_archives, write_archives
from tests.llm.corpus import collect_multiset

# Synthetic test data: Latin-1 bytes that are not valid UTF-8.
INVALID_UTF8 = "un café très noir".encode("latin-1")
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


def create_single_row_df(spark, content: bytes):
    """Create a single-row DataFrame with both document and page columns."""
    text = col("content").cast("string")
    columns = dict(doc_id=lit(1).cast("long"), page_id=lit(1), lang=lit("fr"))
    df = spark.createDataFrame([(content,)], "content binary").coalesce(1)
    return df.withColumns(columns | dict(text=text, html=text, url=text))


def languages(docs):
    return identify_languages(docs, fit_language_model(docs))


def token_counts(docs):
    vocabulary = Vocabulary.load(docs.sparkSession, COUNTING_VOCABULARY)
    return count_tokens(docs, vocabulary).select("n_tokens")


@pytest.mark.parametrize("operator", [languages, token_counts, document_pieces])
def test_invalid_bytes_are_read_as_replacement_characters(spark, operator):
    expected = collect_multiset(
        operator(create_single_row_df(spark, REPAIRED_TEXT.encode()))
    )
    assert (
        expected
        and collect_multiset(operator(create_single_row_df(spark, INVALID_UTF8)))
        == expected
    )


def test_extracts_text_from_page_with_invalid_bytes(spark):
    accept_all_labeller = fit_labeller(
        [(split_blocks(REPAIRED_TEXT), [1.0])], updates=30
    )
    assert (
        extract_main_text(
            create_single_row_df(spark, INVALID_UTF8), accept_all_labeller
        )
        .first()
        .text
        == REPAIRED_TEXT
    )


def test_archive_round_trip_preserves_invalid_bytes(spark, tmp_path):
    records_df = read_archives(
        write_archives(create_single_row_df(spark, INVALID_UTF8), str(tmp_path))
    )
    assert collect_multiset(records_df, "url", "payload") == {
        (REPAIRED_TEXT.replace(" ", "%20"), INVALID_UTF8): 1
    }
