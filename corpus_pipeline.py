"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory, and fits
any models or statistics it needs on its input. All stages but the last preserve the input columns,
including extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.cluster import materialize
from seriesmill.llm.language import filter_languages, fit_language_model
from seriesmill.llm.mixing import mix_sources
from seriesmill.llm.packing import pack_chunks
from seriesmill.llm.quality import filter_quality
from seriesmill.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    document_pieces,
    load_table,
)
from seriesmill.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, has no letters or has no confident language match.

    Rows are not dropped for having a null ``lang`` or for being duplicates.
    """
    return filter_languages(docs, fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source.

    Null languages and sources form their own groups. Duplicate rows are preserved.
    """
    return filter_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (up to 3x, keeping their ids) to match the source weights."""
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``token_ids`` and position in a sequence."""
    return pack_chunks(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing the output of each stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
