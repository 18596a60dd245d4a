"""Named queries: each applies one corpus operator, with standard settings, to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, unhex

from seriesmill.cluster import repartition_across_cores, file_size, new_scratch_dir
from seriesmill.llm.extraction import extract_main_text, fit_labeller_on_markup
from seriesmill.llm.language import fit_language_model, identify_languages
from seriesmill.llm.mixing import MixConfig, plan_mix
from seriesmill.llm.packing import tokenize_and_chunk, pack_chunks
from seriesmill.llm.quality import evaluate_quality
from seriesmill.llm.search import quantize, top_inner_products
from seriesmill.llm.sharding import assign_shards
from seriesmill.llm.simhash import find_near_duplicate_groups
from seriesmill.llm.text import byte_count, encode_utf8
from seriesmill.llm.tokens import Vocabulary, count_tokens
from seriesmill.llm.warc import read_archives, resolve_revisits, write_archives

MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, most_repeats=3)
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 64, 20, 20
SHARDS = 16

# Up to this size a Parquet file is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning across all cores if it is a single small file."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    files = df.inputFiles()
    is_single_small_file = (
        len(files) == 1 and file_size(spark, files[0]) <= _ROW_GROUP_BYTES
    )
    return repartition_across_cores(df) if is_single_small_file else df


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its group's thresholds."""
    results = evaluate_quality(load_table(spark, data_dir, "documents"))
    return results.drop("n_lines", "n_capitals")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_labeller_on_markup(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with source weights 5, 2, 1, 5, ..."""
    return plan_mix(load_table(spark, data_dir, "documents"), MIX_CONFIG)


TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    vector = quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = load_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(load_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read them back."""
    files = write_archives(
        load_table(spark, data_dir, "pages"), new_scratch_dir(spark, "archives")
    )
    output_cols = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    records = read_archives(files).select(*output_cols, "record_id", "refers_to_record")
    return resolve_revisits(records).select(*output_cols, "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    digests = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (byte_count("text") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("content"),
    )
    assignments = assign_shards(
        digests, SHARDS, col("size"), col("content"), col("doc_id")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into chunks that fit in one sequence, with a checksum for each chunk."""
    vocabulary = Vocabulary.load(docs.sparkSession, PACKING_VOCABULARY)
    chunks = tokenize_and_chunk(docs, vocabulary, SEQUENCE_TOKENS, END_ID)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 1,024 tokens and return their positions."""
    chunks = document_pieces(load_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging any over the 4,096-token context limit."""
    vocabulary = Vocabulary.load(spark, COUNTING_VOCABULARY)
    counts = count_tokens(load_table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
