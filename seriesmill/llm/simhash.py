"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before comparison, so exact duplicates add no comparison cost.
``anchors`` builds edges between distinct fingerprints, and ``components`` finds their connected
components.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lower, lpad, struct

from seriesmill.cluster import materialize
from seriesmill.llm.anchors import build_hamming_edges
from seriesmill.llm.components import connected_components
from seriesmill.llm.frames import document_key, join_lookup, row_struct
from seriesmill.llm.text import encode_utf8

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_SEED)
    )
    hashes = np.fromiter(hashes, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a fingerprint from the bits set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(encode_utf8(text))


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key("text"), fingerprint))


def _group_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's ``first`` document, ``matches`` count and component ``root``."""
    nulls_last = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), count("*").alias("matches")
        )
    )
    roots = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Documents are connected when the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, or null if all
    its ids are null.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved, and sharing an id does not connect documents. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprinted = _materialize_fingerprints(docs, shingle_words)
    grouped = materialize(_group_fingerprints(fingerprinted, max_distance))
    component_ids = grouped.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id"), count("*").alias("matches")
    )
    components = join_lookup(grouped, component_ids, "root").drop("root", "first")
    return join_lookup(fingerprinted, components, "fingerprint").select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with columns unchanged.

    The row with the smallest id is kept, with nulls sorting last. Ties are broken by a hash of the
    text, then arbitrarily.
    """
    grouped = _group_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = grouped.groupBy("root").agg(F.min("first")["key"].alias("key"))
    distinct_rows = docs.select(document_key("text"), row_struct()).dropDuplicates(
        ["key"]
    )
    return distinct_rows.join(canonical_keys, "key", "left_semi").select("row.*")
