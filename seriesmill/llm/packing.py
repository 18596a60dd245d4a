"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Chunks of equal length are interchangeable, so best-fit decreasing runs on the length histogram,
whose size depends only on the capacity. Each chunk is then assigned the planned slot that matches
its rank among chunks of the same length.
"""

import bisect
import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesmill.llm.batches import batch_by_size
from seriesmill.llm.frames import join_by_row_id, integer_divide, materialize_with_ids
from seriesmill.llm.text import sanitize_utf8
from seriesmill.llm.tokens import Vocabulary
from seriesmill.operators.ordering import with_row_number

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_BATCH_BYTES = 4 << 20


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``token_ids``
    (little-endian uint32). Only a document's first chunk can be partial. Null or empty text yields
    only the EOS token, and invalid UTF-8 is replaced with U+FFFD. Rows with null or duplicate ids
    are chunked independently, other columns are ignored, and empty input produces empty output.
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA)))

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode_parts = vocabulary.open()
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, parts in itertools.groupby(
                encode_parts(batch["text"]), lambda part: part[0]
            ):
                all_ids = itertools.chain.from_iterable(ids for _, ids in parts)
                ids = np.fromiter(itertools.chain(all_ids, [eos_id]), "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for chunk_index, (start, end) in enumerate(
                    itertools.pairwise([0, *ends])
                ):
                    yield doc_ids[row], chunk_index, start, end - start, ids[
                        start:end
                    ].tobytes()

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            generate_chunks(batches), lambda row: len(row[-1]) + 64, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return docs.select("doc_id", sanitize_utf8("text").alias("text")).mapInArrow(
        chunk_partition, _CHUNK_SCHEMA
    )


class SlotRange(NamedTuple):
    """Slots for chunks of one length with ranks in ``[first_rank, end_rank)``.

    Chunks are assigned round-robin to ``sequences`` consecutive sequences starting at
    ``first_sequence``, which separates duplicates. Each sequence is filled from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    sequences: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Identically filled sequences are handled as one range. Each length adds at most two ranges,
    and a range's free space is at least halved whenever it is used, so the plan has at most
    2 * capacity * (log2(capacity) + 1) entries regardless of the number of chunks.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    plan, num_sequences = [], 0
    free_spaces: list[int] = []
    open_ranges: dict[int, list[range]] = defaultdict(list)

    def add_open_range(free_space: int, sequences: range) -> None:
        if free_space and sequences:
            bisect.insort(free_spaces, free_space)
            open_ranges[free_space].append(sequences)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect.bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_fit) if best_fit < len(free_spaces) else capacity
            )
            # A sequence remains the best fit as long as another chunk of this length fits in it.
            chunks_per_sequence = min(free_space // length, count - rank)
            num_needed = (count - rank) // chunks_per_sequence
            sequences = (
                open_ranges[free_space].pop()
                if free_space < capacity
                else range(num_sequences, num_sequences + num_needed)
            )
            used = sequences[:num_needed]
            num_sequences = max(num_sequences, sequences.stop)
            end_rank = rank + chunks_per_sequence * len(used)
            plan.append(
                SlotRange(
                    length, rank, end_rank, used.start, len(used), capacity - free_space
                )
            )
            add_open_range(free_space - chunks_per_sequence * length, used)
            add_open_range(free_space, sequences[num_needed:])
            rank = end_rank
    return plan


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets its own slot, including duplicates and rows with null ids, and offsets have no
    gaps. Chunks of equal length are ranked by ``doc_id`` and ``piece`` in evenly sized partitions
    to avoid skew from the many full-length chunks. Other columns are shuffled once, and existing
    ``sequence_id`` or ``offset`` columns are replaced. Empty input produces empty output, and a
    length outside 1 to ``capacity`` raises ``ValueError``.
    """
    materialized = materialize_with_ids(
        chunks, length=col("length"), order=struct("doc_id", "piece")
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = plan_slots(histogram, capacity)
    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, itertools.accumulate(map(histogram.get, lengths), initial=0))
    )
    names = ["slot_length", *SlotRange._fields[1:], "shorter_pieces"]
    table = np.array([(*slots, rank_offsets[slots.length]) for slots in plan], np.int64)
    columns = dict(zip(names, table.reshape(-1, len(names)).T))
    slots = chunks.sparkSession.createDataFrame(pa.table(columns))

    ranked = with_row_number(
        materialized.drop("row"), ["length", "order", "row_id"], "number"
    )
    rank = col("number") - 1 - col("shorter_pieces")
    in_range = (rank >= col("first_rank")) & (rank < col("end_rank"))
    slot_index = rank - col("first_rank")
    num_sequences = col("sequences")
    assigned = ranked.join(
        broadcast(slots), (col("length") == col("slot_length")) & in_range
    )
    sequence_id = (col("first_sequence") + slot_index % num_sequences).alias(
        "sequence_id"
    )
    offset = (
        col("first_offset") + integer_divide(slot_index, num_sequences) * col("length")
    ).alias("offset")
    return join_by_row_id(materialized, assigned.select("row_id", sequence_id, offset))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into ``token_ids``, ``offsets`` and ``doc_ids``.

    Each group holds at most one sequence's tokens.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
