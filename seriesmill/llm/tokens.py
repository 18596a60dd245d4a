"""Compute token ids and token counts using a public tokenizer's vocabulary file.

Long texts are split into chunks at boundaries no token can span, and chunks are batched by byte
size. This keeps encoder memory independent of both text length and the number of rows per batch.
"""

import json
import os
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from seriesmill.llm.batches import batch_by_size
from seriesmill.llm.text import byte_count, sanitize_utf8

Encoder = Callable[[list[str]], list[list[int]]]

# Characters before which a text may be split, mapped to their representations in vocabularies.
_SEPARATORS = {" ": " ▁Ġ", "\n": "\nĊ", "\t": "\tĉ"}
_TOKEN_WHITESPACE_CHARS = r"\s▁ĠĊĉčł"
_BOUNDARY_PROBE = "One  two 3\n45 it's\n\n élan 東京。\nx\ty ,\t z q "

# Prepended to continuation chunks so that the tokenizer does not treat them as the start of a
# text. The prefix's own tokens are dropped after encoding.
_DUMMY_PREFIX = "a"

# The pre-tokenization pattern used by byte-level BPE tokenizers.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_sentencepiece_encoder(model: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: processor.encode(texts, num_threads=1)


def _build_huggingface_encoder(model: bytes) -> Encoder:
    # Disable parallelism by default because each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _extract_merge_ranks(
    config: dict,
) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return merge ranks and added token ids, or None if they do not fully define the tokenizer.

    Only byte-level BPE tokenizers with no extra options and with ids in merge order qualify.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    options = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
    ]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or len(added) > 1
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)))
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in alphabet + merged]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): id_
        for token, id_ in zip(alphabet + merged, ids)
    }
    return ranks, {token["content"]: token["id"] for token in added}


def _build_tiktoken_encoder(
    ranks: dict[bytes, int], added: dict[str, int]
) -> Callable[[str], list[int]]:
    encoding = tiktoken.Encoding(
        "vocabulary",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added,
    )
    return lambda text: encoding.encode(text, allowed_special="all")


def _parts(text: str, chunk_chars: int, separators: str) -> Iterator[tuple[str, str]]:
    """Yield (prefix, chunk) pairs, splitting after words but not after bracketed special tokens."""
    prefix, start = "", 0
    if separators and len(text) > chunk_chars:
        end_of_word = re.compile(rf"(?<=[^\s▁>\]])[{separators}]")
        while match := end_of_word.search(text, start + chunk_chars):
            yield prefix, text[start : match.start()]
            prefix, start = _DUMMY_PREFIX, match.start()
    yield prefix, text[start:]


def _find_safe_separators(encode: Encoder, tokens: Collection[str]) -> str:
    """Return the separators at which text can be split without changing its tokenization.

    A separator is safe if no token joins it to the preceding word, and if a probe text encodes to
    the same ids with and without splitting.
    """
    expected_ids, prefix_ids = encode([_BOUNDARY_PROBE, _DUMMY_PREFIX])

    def is_safe(separator: str) -> bool:
        spanning_pattern = re.compile(
            f"[^{_TOKEN_WHITESPACE_CHARS}][{_SEPARATORS[separator]}]"
        )
        first, *rest = encode([*map("".join, _parts(_BOUNDARY_PROBE, 1, separator))])
        chunked_ids = first + [id_ for ids in rest for id_ in ids[len(prefix_ids) :]]
        return chunked_ids == expected_ids and not any(
            map(spanning_pattern.search, tokens)
        )

    return "".join(filter(is_safe, _SEPARATORS))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that is broadcast to the executors, so they need no local copy of its file.

    Texts are split at the first of the ``separators`` after ``part_chars`` characters, or left
    unsplit if there is none.
    """

    shared: Broadcast
    is_json: bool
    separators: str
    part_chars: int = 8_192
    batch_bytes: int = 1 << 18

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> "Vocabulary":
        """Load a ``.json`` or SentencePiece file from ``directory`` (or ``$TOKENIZER_DIR``)."""
        model = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        if is_json := name.endswith(".json"):
            config = json.loads(model)
            encode = _build_huggingface_encoder(model)
            ranks = _extract_merge_ranks(config)
            # Unigram models store their vocabulary as (token, score) pairs.
            tokens = list(dict(config["model"]["vocab"]))
            tokens += [added["content"] for added in config["added_tokens"]]
        else:
            encode = _build_sentencepiece_encoder(model)
            ranks = None
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            tokens = processor.id_to_piece(list(range(processor.get_piece_size())))
        broadcast_model = spark.sparkContext.broadcast((model, ranks))
        return cls(broadcast_model, is_json, _find_safe_separators(encode, tokens))

    def _encoder(self) -> Encoder:
        model, ranks = self.shared.value
        if not ranks:
            return (
                _build_huggingface_encoder(model)
                if self.is_json
                else _build_sentencepiece_encoder(model)
            )
        # tiktoken produces the same ids four times as fast, but performs poorly on very long words.
        fast_encode = _build_tiktoken_encoder(*ranks)
        get_fallback = cache(lambda: _build_huggingface_encoder(model))
        return lambda texts: [
            (
                fast_encode(text)
                if len(text) <= 2 * self.part_chars
                else get_fallback()([text])[0]
            )
            for text in texts
        ]

    def open(self) -> Callable[[pa.Array], Iterator[tuple[int, list[int]]]]:
        """Return a function that yields (row index, token ids) for each text chunk, in order.

        Call this inside a task. Every row yields at least one chunk. No BOS, EOS or padding tokens
        are added.
        """
        encode = self._encoder()
        prefix_lengths = {"": 0, _DUMMY_PREFIX: len(*encode([_DUMMY_PREFIX]))}

        def encode_chunks(texts: pa.Array) -> Iterator[tuple[int, list[int]]]:
            chunks = (
                (row, prefix_lengths[prefix], prefix + chunk)
                for row, text in enumerate(texts)
                for prefix, chunk in _parts(
                    text.as_py() or "", self.part_chars, self.separators
                )
            )
            for batch in batch_by_size(
                chunks, lambda x: len(x[2].encode()), self.batch_bytes
            ):
                for (row, prefix_len, _), ids in zip(
                    batch, encode([chunk for *_, chunk in batch])
                ):
                    yield row, ids[prefix_len:]

        return encode_chunks


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a text. The token ids never leave the Python worker."""

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_chunks = vocabulary.open()
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row, ids in encode_chunks(texts):
                counts[row] += len(ids)
            yield pa.array(counts)

    return count_batch_tokens(sanitize_utf8(text))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    Null text is treated as empty, texts are never truncated, and invalid UTF-8 is tokenized as
    U+FFFD. Rows with null or duplicate ids are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    n_tokens = token_count("text", vocabulary).alias("n_tokens")
    return docs.select("doc_id", byte_count("text").alias("n_bytes"), n_tokens)
