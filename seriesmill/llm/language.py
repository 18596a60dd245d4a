"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Unlike a flat classifier over all languages, an SVM that only separates Spanish from Portuguese
can concentrate its weights on the features that distinguish the two.
"""

import itertools
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, create_map, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from seriesmill.cluster import repartition_across_cores, materialize
from seriesmill.llm.batches import slice_by_bytes
from seriesmill.llm.frames import hash_uniform, row_struct
from seriesmill.llm.text import sanitize_utf8

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code. All other labels form one more group.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Limit the model size because it is broadcast. Each SVM takes 64 kB.
MOST_LANGUAGES, MOST_MACHINES = 500, 2_000

_FEATURE_BITS, _LONGEST_GRAM = 14, 4
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 20

# Each full training text is augmented with an excerpt of at most this many words.
_EXCERPT_WORDS = 12
_COST, _EPOCHS = 4.0, 8

# A logistic function maps margins to confidences: 0.5 at the decision boundary, 0.98 at the margin.
_CONFIDENCE_SLOPE = 4.0

Features = tuple[np.ndarray, np.ndarray]
_EXAMPLE_SCHEMA = pa.schema(
    {
        "lang": "string",
        "digest": "int64",
        "part": "int32",
        "indices": "binary",
        "values": "binary",
    }
)


def _extract_features(text: str) -> Features:
    """Return the hashed 1- to 4-grams of the full text as a sparse unit vector."""
    padded = f" {text.lower()} "
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + _LONGEST_GRAM - 1]
        chars = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes, ngrams = np.zeros_like(chars), []
        for offset in range(min(_LONGEST_GRAM, len(chars))):
            hashes = (hashes[: len(chars) - offset] + chars[offset:]) * _HASH_MULTIPLIER
            ngrams.append(hashes[:_CHUNK_CHARS])
        counts += np.bincount(
            np.concatenate(ngrams) >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    vectors = [
        (
            np.frombuffer(indices.as_buffer(), np.int16),
            np.frombuffer(values.as_buffer(), "float32"),
        )
        for indices, values in zip(examples["indices"], examples["values"])
    ]
    signs = examples["sign"].to_pylist()
    duals = [0.0] * len(examples)
    order = np.lexsort([examples[name].to_numpy() for name in ("part", "digest")])
    weights = np.zeros(_NUM_FEATURES, np.float32)
    diagonal = 0.5 / _COST
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(order).tolist():
            (indices, values), sign = vectors[i], signs[i]
            gradient = (
                sign * float(weights.take(indices) @ values) - 1 + diagonal * duals[i]
            )
            if step := max(-gradient / (1 + diagonal), -duals[i]):
                duals[i] += step
                weights[indices] += step * sign * values
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


# Class names and a weight matrix with one column per class pair, in ``combinations`` order.
OneVsOneClassifier = tuple[list[str], np.ndarray]


def _fit_one_vs_one_classifiers(
    vectors: DataFrame, class_maps: list[dict[str, list[str]]]
) -> list[OneVsOneClassifier]:
    """Fit a one-vs-one classifier for each mapping of class names to languages.

    Each binary SVM is fitted in a separate task.
    """
    class_pairs = [
        list(itertools.combinations(class_map.values(), 2)) for class_map in class_maps
    ]
    if sum(map(len, class_pairs)) > MOST_MACHINES:
        raise ValueError(
            "too many pairs of languages; divide them into smaller families"
        )
    svm_labels = [
        (svm_id, language, sign)
        for svm_id, pair in enumerate(itertools.chain(*class_pairs))
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    svm_labels = vectors.sparkSession.createDataFrame(
        svm_labels, "machine int, lang string, sign int"
    )
    examples_by_svm = vectors.join(broadcast(svm_labels), "lang").groupBy("machine")
    fitted = examples_by_svm.applyInArrow(
        _fit_svm, "machine int, weights binary"
    ).collect()
    svm_weights = (np.frombuffer(weights, np.float32) for _, weights in sorted(fitted))
    matrices = [
        np.fromiter(svm_weights, (np.float32, _NUM_FEATURES), len(pairs))
        for pairs in class_pairs
    ]
    return [
        (list(class_map), weights.T.copy())
        for class_map, weights in zip(class_maps, matrices)
    ]


def _predict_class(
    classifier: OneVsOneClassifier, features: Features
) -> tuple[str, float]:
    """Return the class with the most pairwise votes and the confidence of its smallest margin."""
    (names, weights), (indices, values) = classifier, features
    votes = [0] * len(names)
    min_margins = [np.inf] * len(names)
    pairs = itertools.combinations(range(len(names)), 2)
    for (i, j), margin in zip(pairs, (values @ weights.take(indices, 0)).tolist()):
        votes[i if margin >= 0 else j] += 1
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best = max(range(len(names)), key=lambda index: (votes[index], min_margins[index]))
    return names[best], float(1 / (1 + np.exp(-_CONFIDENCE_SLOPE * min_margins[best])))


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        return sorted(
            name for names, _ in self.within_family.values() for name in names
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the product of the stage confidences."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.families, self.within_family)
        )
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        def classify(text: str | None) -> tuple[str, float]:
            family_classifier, language_classifiers = broadcast_model.value
            if not language_classifiers or not _has_letter(text):
                return UNDETERMINED, 0.0
            features = _extract_features(text)
            family, family_confidence = _predict_class(family_classifier, features)
            language, confidence = _predict_class(
                language_classifiers[family], features
            )
            return language, family_confidence * confidence

        @arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return pa.array([classify(text.as_py()) for text in texts], result_type)

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter.
        return predict_udf.asNondeterministic()(sanitize_utf8(text))


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _balanced_sample(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Sample at most ``max_texts`` distinct texts, roughly balanced across languages."""
    counts = dict(labelled.groupBy("lang").count().take(MOST_LANGUAGES + 1))
    if len(counts) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    if not counts:
        return labelled
    count_map = create_map(*map(lit, itertools.chain(*counts.items())))
    expected_rank = hash_uniform("text") * count_map[col("lang")]
    sampled = labelled.filter(expected_rank < max_texts / len(counts)).distinct()
    return repartition_across_cores(
        sampled.orderBy(expected_rank, "lang").limit(max_texts)
    )


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_examples(row: dict) -> Iterator[dict]:
        words = row["text"].split()
        rng = np.random.default_rng(abs(row["digest"]))
        start = rng.integers(len(words) or 1)
        length = rng.integers(_EXCERPT_WORDS) + 1
        for part, text in enumerate(
            [row["text"], " ".join(words[start : start + length])]
        ):
            if _has_letter(text):
                indices, values = _extract_features(text)
                vector = {
                    "indices": indices.astype(np.int16).tobytes(),
                    "values": values.tobytes(),
                }
                yield row | {"part": part} | vector

    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _CHUNK_CHARS):
            records = [
                example
                for row in batch[row_slice].to_pylist()
                for example in build_examples(row)
            ]
            yield pa.RecordBatch.from_pylist(records, _EXAMPLE_SCHEMA)


def fit_language_model(
    docs: DataFrame,
    max_texts: int = 4_000,
    families: Mapping[str, Collection[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``max_texts`` documents.

    The sample is deduplicated, balanced across languages and selected by text hash, so it does not
    depend on partitioning. Full texts are encoded as bounded-size vectors, and only the fitted
    weights are collected. Rows with no language label or no letters are ignored.
    """
    labelled = docs.select("lang", "text").filter(col("lang").isNotNull())
    vectors = materialize(
        _balanced_sample(labelled, max_texts)
        .filter(col("text").isNotNull())
        .withColumn("text", sanitize_utf8("text"))
        .withColumn("digest", xxhash64("lang", "text"))
        .mapInArrow(_generate_training_examples, from_arrow_schema(_EXAMPLE_SCHEMA))
    )
    family_lookup = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family: dict[str, list[str]] = {}
    for [language] in sorted(vectors.select("lang").distinct().collect()):
        languages_by_family.setdefault(family_lookup.get(language, "other"), []).append(
            language
        )
    languages_by_family = dict(sorted(languages_by_family.items()))
    class_maps = [
        {language: [language] for language in members}
        for members in languages_by_family.values()
    ]
    family_classifier, *language_classifiers = _fit_one_vs_one_classifiers(
        vectors, [languages_by_family, *class_maps]
    )
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and a 0-1 ``score``.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
    the model has no languages. Invalid UTF-8 is replaced with U+FFFD. Ties are broken
    alphabetically. Rows with null or duplicate ids are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    prediction = model.predict(docs.sparkSession, col("text"))
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows classified as a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. All columns and duplicate rows are
    preserved. Texts with no letters are dropped; a model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = set(model.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    return (
        docs.select(
            row_struct(), model.predict(docs.sparkSession, col("text")).alias("found")
        )
        .filter(col("found.lang_pred").isin(sorted(allowed_languages)))
        .filter(col("found.score") >= min_score)
        .select("row.*")
    )
