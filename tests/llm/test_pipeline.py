"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def test_each_stage_transforms_previous_output(spark, tmp_path):
    metadata = enumerate(zip(["en", "de", "es"] * 40, ["a", "b", "c", None] * 30))
    clean_rows = [
        (i, generate_text(100 + i, 600, lang), lang, source)
        for i, (lang, source) in metadata
    ]
    # Synthetic low-quality and duplicate documents for the stages to detect.
    dirty_rows = [
        (200, generate_text(1, 100).replace(" ", "### "), "en", "a"),
        (201, clean_rows[0][1], "en", "b"),
        (202, clean_rows[3][1].replace("\n", " "), "en", "b"),
    ]
    docs, ids_by_stage = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    identified, filtered, deduped, mixed, _ = ids_by_stage.values()
    assert 200 in identified and not identified.keys() & {9001, 9002, 9003, 9004}
    assert (
        {201, 202} <= filtered.keys()
        and not filtered.keys() & {200, 9005}
        and filtered[9009] == 4
    )
    assert filtered - deduped == {201: 1, 202: 1, 9009: 2} and deduped.keys() >= set(
        range(120)
    )
    assert mixed.keys() < deduped.keys() and max(mixed[i] for i in range(120)) > 1
    first_chunks = collect_multiset(docs.filter("piece = 0"), "doc_id")
    assert first_chunks == Counter((doc_id,) for doc_id in mixed.elements())


def test_empty_input_returns_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
