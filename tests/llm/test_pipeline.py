"""Test that each corpus pipeline stage removes exactly the test documents that target it."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.operators import joins
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from tests.llm.corpus import mutate_text, documents, generate_text
from tests.llm.test_packing import reference_packing


def write_data_dir(spark, data_dir, docs: list[tuple], items: list[tuple]) -> str:
    metadata_columns = {
        "source": F.when(F.col("doc_id") > 1, "site"),
        "n_chars": F.length("text").cast("long"),
    }
    documents(spark, docs).withColumns(metadata_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "item_id bigint, text string", items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_each_stage_removes_expected_documents(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    first, second, third, fourth, benchmark_text = (
        generate_text(rng, 200, 10**6) for _ in range(5)
    )
    clean_docs = [
        (1, first),
        (2, second),
        (None, fourth),
        (20, generate_text(rng, 5000, 10**6)),
    ]
    rewrapped_text = "\n".join(
        " ".join(second.split()[start : start + 20]) for start in range(0, 200, 20)
    )
    removed_by_stage = {
        "quality_rules": [(3, "too short"), (4, None), (5, "on and on " * 30)],
        "line_dedup": [(6, mutate_text(rng, first, 3))],
        "near_dedup": [(7, rewrapped_text), clean_docs[0]],
        "decontamination": [
            (8, f"{generate_text(rng, 50, 10**6)} {benchmark_text[:200]}")
        ],
    }
    docs = [
        *clean_docs,
        (9, f"{third}\n{first}"),
        *(doc for removed in removed_by_stage.values() for doc in removed),
    ]
    input_dir = write_data_dir(spark, tmp_path, docs, [(1, benchmark_text)])
    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks_df = corpus_pipeline.run(spark, input_dir)

    for name, input_df in stage_inputs.items():
        assert input_df.dtypes == stage_inputs["quality_rules"].dtypes
        assert_rows_equal(input_df.select("doc_id"), [(doc_id,) for doc_id, _ in docs])
        for doc in removed_by_stage.get(name, []):
            docs.remove(doc)
    assert collect_tuples(
        stage_inputs["packing"].filter("doc_id = 9").select("text", "n_chars")
    ) == [(third, len(third))]
    assert_rows_equal(
        [chunk[:5] for chunk in chunks_df.collect()],
        reference_packing([*clean_docs, (9, third)], 2048),
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_data_dir(spark, tmp_path / "a", [(1, "one"), (2, "two")], [])
    results_dir = str(tmp_path / "results")
    stage_calls = []

    def patch_stages(**conditions: str) -> None:
        def build_stage(name):
            return name, lambda spark, docs_df, data_dir: stage_calls.append(
                name
            ) or docs_df.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [build_stage(name) for name in conditions]
        )

    patch_stages(
        first="doc_id > 1", second="assert_true(doc_id < 0, 'broke off') IS NULL"
    )
    with pytest.raises(PySparkException, match="broke off"):
        corpus_pipeline.run(spark, input_dir, results_dir)
    patch_stages(first="doc_id > 1", second="true")
    assert collect_tuples(
        corpus_pipeline.run(spark, input_dir, results_dir).select("doc_id")
    ) == [(2,)]
    assert stage_calls == ["first", "second", "second"]

    other_input_dir = write_data_dir(spark, tmp_path / "b", [(3, "three")], [])
    assert collect_tuples(
        corpus_pipeline.run(spark, other_input_dir, results_dir).select("doc_id")
    ) == [(3,)]


def test_cli_writes_padded_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_dir = str(tmp_path / "sequences")
    corpus_pipeline.main(
        [
            "--data",
            write_data_dir(spark, tmp_path, [(1, "a b c")], []),
            "--output",
            output_dir,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(output_dir).select("doc_ids", "n_tokens", F.length("ids"))
    ) == [([1], 4, 4 * 2048)]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
