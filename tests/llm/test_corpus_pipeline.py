from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_prose,
    with_clashing_columns,
)

# Dummy value, not a real credential.
SECRET = "madeUpValue12345"


def read_stage_output(spark, work_dir, stage_name: str):
    return spark.read.parquet(
        str(work_dir / (work_dir / f"{stage_name}.done").read_text())
    )


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_prose(200, 20)),
        (21, generate_prose(200, 20) + " more"),
        (22, generate_prose(200, 22).upper()),
        (23, f"{generate_prose(200, 23)} password: {SECRET}", "mail"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    work_dir = tmp_path / "work"
    packed = corpus_pipeline.run(spark, str(tmp_path), str(work_dir)).collect()

    outputs = [
        read_stage_output(spark, work_dir, name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == docs.dtypes for output in outputs)
    filtered, deduplicated, redacted, mixed = (output.collect() for output in outputs)
    assert Counter(row.doc_id for row in filtered) == Counter(
        [1, 1, 1, 6, -9, None, 20, 21, 23]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 1, 6, -9, None, 20, 23]
    )
    assert {row.text for row in redacted} == {
        row.text.replace(SECRET, "[REDACTED]") for row in deduplicated
    }
    assert set(mixed) <= set(redacted) and sum(row.doc_id == 23 for row in mixed) == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(work_dir))
    ) == sorted_rows(packed)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
