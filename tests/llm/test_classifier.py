import zlib

import numpy as np
import pyarrow as pa
import pytest

from premium_ledger.llm import classifier, queries
from premium_ledger.llm.classifier import (
    Classifier,
    TrainingConfig,
    classify,
    features,
    fit_classifier,
)
from premium_ledger.session import pin
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

QUICK = TrainingConfig(steps=400, examples_per_shard=25, passes=2)


def styled_text(doc_id: int) -> str:
    """Return plain, uppercase or symbol-heavy prose based on ``doc_id % 3``. The corruption is intentional."""
    text = generate_prose(40, doc_id)
    return [text, text.upper(), text.replace(" ", "$$ ")][doc_id % 3]


def make_labels(spark, rows):
    return table(spark, rows, doc_id="int64", label="int32")


def test_scores_are_softmax_of_mean_embedding():
    model = Classifier(
        np.random.default_rng(0).normal(
            size=Classifier.untrained(3, 0).parameters.shape
        )
    )
    texts = [row[1] for row in EDGE_CASE_ROWS]
    for text, actual in zip(texts, model.probabilities(pa.array(texts))):
        feature_ids = np.concatenate(
            [ids for _, ids in features(pa.array([text], pa.string()))]
        )
        exp_logits = np.exp(
            model.output @ model.embeddings[feature_ids].mean(axis=0, dtype=np.float64)
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-4)


def test_multiclass_model_trains_across_shards_and_round_trips(spark, tmp_path):
    docs = documents(spark, [(doc_id, styled_text(doc_id)) for doc_id in range(90)])
    labels = make_labels(spark, [(doc_id, doc_id % 3) for doc_id in range(60)])
    model = fit_classifier(
        docs, labels, TrainingConfig(steps=600, examples_per_shard=25, n_classes=3)
    )
    model.save(spark, f"{tmp_path}/m")
    held_out = classify(
        docs.filter("doc_id >= 60"), Classifier.load(spark, f"{tmp_path}/m")
    ).collect()
    assert [np.argmax(row.probabilities) for row in held_out] == [
        row.doc_id % 3 for row in held_out
    ]


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    labels = make_labels(
        spark,
        [(1, 1), (1, 1), (1, 0), (2, 0), (3, 0), (5, None), (8, 7), (None, 1), (99, 1)],
    )
    scored = classify(
        docs, fit_classifier(docs, with_clashing_columns(labels), QUICK)
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.probabilities[1] <= 1 for row in scored)
    assert len({row.probabilities[1] for row in scored if not row.text}) == 1


def test_empty_training_set_gives_uniform_probabilities(spark):
    docs = documents(spark, [(1, "any text")])
    model = fit_classifier(docs, make_labels(spark, []), QUICK)
    assert classify(docs, model).first().probabilities == [0.5, 0.5]
    assert not classify(documents(spark, []), model).collect()


def test_model_is_independent_of_partitioning(spark, scattered):
    rows = [(doc_id, styled_text(doc_id)) for doc_id in range(40)]
    labels = [(n, n % 2) for n in range(40)]
    baseline_model = fit_classifier(
        documents(spark, rows), make_labels(spark, labels), QUICK
    )
    repartitioned_model = fit_classifier(
        documents(scattered, rows[::-1]), make_labels(scattered, labels), QUICK
    )
    assert np.array_equal(baseline_model.parameters, repartitioned_model.parameters)


def test_training_aggregates_only_duplicate_ids_and_uses_max_text(spark, monkeypatch):
    plans = []

    def record_plan_and_pin(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return pin(df)

    monkeypatch.setattr(classifier, "pin", record_plan_and_pin)
    rows = [(1, "pears"), (2, None), (3, "plums"), (4, "figs")]
    labels = make_labels(
        spark, [(1, 0), (1, 1), (1, 1), (2, 0), (3, 1), (4, 0), (None, 1), (99, 1)]
    )
    baseline_model = fit_classifier(documents(spark, rows), labels, QUICK)
    assert not any("max(text" in plan for plan in plans)

    duplicates = [(1, "apples"), (1, None), (2, ""), (3, "plums"), (None, "quinces")]
    model_with_duplicates = fit_classifier(
        documents(spark, [*duplicates, *rows, *duplicates]), labels, QUICK
    )
    assert "LeftSemi" in plans[-1].partition("partial_max(text")[2]
    assert np.array_equal(baseline_model.parameters, model_with_duplicates.parameters)


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).collect()
    quality = {
        row.doc_id: row.quality
        for row in queries.read_table(spark, medium_dir, "labels").collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores)
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scores
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.95 * len(predicted) > 0
