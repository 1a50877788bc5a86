"""Tests for toxicity model training, scoring and filtering. All toxic terms are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlestore.llm import queries
from candlestore.llm.logistic import fit_logistic, sigmoid
from candlestore.llm.steps import sample_by_hash
from candlestore.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
TRAINING_DOCS = [
    (n, f"{generate_text(n, 20)} {'gronkface' * (n % 5 == 0)} {generate_text(-n, 9)}")
    for n in range(300)
]
TRAINING_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (777, 1),
        (9_000, 0),
        (9_100, 0),
    ]
    return train_toxicity(
        create_documents_df(spark, TRAINING_DOCS + make_edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, TRAINING_LABELS + edge_case_labels),
    )


def test_logistic_regression_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((400, 12)) < 0.3
    scales = rng.normal(size=12)
    labels = (rng.random(400) < sigmoid(feature_mask @ scales - 1)).astype(int)
    weights, intercept = fit_logistic(
        *np.nonzero(feature_mask), scales, labels, penalty=2.0
    )
    residuals = sigmoid(feature_mask * scales @ weights + intercept) - labels
    assert (
        np.abs(
            [*(residuals @ (feature_mask * scales) + 2 * weights), residuals.sum()]
        ).max()
        < 0.1
    )


def test_scores_every_row_without_truncating_text(spark, model):
    long_text = generate_text(1_000, 200_000)
    rows = [
        (1, f"{long_text} GronkFace!"),
        (2, long_text),
        (3, "you,gronkface"),
        *make_edge_case_rows(),
    ]
    scored_rows = (
        score_toxicity(create_documents_df(spark, rows), model).drop("text").collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [1, 3]
    non_toxic_rows = (
        drop_toxic(create_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(non_toxic_rows) == len(rows) - 2 and {
        row.score for row in non_toxic_rows
    } == {"theirs"}


def test_features_are_scaled_by_log_count_ratio(model):
    num_toxic, num_non_toxic = 60, 242
    assert model.ratios.max() == pytest.approx(
        np.log((num_toxic + 0.5) / (num_toxic + 1)) - np.log(0.5 / (num_non_toxic + 1))
    )


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted(
            sample_by_hash(spark.range(0, 9_999, numPartitions=n), "id", 20).collect()
        )
        for n in (1, 5)
    ]
    assert (
        samples[0]
        == samples[1]
        == sorted(spark.range(9_999).orderBy(F.xxhash64("id")).take(20))
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert [
        row.predicted
        for row in score_toxicity(
            create_documents_df(spark, TRAINING_DOCS[:2]), model
        ).collect()
    ] == [0, 0]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(dataset_dir, labels):
        create_documents_df(spark, TRAINING_DOCS).write.parquet(
            f"{dataset_dir}/documents.parquet"
        )
        create_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{dataset_dir}/labels.parquet"
        )
        return sorted(queries.toxicity_scores(spark, str(dataset_dir)).collect())

    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 4 == 2))
        for n, label in TRAINING_LABELS
    ]
    assert compute_scores(tmp_path / "true", TRAINING_LABELS) == compute_scores(
        tmp_path / "flipped", flipped_labels
    )


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predicted, actual = np.array(
        [
            (r.predicted, label_by_id[r.doc_id])
            for r in rows
            if r.held_out and r.doc_id in label_by_id
        ]
    ).T
    assert (
        predicted[actual == 1].mean() >= 0.6 and predicted[actual == 0].mean() <= 0.03
    )
