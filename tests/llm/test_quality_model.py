"""Tests for the factorisation machine against its definition, and the quality classifier on held-out documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from legwork.llm.factorisation import FactorisationMachine, SparseRows
from legwork.llm.quality_model import QualityFeatures, QualityModel
from legwork.llm.queries import quality_scores
from legwork.llm.training import sample_labelled_documents
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, records, collect_sorted_tuples

ROWS = SparseRows(
    np.array([0, 2, 3, 5, 1, 2]), np.array([1, 0.5, -2, 3, 1, 0.25]), np.array([4, 2])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.3, (4, 6))


def test_margins_match_explicit_pairwise_sum():
    weights, factors = PARAMETERS[0], PARAMETERS[1:].T
    entries = list(zip(ROWS.features, ROWS.values))
    expected = [
        sum(weights[i] * x for i, x in row)
        + sum(
            factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(row, 2)
        )
        for row in (entries[:4], entries[4:])
    ]
    assert FactorisationMachine(PARAMETERS).margins(ROWS)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    def log_loss(parameters: np.ndarray) -> float:
        first_prob, second_prob = FactorisationMachine(parameters).probabilities(ROWS)
        return -(np.log(first_prob) + np.log(1 - second_prob)) / 2

    active_features, gradient = FactorisationMachine(PARAMETERS).gradient(
        ROWS, np.array([1, 0])
    )
    steps = 1e-7 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = np.reshape(
        [(log_loss(PARAMETERS + step) - log_loss(PARAMETERS)) / 1e-7 for step in steps],
        PARAMETERS.shape,
    )
    assert gradient == pytest.approx(numerical_gradient[:, active_features], abs=1e-5)


def test_learns_word_metadata_interactions_and_scores_edge_case_rows(spark):
    rows = [
        (
            n,
            f"{['red', 'blue'][n % 2]} {prose(n, 2)}",
            "en",
            [None, "b"][n // 2 % 2],
            20,
        )
        for n in range(400)
    ]
    labels_df = create_local_df(
        spark,
        [(n, (n + n // 2) % 2) for n in range(300)] + [(None, 1), (301, None)],
        "doc_id long, label int",
    )
    edge_cases = [
        (None, None, None, None, None),
        *[(500, "", "en", "c", 0)] * 2,
        (501, prose(0, 100_000), "en", "b", -1),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows + edge_cases, DOCUMENT_SCHEMA)
    )
    scored_df = QualityModel.fit(
        docs_df, labels_df, QualityFeatures(metadata=("source", "n_chars"))
    ).score(docs_df)

    scores = collect_sorted_tuples(scored_df, "doc_id", "score")
    assert [round(score) for _, score in scores[300:400]] == [
        (n + n // 2) % 2 for n in range(300, 400)
    ]
    assert (
        len(scores) == 404
        and all(0 <= score <= 1 for _, score in scores)
        and scores[400] == scores[401]
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, map(str, range(1000)))
    labels_df = spark.range(-500, 900).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("label")
    )
    sample = collect_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 50), "doc_id"
    )
    assert len(sample) == 50 and sample == collect_sorted_tuples(
        sample_labelled_documents(docs_df.repartition(3), labels_df.repartition(5), 50),
        "doc_id",
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    rows = records(
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(read_input(spark, sample_dir, "labels"), "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            >= 0.9
        )
