"""Tests for text statistics against pure Python, robust estimates against NumPy, and quality filtering."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm.batches import TokenizedTexts
from legwork.llm.outliers import chi_squared_quantile, fit_robust_estimates
from legwork.llm.quality_rules import drop_low_quality, judge_quality
from legwork.llm.queries import quality_verdicts
from legwork.llm.text_statistics import count_structure
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def base_counts(text: str) -> dict[str, int]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"\n\t\x0b\r\x1c\xa0#😀\0", "a ", "a a a ", "b\n"])
        ).map("".join),
        min_size=1,
    )
)
def test_structure_counts_match_python_reference(texts):
    array = pa.array(["not part of the slice", *texts])[1:]
    counts = count_structure(array, TokenizedTexts.of(array))
    for row, expected in enumerate(map(base_counts, texts)):
        assert {name: counts[name][row] for name in expected} == expected


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi_squared_quantile(0.5, 9) == pytest.approx(8.343, rel=0.01)
    assert chi_squared_quantile(0.999, 9) == pytest.approx(27.877, rel=0.01)


def test_robust_estimates_tolerate_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([9, -4, 3], 0.1, (2000, 3))])
    rows = [
        (group, vector)
        for group, vectors in enumerate((clean, contaminated))
        for vector in vectors.tolist()
    ]
    vectors_df = create_local_df(spark, rows, "group long, vector array<double>")
    estimates = collect_by_id(
        fit_robust_estimates(vectors_df, [0.001] * 3, support=0.6, tolerance=0.01),
        "group",
    )

    whitening = [np.reshape(estimates[group]["whitening"], (3, 3)) for group in (0, 1)]
    assert whitening[0] @ covariance @ whitening[0].T == pytest.approx(
        np.eye(3), abs=0.2
    )
    assert estimates[1]["centre"] == pytest.approx([1, 2, 3], abs=0.15)
    inliers = contaminated[
        np.argsort(
            np.linalg.norm(
                (contaminated - estimates[1]["centre"]) @ whitening[1].T, axis=1
            )
        )[:3600]
    ]
    assert inliers.mean(axis=0) == pytest.approx(estimates[1]["centre"], abs=0.02)


def test_detects_outliers_per_language_and_source(spark):
    def make_table_text(seed: int) -> str:
        return prose(seed).replace(" ", " | ")

    cases = {
        (prose(1), "en", "web"): True,
        (prose(2, 30_000), "en", "web"): True,
        (prose(3, 10), "en", "web"): True,
        (make_table_text(4), "en", "web"): False,
        (prose(5).upper(), "en", "web"): False,
        (make_table_text(6), None, None): True,
        (prose(7), None, None): False,
        (make_table_text(8), "en", "rare"): False,
        (make_table_text(9), "rare", "web"): True,
    }
    failing = [
        (text, "en", "web") for text in (None, "", prose(10, 9), prose(11, 20) * 2)
    ]
    baseline = [
        (prose(seed, seed), "en", source)
        for seed in range(40, 400, 9)
        for source in ("web", f"blog{seed}")
    ]
    baseline += [(make_table_text(seed), None, None) for seed in range(100, 140)] + [
        (make_table_text(4), "en", "web")
    ] * 200
    rows = [
        (doc_id, *row, None) for doc_id, row in enumerate([*cases, *failing, *baseline])
    ]
    results = collect_by_id(
        judge_quality(
            with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
        )
    )

    verdicts = [
        (results[doc_id]["base_failed"], results[doc_id]["kept"])
        for doc_id in range(len(cases) + len(failing))
    ]
    assert verdicts == [
        *((False, should_keep) for should_keep in cases.values()),
        *[(True, False)] * len(failing),
    ]
    assert len(results) == len(rows) and results[8]["distance"] is None


def test_rejects_frequent_duplicate_lines_or_numbers_but_allows_isolated_runs(spark):
    words = prose(2, 300).split()
    cases = {
        "\n".join(f"{prose(seed, 24)}\nmenu\nhome\nback" for seed in range(12)): False,
        " ".join(
            str(n % 90 + 10) if n % 3 == 1 else word for n, word in enumerate(words)
        ): False,
        f"{prose(3, 30)}\nmenu\nmenu": True,
        f"{prose(4, 12)} 1234 5678 9012 3456": True,
    }
    results = collect_by_id(
        judge_quality(
            documents(
                spark, [*cases, *(prose(seed, seed) for seed in range(40, 400, 2))]
            )
        )
    )
    verdicts = [
        (results[doc_id]["base_failed"], results[doc_id]["kept"])
        for doc_id in range(len(cases))
    ]
    assert verdicts == [(False, should_keep) for should_keep in cases.values()]


def test_quality_filter_leaves_passing_rows_unchanged(spark):
    wrap_in_repeats = "one two three four five {} one two three four five".format
    texts = [
        prose(1),
        prose(1),
        prose(2),
        None,
        "short",
        wrap_in_repeats(prose(3, 40)),
        wrap_in_repeats(prose(3, 39)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, None, 1, 5, 6])
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "kept") == [
        (1, "mine"),
        (1, "mine"),
        (5, "mine"),
        (None, "mine"),
    ]


def test_quality_verdicts_on_sample_documents(spark, sample_dir):
    verdicts = collect_by_id(quality_verdicts(spark, sample_dir))
    for doc_id, document in collect_by_id(
        read_input(spark, sample_dir, "documents")
    ).items():
        assert verdicts[doc_id].items() >= base_counts(document["text"]).items()
    labels = collect_by_id(read_input(spark, sample_dir, "labels"))
    confusion_matrix = Counter(
        (row["quality"], verdicts[doc_id]["kept"])
        for doc_id, row in labels.items()
        if not verdicts[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
