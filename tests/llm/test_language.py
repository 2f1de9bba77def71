"""Test lattice sums against brute-force segmentation, and language identification on held-out documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from legwork.errors import InvalidOptionError
from legwork.llm.language import LanguageModel
from legwork.llm.lattice import Lattice, PieceTrie
from legwork.llm.queries import predicted_languages
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, records, collect_sorted_tuples

PIECES = PieceTrie([b"ab", b"aba", b"ba", b"abab", b"bbb", "é".encode()])


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_forward_backward_sums_over_all_segmentations():
    words = ["abababa", "", "b", "bbbbé", "xbb"]
    counts = np.array([2, 1, 5, 3, 1])
    probabilities = np.random.default_rng(0).random((len(PIECES), 2))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(
                expected_counts,
                np.array(path, int),
                count * weight[0] / likelihoods[-1][0],
            )

    lattice = Lattice(pa.array(words), PIECES)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(np.log(probabilities[:, 0]), counts) == pytest.approx(
        expected_counts
    )


def test_handles_edge_case_documents(spark):
    alphabets = {"first": "abcde", "twin": "abcde", "second": "klmnoé", None: "klm"}
    rows = [
        (prose(seed, letters=letters), lang)
        for lang, letters in alphabets.items()
        for seed in range(3)
    ]
    model = LanguageModel.fit(
        with_conflicting_columns(
            create_local_df(
                spark, [*rows, (None, "second")], "text string, lang string"
            )
        ),
        PIECES,
    )
    texts = [
        None,
        "",
        "12 € !",
        "KLÉ mon",
        "a bad cab",
        "mon" * 5000,
        "dab " * 50_000 + "lemon monk " * 50_000,
    ]
    predictions = model.predict(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred", "score") == [
        *((doc_id, "und", 0) for doc_id in range(3)),
        (3, "second", pytest.approx(1)),
        (4, "first", pytest.approx(0.5)),
        (5, "second", pytest.approx(1)),
        (6, "second", pytest.approx(1)),
    ]
    assert get_executed_plan(predictions).count("ArrowEvalPython") == 1


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(documents(spark, []), PIECES, iterations=1)
    assert collect_sorted_tuples(
        model.predict(documents(spark, ["text"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(InvalidOptionError):
        LanguageModel.fit(
            create_local_df(
                spark, [("a", "x"), ("b", "y")], "text string, lang string"
            ),
            PIECES,
            max_languages=1,
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    held_out = predicted_languages(spark, sample_dir).where("held_out")
    rows = records(held_out.join(read_input(spark, sample_dir, "documents"), "doc_id"))
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.98
