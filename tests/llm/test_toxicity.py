"""Tests for rule-based toxicity scoring on simple sentences, and learned toxic terms on held-out documents.

All abusive sentences in this module are synthetic test data.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from legwork.llm.queries import toxicity_scores
from legwork.llm.toxicity import SEED_STRENGTH, ToxicityModel
from legwork.llm.transducers import Transducer
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import records, collect_sorted_tuples

WEIGHTS = {
    "You are an idiot.": 2,
    "What an idiot you are!": 2,
    "They are utter morons": 1.5 * 1.5,
    "That was a stupid mistake, and you know it.": 1,
    "You are not a stupid fool.": 2 * 2 * 0.1,
    "Not today, idiot.": 1,
    "It is not that hard to see the idiot.": 1,
    "The witness said, you are an idiot.": 2 * 0.2,
    "The word “idiot” is rude.": 0.2,
    "That is what the paper said.\nIdiot": 1,
    'The sign read "Welcome." You are an idiot.': 2,
    "„Hallo!“ Du bist ein Trottel.": 2,
    "« Bonjour. » Tu es un crétin.": 2,
    "Le mot « crétin » est rude.": 0.2,
    "Das Wort »Trottel« ist grob, Dummkopf.": 0.2 + 1,
    'A line\n"Idiot" is rude.': 0.2,
    'My 12" pizza is cold, you idiot.': 2,
    "You said you would come but you are an idiot.": 2,
    "I’ll hurt you.": 2 * 2,
    "I will never hurt you.": 2 * 2 * 0.1,
    "The fall hurt you.": 0,
    "": 0,
    None: 0,
}


def test_transducer_composition_matches_sequential_application():
    rng = np.random.default_rng(0)
    first, second = (
        Transducer(
            rng.integers(4, size=(4, 3)),
            rng.integers(3, size=(4, 3)),
            rng.random((4, 3)),
        )
        for _ in "12"
    )
    symbols = rng.integers(3, size=200)
    intermediate, first_weights = first.run(symbols)
    expected, second_weights = second.run(intermediate)
    output, weights = first.compose(second).run(symbols)
    assert output.tolist() == expected.tolist() and weights == pytest.approx(
        first_weights * second_weights
    )


def test_toxic_matches_are_weighted_by_context(spark):
    scores = dict(
        collect_sorted_tuples(
            ToxicityModel().score(with_conflicting_columns(documents(spark, WEIGHTS))),
            "text",
            "score",
        )
    )
    assert scores == pytest.approx(
        {
            text: 1 - math.exp(-SEED_STRENGTH * weight)
            for text, weight in WEIGHTS.items()
        }
    )


def test_counts_clauses_without_truncating_long_texts(spark):
    long_text = "plain words " * 200_000 + "you stupid fool; idiot"
    rows = records(
        ToxicityModel().score(documents(spark, [long_text, long_text], [None, None]))
    )
    expected = 2, pytest.approx(1 - math.exp(-4 * SEED_STRENGTH))
    assert [(row["matched_clauses"], row["worst_clause"]) for row in rows] == [
        expected
    ] * 2


def test_learns_insults_and_their_stems(spark):
    toxic = [
        (
            f"{prose(n, 20)} Blorf{prose(n, 1)} Zarg."
            if n % 2
            else f"Blorf{prose(n, 1)} Today."
        )
        for n in range(40)
    ]
    clean = [f"{prose(n, 20)} Today." for n in range(100, 300)]
    held_out = ["Such a blorfish blorfer.", "Not a blorfer.", "Today."]
    labels_df = create_local_df(
        spark, [(n, int(n < 40)) for n in range(240)], "doc_id long, label int"
    )
    docs_df = with_conflicting_columns(documents(spark, [*toxic, *clean, *held_out]))
    scores = collect_by_id(ToxicityModel.fit(docs_df, labels_df).score(docs_df))
    assert [scores[n]["score"] >= 0.5 for n in range(243)] == [True] * 40 + [
        False
    ] * 200 + [True, False, False]


def build_labelled_documents(spark, toxic: list[str]):
    texts = [*toxic, *(prose(seed, 20) for seed in range(100, 200))]
    labels_df = create_local_df(
        spark,
        [(n, int(n < len(toxic))) for n in range(len(texts))],
        "doc_id long, label int",
    )
    return documents(spark, texts), labels_df


def test_cooccurring_insults_in_long_documents_get_equal_strengths(spark):
    insults = [f"{number:02d}blorfer" for number in range(16)]
    model = ToxicityModel.fit(
        *build_labelled_documents(
            spark, [". ".join([*insults, str(number)]) for number in range(40)]
        )
    )
    strengths = [model.learned.get(f"{insult} ", 0) for insult in insults]
    assert min(strengths) > 0 and min(strengths) == pytest.approx(max(strengths))


def test_learns_rare_insult_despite_many_higher_confidence_terms(spark):
    frequent_terms = " ".join(f"{number:04d}zargle" for number in range(3500))
    toxic = [
        *(f"{frequent_terms} {number}" for number in range(12)),
        *(f"Blorf {number}" for number in range(20, 28)),
    ]
    model = ToxicityModel.fit(*build_labelled_documents(spark, toxic))
    assert records(model.score(documents(spark, ["Blorf."])))[0]["score"] >= 0.5


def test_distributed_fit_matches_driver_side_fit(spark, monkeypatch):
    monkeypatch.setattr("legwork.llm.toxicity._ITERATIONS", 4)
    docs_df, labels_df = build_labelled_documents(
        spark, [f"You blorf{prose(n, 1)} {'Zarg. ' * (n % 3)}" for n in range(40)]
    )
    driver_strengths, distributed_strengths = (
        ToxicityModel.fit(docs_df, labels_df, max_fetched_uses=limit).learned
        for limit in (10_000, 0)
    )
    assert "blorf" in driver_strengths and distributed_strengths == pytest.approx(
        driver_strengths, abs=2e-6
    )


def test_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = records(
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_input(spark, data_dir, "labels"), "doc_id")
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["toxic"] == label]
            )
            >= min_recall
        )
