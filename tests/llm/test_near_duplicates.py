"""Tests for BagMinHash signatures and near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from legwork.llm.arrays import mix64
from legwork.llm.bag_minhash import (
    pairwise_intersection_sizes,
    shingle_bags,
    compute_signatures,
)
from legwork.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from legwork.llm.queries import near_duplicate_classes
from legwork.sources.tables import read_input
from tests.llm.support import (
    collect_by_id,
    documents,
    find_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def deduplicate_brute_force(
    texts: dict[int, str | None],
) -> list[tuple[int, int, bool]]:
    bags = {doc_id: bag(text) for doc_id, text in texts.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(bags, 2)
        if not bags[a].keys().isdisjoint(bags[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    return sorted(
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in find_connected_components(bags, edges).items()
    )


def build_weighted_bags(*weights: list[int]) -> tuple[np.ndarray, np.ndarray]:
    elements = np.sort(mix64(np.arange(len(weights[0]), dtype=np.uint64)))
    return np.concatenate(
        [np.repeat(elements, counts) for counts in weights]
    ), np.array([sum(counts) for counts in weights])


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 20], [30, 7]),
        ([1000, 1, 0], [700, 5, 2]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    num_hashes = 20_000
    left, right = compute_signatures(*build_weighted_bags(first, second), num_hashes)
    assert (
        abs((left == right).mean() - similarity)
        < 4 * (similarity * (1 - similarity) / num_hashes) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = ["one", "", "go " * 500, *(prose(seed, 40 * seed) for seed in range(30))]
    batch_signatures = SimilarityConfig().sign(pa.array(texts)).to_pylist()
    assert batch_signatures == [
        SimilarityConfig().sign(pa.array([text]))[0].as_py() for text in texts
    ]


def test_intersection_sizes_count_repeated_shingles():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 80))) for _ in range(12)]
    intersection_sizes = pairwise_intersection_sizes(*shingle_bags(pa.array(texts), 5))
    for left, right in combinations(range(len(texts)), 2):
        assert (
            intersection_sizes[left, right]
            == (bag(texts[left]) & bag(texts[right])).total()
        )


@pytest.mark.parametrize(
    "block_nodes", [800, 4], ids=["one block", "split neighbourhoods"]
)
def test_duplicate_classes_match_brute_force(spark, block_nodes):
    rng = random.Random(1)
    base = prose(1, 120).split()
    chain = prose(2, 300).split()
    boundary = prose(3, 104).split()

    def replace_random_words(words: list[str], num_edits: int) -> str:
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        )

    texts = [
        *(replace_random_words(base, rng.randint(0, 5)) for _ in range(40)),
        *(replace_random_words(base + prose(4, 45).split(), 1) for _ in range(8)),
        *(f"{' '.join(base[:90])} {prose(10 + n // 2, 40)} end{n}" for n in range(20)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 200, 8)),
        *(
            " ".join(words)
            for words in (base[:85], boundary, boundary[:84], boundary[21:])
        ),
        *(
            None,
            "",
            " \n",
            "Two words",
            "two  WORDS",
            "two words more",
            "go " * 50,
            "go " * 55,
            "go " * 500,
        ),
        *(prose(5, 30_000), prose(5, 30_000) + " and a little more"),
    ]
    rng.shuffle(texts)
    classes_df = with_duplicate_classes(
        with_conflicting_columns(documents(spark, texts)),
        SimilarityConfig(block_nodes=block_nodes),
    )
    assert collect_sorted_tuples(
        classes_df, "doc_id", "class_id", "kept"
    ) == deduplicate_brute_force(dict(enumerate(texts)))


def test_deduplication_keeps_one_unchanged_row_per_class(spark):
    ids = [7, 3, 3, None, None, 9, 9]
    seeds = [1, 1, 1, 1, 2, 3, 4]
    docs_df = with_conflicting_columns(documents(spark, map(prose, seeds), ids))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, prose(seed), "mine")
        for doc_id, seed in ((3, 1), (9, 3), (9, 4), (None, 2))
    ]
    assert Counter(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text", "kept")
    ) == Counter(expected)


def test_near_duplicate_classes_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            read_input(spark, data_dir, "documents")
        ).items()
    }
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, data_dir)
    ) == deduplicate_brute_force(texts)
