"""Test byte-pair encoding against the tokenizers library, and merge trees against a brute-force search."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from legwork.errors import InvalidOptionError
from legwork.llm.batches import WordCache
from legwork.llm.bpe import BytePairTokenizer
from legwork.llm.merge_trees import TOMBSTONE, MergeRules
from legwork.llm.queries import token_round_trips
from legwork.llm.vocabularies import resolve_vocabulary_path
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, records, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　'stdm1²!é😀\0",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "՘",
]


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return BytePairTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))


def test_trees_merge_leftmost_lowest_rank_pair_first():
    rules = [(2, 0, 4), (0, 0, 2), (1, 0, 3), (2, 2, 5), (3, 1, 6), (1, 1, 7)]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}

    def merge_brute_force(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, index = min(candidates)
            word = [*word[:index], rules[rank][2], *word[index + 2 :]]
        return word

    lengths = [*range(40), *range(250, 260), 700]
    words = [random.Random(length).choices([0, 1], k=length) for length in lengths]
    symbols = MergeRules(rules).apply(np.array(sum(words, [])), np.array(lengths))
    assert symbols[symbols != TOMBSTONE].tolist() == sum(
        map(merge_brute_force, words), []
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode_batch(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, ids):
    decoded = tokenizer.decode_batch(pa.array([ids], pa.list_(pa.int64())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_word_cache_retains_recently_used_words():
    misses = []
    cache = WordCache(
        lambda words: misses.append(words.to_pylist()) or pc.utf8_upper(words),
        capacity=2,
        longest=3,
    )
    for words in (["a", "b", "long"], ["a", "c", "long"], ["a", "b", "c", "a"]):
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert misses == [["a", "b", "long"], ["c", "long"], ["b"]]


def test_handles_edge_case_rows(spark, tokenizer, library):
    texts = [None, "", "twice", "twice", "ab" * 20_000, prose(0, 50_000)]
    rows = records(
        tokenizer.decode(
            tokenizer.encode(
                with_conflicting_columns(documents(spark, texts, [None, 1, 2, 2, 3, 4]))
            )
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert (row["ids"], row["decoded"]) == (
            library.encode(text, add_special_tokens=False).ids,
            text,
        )
    invalid_ids_df = create_local_df(
        spark, [(None,), ([None, -1, 0],)], "ids array<int>"
    )
    assert collect_sorted_tuples(tokenizer.decode(invalid_ids_df), "decoded") == [
        ("",),
        ("!",),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InvalidOptionError):
        BytePairTokenizer(resolve_vocabulary_path("word_bpe_49k.json"))


def test_sample_documents_round_trip_without_shuffle(spark, library, data_root):
    data_dir = str(data_root / "sf0.001")
    result = token_round_trips(spark, data_dir)
    expected = []
    for doc_id, row in sorted(
        collect_by_id(read_input(spark, data_dir, "documents")).items()
    ):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_tuples(result) == expected
    plan = get_executed_plan(result)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
