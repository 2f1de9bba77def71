"""Tests for cost-balanced packing against a naive reference, and token ID round trips against `tokenizers`."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from legwork.errors import InvalidOptionError
from legwork.llm.packing import (
    PackingConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from legwork.llm.queries import packed_pieces
from legwork.llm.vocabularies import resolve_vocabulary_path
from legwork.llm.word_bpe import WordTokenizer
from legwork.sources.tables import read_input, create_local_df
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import get_executed_plan, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path("word_bpe_49k.json"))
    )
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    )


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer(resolve_vocabulary_path("word_bpe_49k.json"), 1)


def collect_packed_sequences(
    pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        assert piece["offset"] + piece["length"] <= capacity
        sequences[piece["sequence_id"]].append(piece)
    return sequences


@settings(deadline=None)
@pytest.mark.parametrize("max_padding", [0, 0.125, 1])
@given(st.lists(st.integers(1, 20), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(max_padding, lengths):
    config = PackingConfig(capacity=20, attention_parity=4, max_padding=max_padding)
    remaining = list(lengths)
    bins = [[] for _ in range(math.ceil(sum(lengths) / 20))]
    expected = []
    while longest := max(remaining, default=0):
        if (
            all(sum(pieces) + longest > 20 for pieces in bins)
            and 1 - sum(lengths) / (20 * len(bins) + 20) <= max_padding
        ):
            bins.append([])
        *_, best_bin = min(
            (max(sum(pieces) + longest - 20, 0), sum(map(config.cost, pieces)), n)
            for n, pieces in enumerate(bins)
        )
        piece_index = remaining.index(longest)
        length = min(longest, 20 - sum(bins[best_bin]))
        expected.append(
            (
                piece_index,
                lengths[piece_index] - longest,
                length,
                best_bin,
                sum(bins[best_bin]),
            )
        )
        bins[best_bin].append(length)
        remaining[piece_index] -= length
    assert config.assign(lengths) == expected
    assert 20 * len(bins) - sum(lengths) <= max(max_padding * 20 * len(bins), 19)
    assert max_padding < 1 or len(expected) == len(lengths)


def test_splits_documents_just_over_half_capacity_to_reduce_padding(spark):
    token_ids = {
        doc_id: np.arange(doc_id, doc_id + 1100, dtype="<u4").tobytes()
        for doc_id in range(600)
    }
    pieces_df = split_into_pieces(
        create_local_df(spark, token_ids.items(), "doc_id long, ids binary")
    ).withColumn("_shard", -F.col("doc_id"))
    pieces = records(pack_pieces(pieces_df, PackingConfig(shard_pieces=300)))
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (4 * piece["start"], 4 * piece["length"]) == (
            len(reassembled[piece["doc_id"]]),
            len(piece["ids"]),
        )
        assert (piece["doc_tokens"], piece["_shard"]) == (1100, -piece["doc_id"])
        reassembled[piece["doc_id"]] += piece["ids"]
    assert reassembled == token_ids
    assert 600 * 1100 >= 0.99 * 2048 * len(collect_packed_sequences(pieces, 2048))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.sampled_from("aeST' .,!") | st.characters(max_codepoint=0x330)),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, ids_of, texts):
    texts = [*texts, " ".join(f"a{char}. {char}" for char in map(chr, range(256)))]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == [
        ids_of(text).tobytes() for text in texts
    ]


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "It's É ́ ΟΔΟΣ İ\xa0x\x1cy 12<|endoftext|>😀",
        "a " * 63,
        prose(0, 3000),
    ]
    doc_ids = [None, 1, 2, 3, 3, 4, 5, 6]
    config = PackingConfig(capacity=64, shard_pieces=30)
    encoded_df = WordTokenizer(resolve_vocabulary_path("word_bpe_49k.json"), 1).encode(
        with_conflicting_columns(documents(spark, texts, doc_ids))
    )
    assert (
        get_executed_plan(split_into_pieces(encoded_df, config)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    packed_df = pack_pieces(split_into_pieces(encoded_df, config), config)

    expected = [
        (doc_id, start, len(token_ids), token_ids[start : start + 64].tobytes())
        for doc_id, token_ids in zip(doc_ids, map(ids_of, texts))
        for start in range(0, len(token_ids), 64)
    ]
    assert collect_sorted_tuples(packed_df, "doc_id", "start", "doc_tokens", "ids") == [
        *expected[1:],
        expected[0],
    ]
    assembled = collect_by_id(
        assemble_sequences(packed_df, config, padding_id=7), "sequence_id"
    )
    for sequence_id, pieces in collect_packed_sequences(records(packed_df), 64).items():
        num_tokens = sum(piece["length"] for piece in pieces)
        padding = b"\7\0\0\0" * (0 if num_tokens.bit_count() == 1 else 64 - num_tokens)
        assert (
            assembled[sequence_id]["ids"]
            == b"".join(piece["ids"] for piece in pieces) + padding
        )


def test_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(InvalidOptionError):
        WordTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"), 1)


def test_packed_pieces_on_sample_documents(spark, sample_dir, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(row["text"])
        for doc_id, row in collect_by_id(
            read_input(spark, sample_dir, "documents")
        ).items()
    }
    pieces = records(packed_pieces(spark, sample_dir))
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) >= 0.98 * 2048 * len(
        collect_packed_sequences(pieces, 2048)
    )
