"""Tests for exact substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.errors import InvalidOptionError
from legwork.llm import repeats
from legwork.llm.anchors import iter_anchor_runs
from legwork.llm.batches import map_batches, to_bytes
from legwork.llm.queries import repeated_passages
from legwork.llm.repeats import remove_repeats, with_repeated_spans
from legwork.llm.suffix_arrays import IndexFamily
from legwork.sources.tables import read_input
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import records

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0" * 4, b"\0", b"\xff", b"aaaa", b"a"]), max_size=40
).map(b"".join)


def remove_repeats_brute_force(
    texts: dict[int | None, str | None], length: int = 100
) -> dict[int | None, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is None, doc_id)):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES.filter(lambda text: len(text) >= 11), max_size=12))
def test_index_family_finds_exactly_the_previously_seen_substrings(batches):
    family, seen = IndexFamily(depth=11), set()
    for text in batches:
        starts = range(len(text) - 10)
        expected = [
            start
            for start in starts
            if text[start : start + 11] in seen or seen.add(text[start : start + 11])
        ]
        assert (
            family.add(np.frombuffer(text, np.uint8), np.array(starts)).tolist()
            == expected
        )
    indexed_substrings = [
        [level.text[start : start + 11].tobytes() for start in level.starts]
        for level in family.levels.values()
    ]
    assert all(level == sorted(level) for level in indexed_substrings)
    assert sorted(sum(indexed_substrings, [])) == sorted(seen)


def test_index_levels_match_set_bits_of_batch_count():
    family = IndexFamily(depth=20)
    for batch_count in range(1, 14):
        family.add(np.frombuffer(prose(batch_count).encode(), np.uint8), np.arange(50))
        assert {level: len(index.starts) for level, index in family.levels.items()} == {
            level: 50 << level for level in range(4) if batch_count >> level & 1
        }


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=8))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts):
    anchors, covered = {}, []
    for runs in iter_anchor_runs(*to_bytes(pa.array(texts, pa.binary())), length=12):
        for row, run_start, num_windows, anchor, _ in zip(*runs):
            for start in range(run_start, run_start + num_windows):
                assert (
                    anchors.setdefault(texts[row][start : start + 12], anchor) == anchor
                )
                covered.append((row, start))
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]


@pytest.mark.parametrize(
    "shard_suffixes",
    [2_000_000, 600],
    ids=["few shards", "many shards and hot anchors"],
)
def test_repeated_spans_match_brute_force_on_edge_cases(spark, shard_suffixes):
    passage, long_text = prose(1), prose(2, 16_000)
    texts = {
        -5: passage,
        1: None,
        2: "",
        3: f"<{passage[:99]}>",
        4: f"[{passage[:100]}]",
        5: passage[200:300] + passage[50:150],
        6: "a" * 101,
        7: "é€" * 90,
        8: prose(3, 30) * 3,
        9: long_text,
        10: f"{long_text[31_000:36_000]}#{long_text[-400:]}",
        11: "\0" * 150,
        None: f"{prose(4)} {passage}",
        **{
            100 + n: f"{prose(100 + n, 15)} {passage[:60 + 2 * n]} {prose(200 + n, 15)}"
            for n in range(40)
        },
    }
    ids = [*texts, -5, 9, 10]
    actual = records(
        with_repeated_spans(
            with_conflicting_columns(documents(spark, map(texts.get, ids), ids)),
            100,
            shard_suffixes,
        )
    )

    expected = remove_repeats_brute_force(texts)
    assert [expected[doc_id][0] for doc_id in (3, 4, 5, 6)] == [
        [],
        [{"start": 1, "end": 101}],
        [{"start": 0, "end": 200}],
        [{"start": 1, "end": 101}],
    ]
    assert len(actual) == len(ids)
    for row in actual:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[row["doc_id"]]


@pytest.mark.parametrize(
    "shard_suffixes", [2_000_000, 6_000], ids=["ordinary anchors", "hot anchors"]
)
def test_large_duplicate_group_emits_few_intermediate_spans_per_document(
    spark, monkeypatch, shard_suffixes
):
    passage, span_counts = prose(1, 400)[:1500], []
    texts = {n: passage if n % 2 else f"{n} {passage}" for n in range(1500)}

    def map_batches_spy(df, func, *args):
        result_df = map_batches(df, func, *args)
        if "end" in result_df.columns:
            span_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(repeats, "map_batches", map_batches_spy)
    actual = collect_by_id(
        with_repeated_spans(
            documents(spark, texts.values(), list(texts)), 100, shard_suffixes
        )
    )
    assert {
        doc_id: (row["removed_spans"], row["kept_bytes"])
        for doc_id, row in actual.items()
    } == remove_repeats_brute_force(texts)
    assert 0 < sum(span_counts) < 15 * len(texts)


def test_remove_repeats_leaves_no_partial_utf8_characters(spark):
    passage = prose(1)
    docs_df = with_conflicting_columns(
        documents(spark, [f"é{passage}€", f"one ũ{passage}₭ two", passage, None])
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = collect_by_id(deduplicated_df)
    assert [rows[doc_id]["text"] for doc_id in range(4)] == [
        f"é{passage}€",
        "one  two",
        "",
        None,
    ]
    assert (rows[1]["n_chars"], rows[1]["spans"]) == (8, "mine")


def test_rejects_window_length_below_minimum(spark):
    with pytest.raises(InvalidOptionError):
        with_repeated_spans(documents(spark, []), length=3)


def test_repeated_passages_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            read_input(spark, data_dir, "documents")
        ).items()
    }
    assert collect_by_id(repeated_passages(spark, data_dir)) == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id].encode()),
            "n_removed": sum(span["end"] - span["start"] for span in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, (spans, kept_bytes) in remove_repeats_brute_force(texts).items()
    }
