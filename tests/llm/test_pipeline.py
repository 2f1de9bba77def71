"""End-to-end test of the corpus pipeline, and empty-input tests for every query."""

from __future__ import annotations

import inspect

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from legwork.llm import queries
from legwork.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, data_root) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / name).empty_table(),
            corpus_dir / name,
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic test data.
    clean = [prose(seed, 60 + seed) for seed in range(40)]
    passage = prose(100, 60)
    expected_by_input = {
        f"{prose(101)} ({passage})": f"{prose(101)} ({passage})",
        f"{prose(102)} [{passage}]": f"{prose(102)} []",
        f"{prose(103)} someone@example.org": f"{prose(103)} [EMAIL]",
    }
    dropped = [
        None,
        "",
        "too short",
        prose(104).replace(" ", " ### "),
        clean[0],
        clean[1] + " One more.",
    ]
    texts = [*clean, *expected_by_input, *dropped]
    docs_df = documents(spark, [*texts, clean[2]], [*range(len(texts)), 2])
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")

    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == [
        (doc_id, np.array([*tokenizer.encode(text).ids, 1], "<u4").tobytes())
        for doc_id, text in enumerate([*clean, *expected_by_input.values()])
    ]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
