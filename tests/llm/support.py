"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.sources.tables import create_local_df
from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "_id",
        "text_hash",
        "_text_hash",
        "_found",
        "_record",
        "_edited",
        "_rank",
        "row",
        "identity",
        "label",
    ),
    *(
        "spans",
        "kept",
        "score",
        "node",
        "size",
        "start",
        "ids",
        "term",
        "group",
        "count",
        "odd.name",
    ),
)


def prose(seed: int, words: int = 80, letters: str = string.ascii_lowercase) -> str:
    """Generate random sentences. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    tokens = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a document DataFrame with a single language and source, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, dict]:
    return {row[key]: row for row in records(df)}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
