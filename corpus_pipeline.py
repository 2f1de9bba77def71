"""Five-stage pipeline that turns raw documents into packed training sequences using :mod:`legwork.llm`.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve the input columns; ``n_chars`` is updated when the text changes. Edge
cases are handled as described in :mod:`legwork.llm.documents` and in each operator: null, empty and
very short texts are dropped in the first stage, and duplicate rows in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legwork.llm.near_duplicates import drop_near_duplicates
from legwork.llm.privacy import sanitise
from legwork.llm.quality_rules import drop_low_quality
from legwork.llm.queries import pack_documents
from legwork.llm.repeats import remove_repeats
from legwork.sources.tables import read_input
from legwork.workspace import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence."""
    return remove_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses and numbers) and the terms that could reveal it."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage to read."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
