"""Cross-validation folds and bounded sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.workspace import stage


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` ids by hash and return their documents with a ``label`` column.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Null ids and labels are ignored, and conflicting
    labels resolve to 1. Only the sampled ids are broadcast; no text is shuffled.
    """
    doc_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    doc_labels = stage(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so the input to the final top-k stays on the order of k, regardless of the number of tasks.
    candidates = doc_labels.where(sample_key * doc_labels.count() <= 2 * max_rows + 100)
    return docs.drop("label").join(
        F.broadcast(stage(candidates.orderBy(sample_key, "doc_id").limit(max_rows))),
        "doc_id",
    )
