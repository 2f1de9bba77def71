"""A quality classifier: a factorisation machine over hashed words, structural features and metadata.

It is fitted on a bounded sample of labelled documents, and scores any number of documents in one
pass without a shuffle. Null and empty texts are scored on structure and metadata alone, and a
null in a metadata column is treated as its own category. A text of any length has at most one feature
per hash bucket. For other edge cases see :mod:`legwork.llm.documents`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from legwork.functions.text import quoted
from legwork.llm.arrays import parent_indices
from legwork.llm.batches import (
    TokenizedTexts,
    batch_column,
    from_lists,
    hash_strings,
    to_lists,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import document_key
from legwork.llm.factorisation import FactorisationMachine, SparseRows
from legwork.llm.text_statistics import MEASURES, count_structure, measure_structure
from legwork.llm.training import sample_labelled_documents
from legwork.workspace import short_lived_folders, stage


@dataclass(frozen=True)
class QualityFeatures:
    """Encodes a document as a sparse vector: a bias term, then structure, metadata and word features.

    Each structural measure is linearly interpolated between the two nearest of ``knots`` evenly spaced knots.
    Numeric ``metadata`` values are binned by order of magnitude before hashing; other values are hashed
    directly. A word bucket's value is the square root of its relative frequency in the document.
    """

    metadata: tuple[str, ...] = ()
    knots: int = 17
    metadata_buckets: int = 1 << 10
    word_buckets: int = 1 << 16

    @property
    def starts(self) -> np.ndarray:
        """The start indices of the structure, metadata and word features, followed by the total feature count."""
        return np.cumsum(
            [1, len(MEASURES) * self.knots, self.metadata_buckets, self.word_buckets]
        )

    def inputs(self, docs: DataFrame) -> tuple[Column, Column]:
        """Return the text column and an array column with the hash bucket of each metadata value."""
        buckets = []
        for name in self.metadata:
            value = quoted(name)
            if isinstance(docs.schema[name].dataType, NumericType):
                value = F.rint(2 * F.asinh(value))
            buckets.append(
                F.pmod(F.xxhash64(F.lit(name), value), self.metadata_buckets)
            )
        return valid_utf8_text(), F.array(*buckets).cast("array<long>")

    def rows(self, texts: pa.Array, metadata: pa.Array) -> SparseRows:
        knot_offset, metadata_offset, word_offset, _ = self.starts
        words = TokenizedTexts.of(texts)
        doc_indices = np.arange(len(texts))

        knot_positions = np.clip(
            measure_structure(count_structure(texts, words)), 0, 1 - 1e-9
        ) * (self.knots - 1)
        lower_knots = (
            knot_offset
            + self.knots * np.arange(len(MEASURES))
            + knot_positions.astype(np.int64)
        ).ravel()
        measure_rows = np.repeat(doc_indices, len(MEASURES))
        upper_weights = knot_positions.ravel() % 1

        metadata_bucket_ids, metadata_counts = from_lists(metadata)
        vocab_buckets = (
            hash_strings(pc.utf8_lower(words.vocabulary)) % self.word_buckets
        ).astype(np.int64)
        row_bucket_keys, bucket_counts = np.unique(
            parent_indices(words.counts) * self.word_buckets
            + vocab_buckets[words.codes],
            return_counts=True,
        )
        word_rows, word_bucket_ids = np.divmod(row_bucket_keys, self.word_buckets)

        feature_blocks = (
            (doc_indices, np.zeros_like(doc_indices), np.ones(len(texts))),
            (measure_rows, lower_knots, 1 - upper_weights),
            (measure_rows, lower_knots + 1, upper_weights),
            (
                parent_indices(metadata_counts),
                metadata_offset + metadata_bucket_ids,
                np.ones(len(metadata_bucket_ids)),
            ),
            (
                word_rows,
                word_offset + word_bucket_ids,
                np.sqrt(bucket_counts / words.counts[word_rows]),
            ),
        )
        row_indices, features, values = map(np.concatenate, zip(*feature_blocks))
        order = np.argsort(row_indices, kind="stable")
        return SparseRows(
            features[order].astype(np.int32),
            values[order].astype(np.float32),
            np.bincount(row_indices),
        )

    def encode(self, texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
        rows = self.rows(texts, metadata)
        return to_struct_array(
            features=to_lists(rows.features, rows.lengths),
            values=to_lists(rows.values, rows.lengths),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Model size depends on the feature count and rank, not on the training data."""

    features: QualityFeatures
    machine: FactorisationMachine

    @classmethod
    @short_lived_folders()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: QualityFeatures = QualityFeatures(),
        rank: int = 8,
        epochs: int = 3,
        max_training_rows: int = 24_000,
    ) -> QualityModel:
        """Train on at most ``max_training_rows`` documents that have a row in ``labels`` (``doc_id``, ``label``)."""
        sample = sample_labelled_documents(docs, labels, max_training_rows)
        schema = "features array<int>, values array<float>"
        feature_vector = batch_column(
            docs.sparkSession, features.encode, schema, *features.inputs(sample)
        )
        examples = sample.select(
            F.xxhash64(*document_key()).alias("draw"),
            "label",
            feature_vector.alias("row"),
        )
        examples = stage(
            examples.select("draw", "label", "row.*").dropDuplicates(["draw"])
        )
        return cls(
            features,
            FactorisationMachine.fit(examples, features.starts[-1], rank, epochs),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        return docs.withColumn(
            "score",
            batch_column(
                docs.sparkSession, self._score, "double", *self.features.inputs(docs)
            ),
        )

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(self.machine.probabilities(self.features.rows(texts, metadata)))
