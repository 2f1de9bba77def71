"""Language identification with unigram models that marginalise over all segmentations.

All languages share a fixed public vocabulary of subword pieces. Each language has its own piece
probabilities, trained with expectation maximisation (EM) as in Kudo (2018). The likelihood of a text
is the sum over all of its segmentations. Pieces never cross word boundaries, so the likelihood
factorises over words, and both training and scoring only need to process distinct words.

Training uses word counts from all documents with a non-null ``lang``. Text is lowercased, and ASCII
digits and punctuation are treated as spaces. Null texts and texts without letters are labelled ``und``
with score 0, as is every text if the model has no languages. Ties go to the language that sorts first.
Texts and words are never truncated. See :mod:`legwork.llm.documents` for other edge cases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import parent_indices
from legwork.llm.batches import (
    SLICE_BYTES,
    WordCache,
    TokenizedTexts,
    batch_column,
    from_bytes,
    map_batches,
    to_bytes,
    slice_by_size,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import with_struct_fields
from legwork.llm.lattice import Lattice, PieceTrie
from legwork.workspace import short_lived_folders, stage

UNDETERMINED = "und"
_SMOOTHING_WEIGHT = 1e-3
_LATTICE_BYTES = 1 << 16
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier with a (piece, language) log probability matrix and per-language log priors."""

    pieces: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    @classmethod
    @short_lived_folders()
    def fit(
        cls,
        docs: DataFrame,
        pieces: PieceTrie,
        iterations: int = 3,
        max_languages: int = 250,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns.

        To bound the model size, raises ``InvalidOptionError`` if there are more than ``max_languages`` languages.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), valid_utf8_text().alias("text")
        ).where(F.col("lang").isNotNull())
        counts_by_language = dict(
            labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
        )
        if len(counts_by_language) > max_languages:
            raise InvalidOptionError(f"lang has more than {max_languages} values")
        languages = tuple(counts_by_language)
        doc_counts = np.array(list(counts_by_language.values()))

        word_counts = map_batches(
            labelled, _count_words, "language long, word string, count long", languages
        )
        word_counts = stage(
            word_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
        )
        log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
        for _ in range(iterations):
            partial_counts = map_batches(
                word_counts,
                _compute_expected_counts,
                "piece long, language long, uses double",
                pieces,
                log_probabilities,
            )
            piece_ids, language_ids, totals = (
                partial_counts.groupBy("piece", "language")
                .sum("uses")
                .toArrow()
                .columns
            )
            expected_counts = np.zeros_like(log_probabilities)
            expected_counts[piece_ids.to_numpy(), language_ids.to_numpy()] = (
                totals.to_numpy()
            )
            probabilities = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
            log_probabilities = np.log(
                (1 - _SMOOTHING_WEIGHT) * probabilities
                + _SMOOTHING_WEIGHT / len(pieces)
            )
        return cls(
            pieces, languages, log_probabilities, np.log(doc_counts / doc_counts.sum())
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language, and ``score``, its posterior probability."""
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs,
            batch_column(docs.sparkSession, self._predict, schema, valid_utf8_text()),
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(texts, r"\pL"))
        )
        if self.languages and len(valid_indices):
            words = _words(texts.take(valid_indices))
            word_log_probs = (
                self._memo(words.vocabulary)
                .flatten()
                .to_numpy()
                .reshape(-1, len(self.languages))
            )
            rows = parent_indices(words.counts)
            logits = self.log_priors + np.column_stack(
                [np.bincount(rows, col[words.codes]) for col in word_log_probs.T]
            )
            language_ids[valid_indices] = logits.argmax(axis=1)
            scores[valid_indices] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            score=scores,
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            self._log_likelihoods,
            capacity=min(300_000, 2_000_000 // len(self.languages)),
        )

    def _log_likelihoods(self, words: pa.Array) -> pa.Array:
        chunks = [
            lattice.log_likelihoods(self.log_probabilities)
            for _, lattice in _build_lattices(words, self.pieces)
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.concatenate(chunks).ravel(), len(self.languages)
        )


def _words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = to_bytes(pc.utf8_lower(texts))
    return TokenizedTexts.of(
        from_bytes(_BYTE_NORMALIZATION_TABLE.take(data), offsets, pa.string())
    )


def _build_lattices(
    words: pa.Array, pieces: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    """Prefix each word with a space and yield a ``(slice, lattice)`` pair per chunk of a few thousand words."""
    prefixed = pc.binary_replace_slice(words, 0, 0, " ")
    return (
        (chunk, Lattice(prefixed[chunk], pieces))
        for chunk in slice_by_size(prefixed, _LATTICE_BYTES)
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_size(texts, 2 * SLICE_BYTES):
                words = _words(texts[chunk])
                language_ids = np.full(
                    len(words.vocabulary), languages.index(language.as_py())
                )
                yield pa.record_batch(
                    [language_ids, words.vocabulary, np.bincount(words.codes)],
                    ["language", "word", "count"],
                )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], pieces: PieceTrie, log_probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(log_probabilities)
    for batch in batches:
        for language_id in batch["language"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["language"], language_id))
            log_weights = np.ascontiguousarray(log_probabilities[:, language_id])
            for chunk, lattice in _build_lattices(words["word"], pieces):
                expected_counts[:, language_id] += lattice.expected_uses(
                    log_weights, words["count"][chunk].to_numpy()
                )
    nonzero_indices = np.nonzero(expected_counts)
    yield pa.record_batch(
        [*nonzero_indices, expected_counts[nonzero_indices]],
        ["piece", "language", "uses"],
    )
