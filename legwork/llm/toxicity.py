"""Score toxicity by matching clauses against a weighted pattern grammar.

Each attack matched by :mod:`legwork.llm.abuse_grammar` contributes evidence: its term strength
times its context weight. A clause's evidence is the sum over its attacks, and a text with
total evidence x scores 1 - exp(-x). Without training, the grammar uses its seed words. Training on
labelled documents adds insults and their stems in any language, and estimates all strengths.

Null and empty texts score 0. Texts are never truncated and are processed in linear time. For other
edge cases see :mod:`legwork.llm.documents`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.abuse_grammar import AbuseGrammar, Symbol
from legwork.llm.arrays import lengths_to_offsets, parent_indices, run_starts
from legwork.llm.batches import (
    TokenizedTexts,
    batch_column,
    map_batches,
    slice_by_size,
    to_lists,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import with_struct_fields
from legwork.llm.training import sample_labelled_documents
from legwork.workspace import short_lived_folders, stage

SEED_STRENGTH = 0.6
_STEM_LENGTHS = range(3, 9)
_WORD_END = " "
# Closing quotation marks vary by language, so they are detected from the surrounding whitespace.
_CLOSING_QUOTE = r'([^\s\pZ(\[:—])["“«»]|»([\s\pZ])'
# Pseudo-count for the prior. It suppresses spurious terms but also shrinks real ones, which the gain offsets.
_PRIOR_EXPOSURE = 3.0
_GAIN = 1.4
_ITERATIONS = 300


class _AttackMatches(NamedTuple):
    """Parallel arrays with one entry per (attack, matched term) pair."""

    row: np.ndarray
    clause: np.ndarray
    term: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and its ``learned`` term strengths. A term is a word with a trailing space, or a word prefix."""

    grammar: AbuseGrammar = field(default_factory=AbuseGrammar)
    learned: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    @short_lived_folders()
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grammar: AbuseGrammar = AbuseGrammar(),
        max_training_rows: int = 40_000,
        max_fetched_uses: int = 4_000_000,
    ) -> ToxicityModel:
        """Train on at most ``max_training_rows`` documents that appear in ``labels`` (``doc_id``, ``label``).

        All terms associated with toxic documents are candidate insults. Their strengths are estimated
        jointly from each toxic document's full term list. Up to ``max_fetched_uses`` (document, term)
        pairs are collected to the driver; larger inputs are aggregated in Spark, with the same result.
        """
        sample = stage(
            sample_labelled_documents(docs, labels, max_training_rows)
            .select(valid_utf8_text().alias("text"), "label")
            .distinct()
        )
        initial_model = cls(grammar, dict.fromkeys(_find_toxic_terms(sample), 0.0))
        return_type = "array<struct<term: long, weight: double>>"
        uses = stage(
            sample.select(
                "label",
                batch_column(
                    docs.sparkSession, initial_model._uses, return_type, "text"
                ).alias("uses"),
            )
        )

        exposure = np.zeros(len(initial_model.strengths))
        for term, weight in (
            uses.select(F.inline("uses")).groupBy("term").sum("weight").collect()
        ):
            exposure[term] = weight
        toxic = uses.where("label = 1").select("uses")
        if (toxic.agg(F.sum(F.size("uses"))).first()[0] or 0) <= max_fetched_uses:
            attribution_fn = partial(
                _compute_attribution, toxic.toArrow()[0].combine_chunks()
            )
        else:
            attribution_fn = partial(_compute_attribution_distributed, stage(toxic))
        strengths = _estimate_strengths(
            attribution_fn, exposure, np.array(list(initial_model.strengths.values()))
        )
        estimates = zip(initial_model.strengths, strengths.round(6).tolist())
        return cls(
            grammar,
            {
                term: strength
                for term, strength in estimates
                if strength >= 0.01 or initial_model.strengths[term]
            },
        )

    @cached_property
    def strengths(self) -> dict[str, float]:
        """The strength of each term, with the grammar's seed words first and learned terms after them."""
        seeds = [
            word + _WORD_END
            for word, symbol in self.grammar.symbols.items()
            if symbol in (Symbol.INSULT, Symbol.HARM)
        ]
        seed_strengths = {
            seed: self.learned.get(seed) or SEED_STRENGTH for seed in seeds
        }
        return seed_strengths | {
            term: strength
            for term, strength in self.learned.items()
            if term not in seed_strengths
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``score`` from 0 to 1, the number of ``matched_clauses`` and the score of the ``worst_clause``."""
        schema = "score double, matched_clauses long, worst_clause double"
        return with_struct_fields(
            docs,
            batch_column(docs.sparkSession, self._score, schema, valid_utf8_text()),
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        attacks = self._attacks(texts)
        _, first_indices, clause_indices = np.unique(
            attacks.clause, return_index=True, return_inverse=True
        )
        evidence = np.bincount(
            clause_indices,
            attacks.weight * np.array(list(self.strengths.values()))[attacks.term],
        )
        rows = attacks.row[first_indices]
        total_evidence = np.zeros(len(texts))
        max_evidence = np.zeros(len(texts))
        np.add.at(total_evidence, rows, evidence)
        np.maximum.at(max_evidence, rows, evidence)
        clause_counts = np.bincount(rows, minlength=len(texts))
        return to_struct_array(
            score=1 - np.exp(-total_evidence),
            matched_clauses=clause_counts,
            worst_clause=1 - np.exp(-max_evidence),
        )

    def _uses(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matched terms and their total attack weights, sorted by term index."""
        attacks = self._attacks(texts)
        pair_keys, pair_indices = np.unique(
            attacks.row * len(self.strengths) + attacks.term, return_inverse=True
        )
        rows, terms = np.divmod(pair_keys, len(self.strengths))
        uses = to_struct_array(
            term=terms, weight=np.bincount(pair_indices, attacks.weight).astype(float)
        )
        return to_lists(uses, np.bincount(rows, minlength=len(texts)))

    def _attacks(self, texts: pa.Array) -> _AttackMatches:
        words = _tokenize(texts)
        terms = (
            _lookup_indices(_expand_terms(words.vocabulary), self.strengths)
            .reshape(-1, len(words.vocabulary))
            .T
        )
        symbols = np.array([*self.grammar.symbols.values(), Symbol.WORD], np.int8)
        symbols = symbols[_lookup_indices(words.vocabulary, self.grammar.symbols)]
        symbols[(symbols == Symbol.WORD) & (terms >= 0).any(axis=1)] = Symbol.INSULT

        positions, weights, clauses = self.grammar.attacks(symbols[words.codes])
        matched = terms[words.codes[positions]]
        attack_ids, _ = np.nonzero(matched >= 0)
        rows = np.searchsorted(lengths_to_offsets(words.counts), positions, "right") - 1
        return _AttackMatches(
            rows[attack_ids],
            clauses[attack_ids],
            matched[matched >= 0],
            weights[attack_ids],
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words and punctuation. Lines and texts end in a period; closing quotes become ”."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _CLOSING_QUOTE, r"\1”\2")
    normalized = pc.replace_substring(pc.replace_substring(texts, "’", "'"), "\n", ".")
    words = TokenizedTexts.of(
        pc.replace_substring_regex(
            _append_suffix(normalized, "."), r"[^\pL\pM\pN\s']", r" \0 "
        )
    )
    return words._replace(vocabulary=pc.utf8_trim(words.vocabulary, "'"))


def _expand_terms(words: pa.Array) -> pa.Array:
    """Return the whole-word terms followed by the stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = [
        pc.if_else(lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None)
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([_append_suffix(words, _WORD_END), *stems])


def _append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(suffix, texts.type)
    )


def _lookup_indices(keys: pa.Array, mapping: Mapping[str, object]) -> np.ndarray:
    """Return the index of each key in ``mapping``, or -1 if it is missing."""
    return (
        pc.index_in(keys, pa.array(list(mapping), keys.type)).fill_null(-1).to_numpy()
    )


def _find_toxic_terms(sample: DataFrame) -> list[str]:
    """Return terms whose toxicity rate is well above the base rate, by descending Wilson lower bound."""
    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = map_batches(
        sample, _count_terms, "term string, documents long, toxic long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    term_rates = counts.where("toxic > 1").withColumn(
        "rate", _wilson_lower_bound(F.col("toxic"), F.col("documents"))
    )
    toxic_terms = term_rates.where(F.col("rate") > base_rate + (1 - base_rate) / 5)
    return [row.term for row in toxic_terms.orderBy(F.desc("rate"), "term").collect()]


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    """Return the lower bound of the Wilson score interval."""
    return (
        successes
        + z**2 / 2
        - z * F.sqrt(successes * (trials - successes) / trials + z**2 / 4)
    ) / (trials + z**2)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency per chunk."""
    for batch in batches:
        for chunk in map(batch.__getitem__, slice_by_size(batch["text"])):
            words = _tokenize(chunk["text"])
            terms = _expand_terms(words.vocabulary).dictionary_encode()
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(-1, len(words.vocabulary))[:, words.codes]
            )
            pair_keys = np.sort(
                (term_ids.astype(np.int64) * len(chunk) + parent_indices(words.counts))[
                    term_ids >= 0
                ]
            )
            term, row = np.divmod(pair_keys[run_starts(pair_keys)], len(chunk))
            toxic_counts = np.bincount(term, chunk["label"].to_numpy()[row]).astype(
                np.int64
            )
            yield pa.record_batch(
                [terms.dictionary, np.bincount(term), toxic_counts],
                ["term", "documents", "toxic"],
            )


def _compute_attribution(toxic_uses: pa.ListArray, strengths: np.ndarray) -> np.ndarray:
    """Return each term's attribution, summed over the toxic texts (the E-step)."""
    rows = parent_indices(toxic_uses.value_lengths().to_numpy())
    terms, weights = (column.to_numpy() for column in toxic_uses.flatten().flatten())
    evidence = weights * strengths[terms]
    return np.bincount(
        terms,
        evidence / -np.expm1(-1e-3 - np.bincount(rows, evidence))[rows],
        len(strengths),
    )


def _compute_attribution_distributed(
    toxic: DataFrame, strengths: np.ndarray
) -> np.ndarray:
    """Run :func:`_compute_attribution` over a DataFrame of ``uses``, collecting only one sum per term."""
    partial_sums = map_batches(
        toxic, _compute_attribution_batches, "term long, blame double", strengths
    )
    terms, attribution = (
        column.to_numpy()
        for column in partial_sums.groupBy("term").sum("blame").toArrow().columns
    )
    return np.bincount(terms, attribution, len(strengths))


def _compute_attribution_batches(
    batches: Iterator[pa.RecordBatch], strengths: np.ndarray
) -> Iterator[pa.RecordBatch]:
    attribution = sum(
        (_compute_attribution(batch["uses"], strengths) for batch in batches),
        np.zeros(len(strengths)),
    )
    terms = np.flatnonzero(attribution)
    yield pa.record_batch([terms, attribution[terms]], ["term", "blame"])


def _estimate_strengths(
    attribution_fn: Callable[[np.ndarray], np.ndarray],
    exposure: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Estimate term strengths by expectation maximisation.

    Each toxic text is attributed to its terms in proportion to their evidence. A term's strength is its attribution
    divided by its weight in all texts, so a term that only co-occurs with better predictors decays towards zero.
    """
    strengths = prior + 0.01
    for _ in range(_ITERATIONS):
        strengths = (attribution_fn(strengths) + _PRIOR_EXPOSURE * prior) / (
            exposure + _PRIOR_EXPOSURE
        )
    return _GAIN * strengths
