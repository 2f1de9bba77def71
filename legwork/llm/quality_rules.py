"""Filter out documents that are structural outliers for their language and source.

Two base rules apply first: a document needs at least ten words, and at most 20% of them may be in
repeated windows. Documents that pass are represented by :data:`legwork.llm.text_statistics.MEASURES` and
filtered by their Mahalanobis distance from a robust estimate (:mod:`legwork.llm.outliers`) over all
passing documents with the same language and source. Duplicates count once, so they cannot skew the estimate.

Null and empty texts fail the base rules. A null language or source is treated as its own category.
Sources that are too small for an estimate are pooled by language, and if the pool is also too
small, only the base rules apply. For other edge cases see :mod:`legwork.llm.documents`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.batches import (
    TokenizedTexts,
    batch_column,
    to_lists,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import DOCUMENT_KEY, document_key
from legwork.llm.outliers import (
    chi_squared_quantile,
    fit_robust_estimates,
    squared_mahalanobis_distance,
)
from legwork.llm.text_statistics import (
    COUNTS,
    MEASURES,
    PADDING,
    count_structure,
    measure_structure,
)
from legwork.operators.joins import lookup_join
from legwork.workspace import stage, staged_result

_ORIGIN_COLUMNS = ("lang", "source")
# Size of one harmless burst (a long number in four groups, a repeated line or phrase) and its denominator column.
_BURSTY_MEASURES = {
    "digits": (16, "word_chars"),
    "letterless_words": (4, "n_words"),
    "duplicate_lines": (1, "n_lines"),
    "repeated_words": (10, "n_words"),
}
_COARSE_MEASURES = ("length", *_BURSTY_MEASURES)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test.

    ``false_alarms`` is the false positive rate for normally distributed documents, and ``support`` is
    the fraction of a group used to fit its estimate. ``resolution`` is the minimum standard deviation
    of any measure, however uniform a group is. Numbers and repeats occur in bursts, so the floor for
    those measures is their corpus-wide standard deviation or, in a short text, the noise caused by one
    burst, capped at ``coarse_resolution``. Good texts vary widely in length, so length always uses
    ``coarse_resolution``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-5
    support: float = 0.6
    resolution: float = 0.05
    coarse_resolution: float = 0.15
    min_group_documents: int = 30

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1
            and 0 < self.false_alarms < 1
            and min(self.floors) > 0
        ):
            raise InvalidOptionError(
                "need 0.5 <= support < 1, 0 < false_alarms < 1 and positive resolutions"
            )

    @property
    def floors(self) -> list[float]:
        """The upper bound on each measure's standard deviation floor."""
        return [
            self.coarse_resolution if name in _COARSE_MEASURES else self.resolution
            for name in MEASURES
        ]


@staged_result
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the key, id, language, source, counts, ``base_failed``, ``distance`` and ``kept`` for each input row.

    ``distance`` is null when no estimate is available.
    """
    schema = ", ".join([*(f"{name} long" for name in COUNTS), "vector array<double>"])
    structure = batch_column(
        docs.sparkSession, _extract_features, schema, valid_utf8_text()
    ).alias("structure")
    doc_features = docs.select(*_verdict_key(), "doc_id", structure).select(
        *DOCUMENT_KEY, *_ORIGIN_COLUMNS, "doc_id", "structure.*"
    )
    word_count = F.col("n_words")
    fails_base_rules = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    doc_features = stage(doc_features.withColumn("base_failed", fails_base_rules))

    vectors = stage(
        doc_features.where("NOT base_failed")
        .select(*_ORIGIN_COLUMNS, "vector")
        .distinct()
    )
    groups = stage(_assign_groups(vectors, rules.min_group_documents))
    grouped_vectors = stage(
        lookup_join(vectors, groups, _ORIGIN_COLUMNS).select("group", "vector")
    )
    stddev_floors = _compute_stddev_floors(vectors, rules)
    estimates = fit_robust_estimates(grouped_vectors, stddev_floors, rules.support)

    scored = lookup_join(
        doc_features, stage(groups.join(estimates, "group")), _ORIGIN_COLUMNS, "left"
    )
    scored = scored.withColumn(
        "vector", _shrink_noisy_measures(stddev_floors, rules.coarse_resolution)
    )
    scored = scored.withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(MEASURES)))
    )
    is_outlier = (
        F.col("distance")
        > chi_squared_quantile(1 - rules.false_alarms, len(MEASURES)) ** 0.5
    )
    is_accepted = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return scored.select(
        *DOCUMENT_KEY,
        "doc_id",
        *_ORIGIN_COLUMNS,
        *COUNTS,
        "base_failed",
        "distance",
        is_accepted.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, unchanged."""
    rejected_keys = (
        judge_quality(docs, rules)
        .where("NOT kept")
        .select(F.struct(*DOCUMENT_KEY, *_ORIGIN_COLUMNS).alias("identity"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct(*_verdict_key()).alias("identity")
    )
    return keyed_docs.join(rejected_keys.hint("merge"), "identity", "left_anti").select(
        "row.*"
    )


def _verdict_key() -> list[Column]:
    """Return the columns that determine a quality verdict: the document key, language and source."""
    return [
        *document_key(),
        *(F.col(name).cast("string").alias(name) for name in _ORIGIN_COLUMNS),
    ]


def _extract_features(texts: pa.Array) -> pa.StructArray:
    counts = count_structure(texts, TokenizedTexts.of(texts))
    return to_struct_array(
        **counts,
        vector=to_lists(
            measure_structure(counts).ravel(), np.full(len(texts), len(MEASURES))
        ),
    )


def _compute_stddev_floors(vectors: DataFrame, rules: QualityRules) -> list[float]:
    """Compute each measure's standard deviation across all groups, clamped to the configured resolutions."""
    stddevs = vectors.agg(
        *(F.stddev_pop(F.col("vector")[i]) for i in range(len(MEASURES)))
    ).first()
    return [
        min(max(round(stddev or 0.0, 6), rules.resolution), max_floor)
        for stddev, max_floor in zip(stddevs, rules.floors)
    ]


def _shrink_noisy_measures(
    stddev_floors: list[float], coarse_resolution: float
) -> Column:
    """Shrink ``vector`` towards ``centre`` for measures whose expected noise exceeds their standard deviation floor."""

    def estimate_noise(name: str) -> Column:
        if name not in _BURSTY_MEASURES:
            return F.lit(coarse_resolution if name in _COARSE_MEASURES else 0.0)
        # For randomly placed bursts, the square root of their proportion has this standard deviation regardless of rate.
        burst_size, total_column = _BURSTY_MEASURES[name]
        return F.least(
            F.sqrt(burst_size / (F.col(total_column) + PADDING[total_column])) / 2,
            F.lit(coarse_resolution),
        )

    vector, centre = F.col("vector"), F.col("centre")
    scales = [
        floor / F.greatest(F.lit(floor), estimate_noise(name))
        for name, floor in zip(MEASURES, stddev_floors)
    ]
    return F.array(
        *(centre[i] + (vector[i] - centre[i]) * scale for i, scale in enumerate(scales))
    )


def _assign_groups(vectors: DataFrame, min_group_size: int) -> DataFrame:
    """Assign a ``group`` to each language and source pair, pooling small sources by language.

    Pools smaller than ``min_group_size`` are dropped.
    """
    source_group, language_group = (
        F.xxhash64(F.to_json(F.array(*names)))
        for names in (_ORIGIN_COLUMNS, _ORIGIN_COLUMNS[:1])
    )
    origins = (
        vectors.groupBy(*_ORIGIN_COLUMNS)
        .count()
        .withColumn(
            "group",
            F.when(F.col("count") >= min_group_size, source_group).otherwise(
                language_group
            ),
        )
    )
    eligible_groups = (
        origins.groupBy("group")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_group_size)
    )
    return origins.join(eligible_groups, "group", "left_semi").drop("count")
