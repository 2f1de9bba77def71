"""Exact substring deduplication using suffix arrays organized by the logarithmic method.

A byte is removed if it is covered by a *window* of ``length`` UTF-8 bytes that also occurs earlier:
in a document with a smaller id, or at a lower offset in the same document. The result is exact.

1. Identical windows have the same anchor (:mod:`legwork.llm.anchors`). The first pass shuffles only
   anchors, and text whose anchor is unique in the corpus is pruned.
2. The remaining *fragments* are partitioned by anchor into shards of bounded size. Windows of a hot
   anchor are partitioned individually, and each task deduplicates its fragments before the shuffle.
3. Each shard processes its fragments in batches, in corpus order. Each batch's suffix array is
   merge-scanned against the existing levels and then added to them (:mod:`legwork.llm.suffix_arrays`).

Nothing is removed from null, empty or short texts, and duplicate rows do not match each other.
Texts are never truncated. For other edge cases see :mod:`legwork.llm.documents`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.anchors import AnchorRuns, iter_anchor_runs
from legwork.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from legwork.llm.batches import map_batches, to_bytes, slice_by_size
from legwork.llm.documents import (
    DOCUMENT_KEY,
    apply_results,
    document_key,
    replace_text,
    text_or_empty,
    join_texts,
)
from legwork.llm.suffix_arrays import PREFIX_BYTES, IndexFamily
from legwork.operators.joins import lookup_join
from legwork.operators.rows import with_columns_evaluated_once
from legwork.operators.skew import shuffle_partitions
from legwork.workspace import stage, staged_result

_KEY_SCHEMA = ", ".join(f"{name} long" for name in DOCUMENT_KEY)
_BATCHES_PER_SHARD = 8
_REMEMBERED_BYTES = 32 << 20


def with_repeated_spans(
    docs: DataFrame, length: int = 100, shard_suffixes: int = 2_000_000
) -> DataFrame:
    """Add the maximal ``removed_spans`` (``start``, ``end`` in bytes, end exclusive) and the ``kept_bytes``.

    A shard holds about ``shard_suffixes`` suffixes and needs about 60 bytes of memory per suffix.
    """

    def add_span_columns(rows: DataFrame, result: Column) -> DataFrame:
        spans = F.coalesce(result.spans, F.array())
        return rows.withColumns(
            {
                "removed_spans": spans,
                "kept_bytes": _text_outside_spans(spans).cast("binary"),
            }
        )

    return apply_results(
        docs, repeated_spans(docs, length, shard_suffixes), add_span_columns
    )


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_suffixes: int = 2_000_000
) -> DataFrame:
    """Remove repeated spans from each text. A character is removed if a span covers any of its bytes."""

    def remove_spans(rows: DataFrame, result: Column) -> DataFrame:
        return replace_text(
            rows, _text_outside_spans(result.spans, _snap_to_char_boundary)
        )

    return apply_results(
        docs, repeated_spans(docs, length, shard_suffixes), remove_spans
    )


@staged_result
def repeated_spans(docs: DataFrame, length: int, shard_suffixes: int) -> DataFrame:
    """Return the key and the sorted maximal ``spans`` of each document that contains repeated text."""
    if length < PREFIX_BYTES:
        raise InvalidOptionError(f"repeats must be at least {PREFIX_BYTES} bytes long")
    candidates = _find_candidate_runs(docs, length, hot_windows=shard_suffixes // 2)
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_suffixes = candidates.agg(F.sum("windows")).first()[0] or 1
    shards_per_partition = math.ceil(num_suffixes / shard_suffixes / num_partitions)

    fragments = _build_fragments(join_texts(candidates.drop("windows"), docs), length)
    sharded = fragments.repartition(num_partitions, "route").withColumn(
        "shard", F.pmod("route", shards_per_partition)
    )
    sorted_fragments = sharded.drop("route").sortWithinPartitions(
        "shard", *DOCUMENT_KEY, "start"
    )
    batch_size = math.ceil(shard_suffixes / _BATCHES_PER_SHARD)
    spans = map_batches(
        sorted_fragments,
        _scan_shards,
        f"{_KEY_SCHEMA}, start long, end long",
        length,
        batch_size,
    )
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("parts")
    )
    return with_columns_evaluated_once(doc_spans, spans=F.col("parts")).select(
        *DOCUMENT_KEY, _merge_spans(F.col("spans")).alias("spans")
    )


@staged_result
def _find_candidate_runs(docs: DataFrame, length: int, hot_windows: int) -> DataFrame:
    """Return each document's ``runs`` of windows with a non-unique anchor, and the count of those ``windows``."""
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    schema = f"{_KEY_SCHEMA}, start long, windows long, anchor long, sightings long"
    runs = stage(map_batches(texts, _find_runs, schema, length))
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"), (F.sum("windows") > hot_windows).alias("hot")
    )
    repeated = lookup_join(
        runs.drop("sightings"),
        stage(anchor_stats.where("seen > 1").drop("seen")),
        ["anchor"],
    )
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("start", "windows", "anchor", "hot"))
    )
    return repeated.groupBy(*DOCUMENT_KEY).agg(
        sorted_runs.alias("runs"), F.sum("windows").alias("windows")
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(batch.__getitem__, slice_by_size(batch["text"])):
            if runs := list(iter_anchor_runs(*to_bytes(chunk["text"]), length)):
                rows, *columns = map(np.concatenate, zip(*runs))
                yield pa.record_batch(
                    [*chunk.select(DOCUMENT_KEY).take(rows).columns, *columns],
                    [*DOCUMENT_KEY, *AnchorRuns._fields[1:]],
                )


def _build_fragments(candidates: DataFrame, length: int) -> DataFrame:
    """Return each run's text and its partition key, ``route``. The text is null for known duplicates."""
    sorted_candidates = candidates.sortWithinPartitions(*DOCUMENT_KEY)
    runs = with_columns_evaluated_once(
        sorted_candidates, data=F.col("text").cast("binary")
    ).select(
        *DOCUMENT_KEY,
        F.inline(
            F.transform(
                "runs",
                lambda run: run.withField("text", _extract_run_text(run, length)),
            )
        ),
    )
    schema = f"{_KEY_SCHEMA}, start long, windows long, anchor long, text binary"
    content_hash = F.xxhash64("text")
    route = F.when(F.col("text").isNull(), F.xxhash64(*DOCUMENT_KEY)).otherwise(
        F.coalesce("anchor", content_hash)
    )
    return (
        map_batches(runs, _deduplicate_fragments, schema, length)
        .withColumn("route", route)
        .drop("anchor")
    )


def _extract_run_text(run: Column, length: int) -> Column:
    return _slice_bytes(F.col("data"), run.start, run.start + run.windows + length - 1)


def _deduplicate_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Null out fragment text this task has already emitted, and split other hot fragments into single windows."""
    seen, seen_bytes = set(), 0
    current_key, covered_end = None, 0
    for batch in batches:
        rows = []
        for *key, start, windows, anchor, is_hot, text in zip(
            *(np.asarray(column).tolist() for column in batch.columns)
        ):
            # Duplicate rows can be split into runs at different offsets, so their runs may overlap.
            overlap = max(covered_end - start, 0) if key == current_key else 0
            if overlap >= windows:
                continue
            current_key, covered_end = key, start + windows
            start = start + overlap
            windows = windows - overlap
            text = text[overlap:]
            if text in seen:
                rows.append((*key, start, windows, None, None))
                continue
            if is_hot:
                for offset in range(windows):
                    window = text[offset : offset + length]
                    rows.append(
                        (
                            *key,
                            start + offset,
                            1,
                            None,
                            None if window in seen else window,
                        )
                    )
                    seen.add(window)
                seen_bytes += windows * length
            else:
                rows.append((*key, start, windows, anchor, text))
            seen.add(text)
            seen_bytes += len(text)
            if seen_bytes > _REMEMBERED_BYTES:
                yield _fragment_batch(rows)
                rows, seen, seen_bytes = [], set(), 0
        if rows:
            yield _fragment_batch(rows)


def _fragment_batch(rows: list[tuple]) -> pa.RecordBatch:
    *int_columns, texts = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(texts, pa.binary()),
    ]
    return _merge_blank_fragments(
        pa.record_batch(columns, [*DOCUMENT_KEY, "start", "windows", "anchor", "text"])
    )


def _merge_blank_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Merge null-text fragments with consecutive windows, so a duplicated passage takes only one row."""
    *key, starts, windows = (
        fragments[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "windows")
    )
    has_text = np.asarray(fragments["text"].is_valid())
    group_starts = run_starts(
        *key, starts - lengths_to_offsets(windows)[:-1], np.cumsum(has_text) * has_text
    )
    window_counts = pa.array(np.add.reduceat(windows, group_starts))
    return fragments.take(group_starts).set_column(
        fragments.schema.get_field_index("windows"), "windows", window_counts
    )


def _scan_shards(
    batches: Iterator[pa.RecordBatch], length: int, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's fragments in an ``IndexFamily`` and yield the spans of repeated windows."""
    index, shard = None, None
    for batch in batches:
        duplicates = batch.filter(batch["text"].is_null())
        yield _span_batch(
            duplicates,
            duplicates["start"].to_numpy(),
            duplicates["windows"].to_numpy(),
            length,
        )

        batch = batch.drop_null()
        chunk_starts = run_starts(
            batch["shard"].to_numpy(),
            np.cumsum(batch["windows"].to_numpy()) // batch_size,
        )
        for chunk in (
            batch[start:end]
            for start, end in pairwise([*chunk_starts.tolist(), len(batch)])
        ):
            if chunk["shard"][0] != shard:
                index = IndexFamily(length)
                shard = chunk["shard"][0]
            text, offsets = to_bytes(chunk["text"])
            repeated = index.add(
                text, concat_ranges(offsets[:-1], chunk["windows"].to_numpy())
            )
            run_offsets = run_starts(repeated - np.arange(len(repeated)))
            rows = np.searchsorted(offsets, repeated[run_offsets], "right") - 1
            starts = (
                chunk["start"].to_numpy()[rows] + repeated[run_offsets] - offsets[rows]
            )
            yield _span_batch(
                chunk.select(DOCUMENT_KEY).take(rows),
                starts,
                np.diff(run_offsets, append=len(repeated)),
                length,
            )


def _span_batch(
    batch: pa.RecordBatch, starts: np.ndarray, windows: np.ndarray, length: int
) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.select(DOCUMENT_KEY).columns, starts, starts + windows + length - 1],
        [*DOCUMENT_KEY, "start", "end"],
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. They are sorted by start and, as windows have equal length, by end."""
    first_spans = F.filter(
        spans,
        lambda span, place: F.coalesce(
            F.get(spans, place - 1).end < span.start, F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, place: F.coalesce(
            span.end < F.get(spans, place + 1).start, F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _text_outside_spans(
    spans: Column,
    adjust: Callable[[Column, Column, int], Column] = lambda _, place, __: place,
) -> Column:
    """Return the text outside ``spans``, or null if ``spans`` is null. ``adjust`` may widen each span."""

    def remove_spans(data: Column) -> Column:
        starts = F.array_prepend(
            F.transform(spans, lambda span: adjust(data, span.end, 1)),
            F.lit(0).cast("long"),
        )
        ends = F.array_append(
            F.transform(spans, lambda span: adjust(data, span.start, -1)),
            F.length(data).cast("long"),
        )
        return F.array_join(
            F.zip_with(
                starts,
                ends,
                lambda start, end: _slice_bytes(data, start, end).cast("string"),
            ),
            "",
        )

    # Bind the text to a lambda variable so it is cast to binary once rather than once per span.
    return F.transform(F.array(text_or_empty().cast("binary")), remove_spans)[0]


def _snap_to_char_boundary(data: Column, place: Column, step: int) -> Column:
    """Move the byte offset ``place`` to the nearest UTF-8 character boundary in the direction of ``step``."""
    is_continuation = [
        _slice_bytes(data, place + n * step, place + n * step + 1).between(
            b"\x80", b"\xbf"
        )
        for n in range(3)
    ]
    return place + step * F.when(~is_continuation[0], 0).when(
        ~is_continuation[1], 1
    ).when(~is_continuation[2], 2).otherwise(3)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))
