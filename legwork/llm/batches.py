"""Run NumPy code on the Arrow batches of a text column, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm.arrays import count_true, lengths_to_offsets, run_starts
from legwork.llm.documents import text_or_empty
from legwork.shipping import ship_package

SLICE_BYTES = 2 << 20


def valid_utf8_text() -> Column:
    """Return ``text`` as UTF-8 that Python can decode: nulls become empty strings and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def batch_column(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Compute a ``return_type`` column by applying ``func`` to slices of ``columns`` in an Arrow UDF.

    The first column must hold strings or lists and determines the slice boundaries. ``func`` is broadcast,
    so any model bound to it is deserialized once per worker and keeps its caches between tasks.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_by_size(arrays[0]):
            results.append(
                broadcast_func.value(*(array[row_slice] for array in arrays))
            )
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str, *args
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, broadcasting the extra ``args``."""
    ship_package(df.sparkSession)
    broadcast_args = df.sparkSession.sparkContext.broadcast(args)
    return df.mapInArrow(lambda batches: func(batches, *broadcast_args.value), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[..., pa.Table], schema: str, *args
) -> DataFrame:
    """Apply ``func`` to each group, broadcasting the extra ``args``. Groups must be of bounded size."""
    ship_package(df.sparkSession)
    broadcast_args = df.sparkSession.sparkContext.broadcast(args)
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group, *broadcast_args.value), schema
    )


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split a string or list array at row boundaries into slices of about ``target_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = run_starts(
        lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1] // target_size
    )
    return [
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(values)])
    ]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. The inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their offsets."""
    code_points = np.frombuffer(
        str(to_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0), np.int64
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the word count of each text, and each word's index into the vocabulary."""

    counts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (U+0009 to U+000D and U+0020)."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            count_true(non_empty, word_lists.offsets.to_numpy()),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


class WordCache:
    """Cache the results of an expensive function for the most frequently requested words.

    Stores up to ``capacity`` words of at most ``longest`` bytes each; other words are recomputed on every call.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], pa.Array],
        capacity: int = 300_000,
        longest: int = 64,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._longest = longest
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []
        self._uses = np.zeros(0)

    def __call__(self, requested_words: pa.Array) -> pa.Array:
        num_cached = len(self._uses)
        encoded = pa.concat_arrays([*self._words, requested_words]).dictionary_encode()
        words = encoded.dictionary
        indices = encoded.indices[num_cached:].to_numpy()
        results = pa.concat_arrays([*self._results, self._compute(words[num_cached:])])

        frequencies = np.bincount(indices, minlength=len(words)).astype(float)
        frequencies[:num_cached] += 0.99 * self._uses
        retained = np.flatnonzero(pc.binary_length(words).to_numpy() <= self._longest)
        if len(retained) > self._capacity:
            retained = np.sort(
                retained[
                    np.argsort(-frequencies[retained], kind="stable")[: self._capacity]
                ]
            )
        self._words, self._results, self._uses = (
            [words.take(retained)],
            [results.take(retained)],
            frequencies[retained],
        )
        return results.take(indices)
