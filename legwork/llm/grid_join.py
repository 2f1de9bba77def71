"""Near copies among embeddings, by the epsilon grid order join of Böhm et al. (2001).

Unit vectors with a cosine of at least t lie within epsilon = sqrt(2 - 2t) of each other, and so do
their projections on the leading principal axes. Vectors are sorted by their cells in a grid of that
width. An interval of this sequence lies in a narrow box, and two intervals whose boxes are further
apart than epsilon hold no link. All other pairs of intervals are divided and tried again: by joins
down to blocks, and within a task from there on. In the shortest intervals the projections rule out
single vectors, and only the rest are compared in full. Every link is found, and checked in double precision.

Equal vectors are joined once, and a task returns counts and a spanning forest instead of pairs. How
much is skipped depends on the data: the less of the variance the leading axes hold, the closer the
work comes to comparing all blocks with each other.

Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing, and
neither do rows without an id. Vectors of different lengths never link. Repeated rows are equal
vectors and link with each other. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import union_components
from legwork.llm.batches import (
    batch_column,
    from_lists,
    map_batches,
    map_groups,
    to_lists,
)
from legwork.operators.components import connected_components
from legwork.operators.joins import lookup_join
from legwork.operators.running import number_rows
from legwork.workspace import stage, staged_result

_LEAF_VECTORS = 512


@dataclass(frozen=True)
class GridJoin:
    """The least cosine of a link, and the shape of the search, which never changes the result.

    The grid has at most ``grid_axes`` principal axes, taken from the first ``max_components``
    components. A task joins two blocks of ``block_vectors``, and larger intervals divide into
    ``fan_out`` parts.
    """

    threshold: float = 0.95
    grid_axes: int = 16
    max_components: int = 1024
    block_vectors: int = 4096
    fan_out: int = 8

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.fan_out >= 2):
            raise InvalidOptionError(
                "need 0 < threshold <= 1 and a fan-out of at least 2"
            )

    @property
    def epsilon(self) -> float:
        """The greatest distance of linked unit vectors, with room for rounding."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6


@staged_result
def link_embeddings(embeddings: DataFrame, join: GridJoin = GridJoin()) -> DataFrame:
    """For each row of ``vec_id`` and ``embedding``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the least id that links lead to, and the row with that id is kept.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_usable = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    digest = F.when(is_usable, F.unhex(F.sha2(vector.cast("string"), 256)))
    rows = stage(
        embeddings.select(
            F.col("vec_id").cast("long"), digest.alias("digest"), "embedding"
        )
    )

    different = rows.where(F.col("digest").isNotNull()).groupBy("digest")
    different = different.agg(
        F.min("vec_id").alias("least"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("vector"),
    )
    different = stage(different)
    projection = _Projection.fit(different.select("vector"), join)
    sequence = stage(_sort_by_grid_cell(different, projection, join))
    found = stage(
        _join_blocks(
            sequence, _find_candidate_block_pairs(sequence, join), projection, join
        )
    )

    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = sequence.select("node", "digest", "least", "copies").join(
        degrees, "node", "left"
    )
    nodes = nodes.join(
        connected_components(found.select("node", "other")), "node", "left"
    )
    nodes = stage(nodes.withColumn("component", F.coalesce("component", "node")))
    nodes = lookup_join(
        nodes,
        nodes.groupBy("component").agg(F.min("least").alias("first")),
        ["component"],
    )

    first = F.coalesce("first", "vec_id")
    return lookup_join(rows.drop("embedding"), nodes, ["digest"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        first.alias("component_id"),
        first.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _sort_by_grid_cell(
    vectors: DataFrame, projection: _Projection, join: GridJoin
) -> DataFrame:
    """Add each vector's ``point`` on the principal axes, and its place ``node``, from 0, in the order of the cells."""
    placed = vectors.withColumn(
        "point",
        batch_column(
            vectors.sparkSession, projection.points, "array<double>", "vector"
        ),
    )
    cell = F.transform("point", lambda value: F.floor(value / join.epsilon))
    numbered = number_rows(
        placed.withColumn("cell", cell), [F.size("vector"), "cell", "digest"], "node"
    )
    return numbered.drop("cell").withColumn("node", F.col("node") - 1)


@dataclass(frozen=True)
class _Projection:
    """Orthonormal axes as columns. Projecting on them never lengthens a distance."""

    axes: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, join: GridJoin) -> _Projection:
        """The principal axes of all unit vectors, from moments that are summed up row by row of the matrix."""
        size = min(
            vectors.agg(F.max(F.size("vector"))).first()[0] or 1, join.max_components
        )
        parts = map_batches(vectors, _sum_moments, "cell long, total double", size)
        cells, totals = parts.groupBy("cell").sum("total").toArrow().columns
        moments = np.zeros((size + 1, size + 1))
        moments.flat[cells.to_numpy()] = totals.to_numpy()
        scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
            moments[0, 0], 1
        )
        leading = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, : join.grid_axes]
        return cls(np.pad(leading, [(0, 0), (0, join.grid_axes - leading.shape[1])]))

    def points(self, vectors: pa.Array) -> pa.Array:
        points = np.zeros((len(vectors), self.axes.shape[1]))
        for rows, matrix, norms in _group_by_dimension(vectors):
            points[rows] = self.project(matrix, norms)
        return to_lists(points.ravel(), np.full(len(vectors), points.shape[1]))

    def project(self, matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            matrix[:, : len(self.axes)] @ self.axes[: matrix.shape[1]] / norms[:, None]
        )


def _sum_moments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((size + 1, size + 1))
    for batch in batches:
        for _, matrix, norms in _group_by_dimension(batch["vector"]):
            extended = np.column_stack([norms, matrix[:, :size]]) / norms[:, None]
            moments[: extended.shape[1], : extended.shape[1]] += extended.T @ extended
    cells = np.flatnonzero(moments)
    yield pa.record_batch([cells, moments.flat[cells]], ["cell", "total"])


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of each length, their vectors and their norms. Scaling by powers of two is exact and avoids overflow."""
    lengths = np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            from_lists(vectors.take(rows))[0]
            .astype(np.float64)
            .reshape(len(rows), length)
        )
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix, np.linalg.norm(matrix, axis=1)


def _find_candidate_block_pairs(sequence: DataFrame, join: GridJoin) -> DataFrame:
    """The blocks ``left`` <= ``right`` that may hold a link, found by descending from the whole sequence."""
    widths = [join.block_vectors]
    vectors = sequence.count()
    while widths[-1] * join.fan_out < vectors:
        widths.append(widths[-1] * join.fan_out)
    corners = sequence.select(
        "node", F.col("point").alias("low"), F.col("point").alias("high")
    )
    blocks = stage(_compute_bounding_boxes(corners, join.block_vectors, join.grid_axes))

    pairs = sequence.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for width in reversed(widths):
        boxes = _compute_bounding_boxes(
            blocks, width // join.block_vectors, join.grid_axes
        )
        for side in ("left", "right"):
            parts = F.sequence(
                F.col(side) * join.fan_out, (F.col(side) + 1) * join.fan_out - 1
            )
            pairs = pairs.withColumn(side, F.explode(parts)).join(
                boxes.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        distance = _squared_box_distance(
            "left_low", "right_high"
        ) + _squared_box_distance("right_low", "left_high")
        pairs = stage(
            pairs.where(
                (F.col("left") <= F.col("right")) & (distance <= join.epsilon**2)
            ).select("left", "right")
        )
    return pairs


def _compute_bounding_boxes(parts: DataFrame, width: int, axes: int) -> DataFrame:
    """The corners ``low`` and ``high`` of each ``node`` that spans ``width`` consecutive parts."""
    low = F.array(*(F.min(F.col("low")[axis]) for axis in range(axes)))
    high = F.array(*(F.max(F.col("high")[axis]) for axis in range(axes)))
    return parts.groupBy(F.expr(f"node div {width}").alias("node")).agg(
        low.alias("low"), high.alias("high")
    )


def _squared_box_distance(low: str, high: str) -> Column:
    gaps = F.zip_with(
        low, high, lambda above, below: F.greatest(above - below, F.lit(0.0))
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)


def _join_blocks(
    sequence: DataFrame, pairs: DataFrame, projection: _Projection, join: GridJoin
) -> DataFrame:
    """Per pair of blocks and linked ``node`` in it: its ``links`` there, and an ``other`` of its component.

    A block travels once per pair, so its points are left behind and projected again on arrival.
    """
    sides = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    vectors = sequence.select(
        F.expr(f"node div {join.block_vectors}").alias("block"),
        "node",
        "copies",
        "vector",
    )
    schema = "node long, links long, other long"
    return map_groups(
        vectors.join(sides, "block"),
        ["left", "right"],
        _join_block_pair,
        schema,
        projection,
        join,
    )


def _join_block_pair(
    blocks: pa.Table, projection: _Projection, join: GridJoin
) -> pa.Table:
    blocks = blocks.sort_by("node")
    nodes = blocks["node"].to_numpy()
    copies = blocks["copies"].to_numpy()
    sides = [
        blocks["block"].to_numpy() == blocks[side].to_numpy()
        for side in ("left", "right")
    ]

    links = np.zeros(len(nodes), np.int64)
    least = np.arange(len(nodes))
    for rows, matrix, norms in _group_by_dimension(blocks["vector"]):
        whole = slice(0, sides[0][rows].sum()), slice(
            len(rows) - sides[1][rows].sum(), len(rows)
        )
        for left, right in find_candidate_points(
            projection.project(matrix, norms), *whole, join.epsilon
        ):
            cosines = matrix[left] @ matrix[right].T
            cosines /= np.outer(norms[left], norms[right])
            first, second = np.divmod(
                np.flatnonzero(cosines >= join.threshold), cosines.shape[1]
            )
            first = rows[left][first]
            second = rows[right][second]
            first, second = first[first < second], second[first < second]
            np.add.at(links, first, copies[second])
            np.add.at(links, second, copies[first])
            union_components(least, first, second)
    return pa.table({"node": nodes, "links": links, "other": nodes[least]}).filter(
        links > 0
    )


def find_candidate_points(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[list[np.ndarray]]:
    """Of each pair of :func:`near_intervals`, the places of those points that are near a point of the other side.

    Points lie in the unit ball. With two more components, one product gives their squared distances.
    """
    squares = np.square(points).sum(axis=1)
    ones = np.ones(len(points))
    as_left = np.column_stack([-2 * points, squares, ones]).astype(np.float32)
    as_right = np.column_stack([points, ones, squares]).astype(np.float32)
    # The terms of a product add up to at most 4 in size, so rounding cannot move it by more than this.
    rounding = 4 * (as_left.shape[1] + 2) * np.finfo(np.float32).eps
    for lower, upper in find_candidate_intervals(points, left, right, epsilon):
        near = as_left[lower] @ as_right[upper].T <= epsilon**2 + rounding
        if near.any():
            yield [
                lower.start + np.flatnonzero(near.any(axis=1)),
                upper.start + np.flatnonzero(near.any(axis=0)),
            ]


def find_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Short parts of two equal or disjoint intervals, among which lie all their pairs within ``epsilon``."""

    @cache
    def box(interval: slice) -> tuple[np.ndarray, np.ndarray]:
        return points[interval].min(axis=0), points[interval].max(axis=0)

    def descend(first: slice, second: slice) -> Iterator[tuple[slice, slice]]:
        sizes = first.stop - first.start, second.stop - second.start
        if not min(sizes):
            return
        (low, high), (other_low, other_high) = box(first), box(second)
        if (
            np.linalg.norm(np.maximum(low - other_high, other_low - high).clip(0))
            > epsilon
        ):
            return
        if max(sizes) <= _LEAF_VECTORS:
            yield first, second
            return
        for lower, upper in product(_bisect_interval(first), _bisect_interval(second)):
            if lower.start <= upper.start:
                yield from descend(lower, upper)

    return descend(left, right)


def _bisect_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)
