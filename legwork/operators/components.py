"""Distributed connected components for large graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.groups import SkewAwareGroups
from legwork.operators.joins import null_safe_join
from legwork.operators.skew import find_keys_to_salt
from legwork.workspace import stage


def links_within_groups(
    members: DataFrame | SkewAwareGroups, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Return links (``node``, ``other``) connecting each group member to the group's minimum node.

    If ``members`` is a :class:`SkewAwareGroups` keyed by a subset of ``keys``, only hot keys are shuffled.
    """
    with_min_df = _with_group_min(members, keys, node_col)
    links = with_min_df.select(
        F.col(node_col).alias("node"), F.col("least").alias("other")
    )
    return links.where(F.col("node") != F.col("other"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (minimum connected node), given undirected links (``node``, ``other``).

    Each component's minimum node is omitted. This is the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the
    number of links never grows, and a chain of n nodes takes about log n iterations.
    """
    links = stage(_canonicalize_links(links))
    while not _is_star_forest(links):
        links = stage(_small_star(stage(_large_star(links))))
    return links.withColumnRenamed("other", "component")


def _canonicalize_links(links: DataFrame) -> DataFrame:
    """Orient links from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    return links.where(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either the centre or a leaf of a star."""
    nodes = (
        _symmetrize_links(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return (
        nodes.where((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_group_min(_symmetrize_links(links), ["node"], "other").where(
        F.col("other") > F.col("node")
    )
    return neighbours.select(
        F.col("other").alias("node"), F.least("least", "node").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    neighbours = _with_group_min(links, ["node"], "other")
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return neighbours.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _with_group_min(
    rows: DataFrame | SkewAwareGroups, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's minimum value as ``least``. Hot keys use a broadcast join to avoid shuffling their rows."""
    window_min = F.min(value_col).over(Window.partitionBy(*keys))
    if isinstance(rows, SkewAwareGroups):
        ordinary_df = rows.ordinary.withColumn("least", window_min)
        return (
            ordinary_df
            if rows.hot is None
            else ordinary_df.unionByName(_with_group_min(rows.hot, keys, value_col))
        )
    is_hot = find_keys_to_salt(rows, keys)
    if is_hot is None:
        return rows.withColumn("least", window_min)
    hot_df = rows.where(is_hot)
    hot_df = null_safe_join(
        hot_df,
        F.broadcast(hot_df.groupBy(*keys).agg(F.min(value_col).alias("least"))),
        keys,
    )
    return rows.where(~is_hot).withColumn("least", window_min).unionByName(hot_df)
