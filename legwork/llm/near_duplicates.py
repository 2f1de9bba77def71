"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact multiset overlap.

Two documents are linked when the weighted Jaccard similarity of their bags of word shingles meets
the threshold. A duplicate class is a connected component of these links. Candidate pairs are never
materialised:

1. Documents with identical bags are deduplicated into one *node*. Nodes are numbered by ascending bag size.
2. Each signature band hashes to a bucket, whose minimum node is its *pivot*. Buckets with the same
   pivot form a *neighbourhood*, so every pair that shares a band also shares a neighbourhood.
3. Each neighbourhood is verified in blocks of bounded size, with the pivot replicated to every block.
   A block emits at most one link per node, so large groups of duplicates are merged at linear cost.
4. If a multi-block neighbourhood still contains multiple classes, a count filter prunes nodes that
   share too few shingles with other classes. The remaining nodes are compared across block pairs.

Texts without words, including null and empty texts, form a single class. A text shorter than one
shingle only matches texts with the same words. See :mod:`legwork.llm.documents` for other edge cases.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import lengths_to_offsets, union_components
from legwork.llm.bag_minhash import (
    pairwise_intersection_sizes,
    shingle_bags,
    compute_signatures,
)
from legwork.llm.batches import (
    batch_column,
    from_lists,
    map_groups,
    to_lists,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import (
    DOCUMENT_KEY,
    apply_results,
    document_key,
    select_documents_by_key,
    join_texts,
)
from legwork.operators.components import connected_components, links_within_groups
from legwork.operators.joins import lookup_join
from legwork.operators.rows import keep_first
from legwork.operators.running import number_rows
from legwork.workspace import stage, staged_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and blocking options for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s**band_slots)**bands, which is
    0.99995 at the default threshold. A block holds up to roughly ``block_nodes`` nodes, or fewer
    if they have more than ``node_shingles`` shingles each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    block_nodes: int = 800
    node_shingles: int = 1000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise InvalidOptionError(
                "the similarity threshold must be above 0 and at most 1"
            )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``digest``, ``size`` and LSH ``buckets`` of each text's shingle bag."""
        shingles, sizes = shingle_bags(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        ]
        bands = compute_signatures(
            shingles, sizes, self.bands * self.band_slots
        ).reshape(-1, self.band_slots)
        buckets = to_lists(
            bands.sum(axis=1).view(np.int64), np.full(len(sizes), self.bands)
        )
        return to_struct_array(
            digest=pa.array(digests, pa.binary()), size=sizes, buckets=buckets
        )

    def bags(self, texts: pa.Array) -> pa.ListArray:
        shingles, sizes = shingle_bags(texts, self.shingle_words)
        return to_lists(shingles.view(np.int64), sizes)

    def blocks(self, condition: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by the nodes matching ``condition``."""
        weight = F.when(
            condition, F.greatest(F.col("size") / self.node_shingles, F.lit(1))
        ).otherwise(0)
        return F.ceil(F.sum(weight) / self.block_nodes)


def with_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the id of the first document in each duplicate class, and ``kept``, true for that document."""

    def add_class_columns(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumns({"class_id": result.class_id, "kept": result.kept})

    return apply_results(docs, duplicate_classes(docs, similarity), add_class_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each duplicate class, returning a single row even if that row is duplicated."""
    return select_documents_by_key(
        docs, duplicate_classes(docs, similarity).where("kept")
    )


@staged_result
def duplicate_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Cluster near-duplicates and return each document's key, ``class_id`` and ``kept`` flag."""
    spark = docs.sparkSession
    signature = batch_column(
        spark,
        similarity.sign,
        "digest binary, size long, buckets array<long>",
        valid_utf8_text(),
    )
    signatures = docs.select(
        *document_key(), F.col("doc_id").cast("long"), signature.alias("signature")
    )
    signatures = stage(signatures.select(*DOCUMENT_KEY, "doc_id", "signature.*"))
    nodes = number_rows(
        keep_first(signatures, ["digest"], DOCUMENT_KEY), ["size", "digest"], "node"
    )

    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    links = links_within_groups(buckets, ["bucket"], "node")
    members = links.select(
        F.col("other").alias("pivot"), F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    members = stage(members.join(nodes.select("node", "size", *DOCUMENT_KEY), "node"))
    bag = batch_column(spark, similarity.bags, "array<long>", valid_utf8_text())
    bags = stage(
        join_texts(members.select(*DOCUMENT_KEY, "node").distinct(), docs).select(
            "node", bag.alias("shingles")
        )
    )

    clustered = _with_component(
        nodes, _find_components(members.drop(*DOCUMENT_KEY), bags, similarity)
    )
    clustered = stage(
        clustered.select(
            "digest", "component", F.struct(*DOCUMENT_KEY, "doc_id").alias("first")
        )
    )
    representatives = lookup_join(
        clustered.drop("first"),
        clustered.groupBy("component").agg(F.min("first").alias("first")),
        ["component"],
    )
    documents = lookup_join(
        signatures.select(*DOCUMENT_KEY, "digest"), representatives, ["digest"]
    )
    is_first = F.struct(*DOCUMENT_KEY) == F.col("first").dropFields("doc_id")
    return documents.select(
        *DOCUMENT_KEY, F.col("first.doc_id").alias("class_id"), is_first.alias("kept")
    ).distinct()


def _find_components(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the links within each neighbourhood and return their connected components."""
    block_counts = members.groupBy("pivot").agg(
        similarity.blocks(F.lit(True)).alias("blocks")
    )
    members = stage(lookup_join(members, block_counts, ["pivot"]))
    hash_block = F.array(F.pmod(F.xxhash64("pivot", "node"), "blocks"))
    tiles = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hash_block)
    components = connected_components(_verified_links(members, tiles, bags, similarity))

    multi_block_members = members.where("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    unresolved = _find_unresolved_nodes(
        _with_component(multi_block_members, components), bags, similarity
    )
    links = stage(_links_between_blocks(unresolved, bags, similarity))
    if links.isEmpty():
        return components
    return connected_components(
        links.unionByName(components.withColumnRenamed("component", "other"))
    )


def _find_unresolved_nodes(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that still need to be compared across blocks.

    For each neighbourhood with multiple classes, these are the nodes of its largest class plus any
    nodes ``outside`` it that may still link to another class. A link requires an overlap of at least
    ``threshold`` times the node's size, and only shingles that also occur in another class of the
    neighbourhood can contribute.
    """
    members = stage(members.select("pivot", "node", "size", "component"))
    classes = members.groupBy("pivot", "component").count().groupBy("pivot")
    stats = classes.agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.count("*").alias("classes"),
    )
    members = lookup_join(members, stats.where("classes > 1"), ["pivot"])
    members = stage(
        members.withColumn("outside", F.col("component") != F.col("largest"))
    )

    exploded = (
        members.join(bags, "node")
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shingles = exploded.groupBy("pivot", "shingle").agg(
        (F.min("component") != F.max("component")).alias("shared")
    )
    shared = exploded.where("outside").join(
        stage(shingles.where("shared")), ["pivot", "shingle"], "left_semi"
    )
    columns = "pivot", "node", "size", "outside"
    candidates = (
        shared.groupBy(*columns)
        .count()
        .where(F.col("count") / F.col("size") >= similarity.threshold)
    )
    return stage(
        candidates.select(*columns).union(members.where("NOT outside").select(*columns))
    )


def _links_between_blocks(
    members: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each block of ``outside`` nodes with every block in its neighbourhood.

    Blocks of ``outside`` nodes are numbered first.
    """
    is_outside = F.col("outside")
    block_counts = members.groupBy("pivot").agg(
        similarity.blocks(is_outside).alias("outer_blocks"),
        similarity.blocks(~is_outside).alias("inner_blocks"),
    )
    num_outer = F.col("outer_blocks")
    num_inner = F.col("inner_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(is_outside, F.pmod(node_hash, num_outer)).otherwise(
        num_outer + F.pmod(node_hash, num_inner)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1
    )
    tiles = F.transform(
        other_blocks,
        lambda other: F.least(block, other) * (num_outer + num_inner)
        + F.greatest(block, other),
    )
    return _verified_links(
        lookup_join(members, block_counts.where(num_outer > 0), ["pivot"]),
        tiles,
        bags,
        similarity,
    )


def _verified_links(
    members: DataFrame, tiles: Column, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member's shingle bag to its ``tiles`` and link similar nodes within each tile."""
    replicated = members.select("pivot", "node", F.explode(tiles).alias("tile")).join(
        bags.hint("merge"), "node"
    )
    return map_groups(
        replicated,
        ["pivot", "tile"],
        _link_within_tile,
        "node long, other long",
        similarity.threshold,
    )


def _link_within_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Cluster a tile by exact weighted Jaccard similarity and link each node to its component's minimum node."""
    tile = tile.sort_by("node")
    nodes, (shingles, sizes) = tile["node"].to_numpy(), from_lists(tile["shingles"])
    overlaps = pairwise_intersection_sizes(shingles.view(np.uint64), sizes)
    roots = np.arange(len(nodes))
    union_components(
        roots,
        *np.nonzero(
            np.triu(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold, 1)
        ),
    )
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots][is_non_root]})


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
