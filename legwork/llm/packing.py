"""Pack tokenised documents into training sequences with balanced compute cost.

Attention is confined to each piece, so a piece of n tokens costs n + n**2 / ``attention_parity``.
Pieces are processed longest first, and each is assigned to the lowest-cost sequence with enough capacity.
They are hash-partitioned into shards of a few thousand, which have similar length distributions and
are packed independently.

A null or empty text yields one piece containing the closing id. A long text is split into full sequences
and a remainder; other texts are split only when keeping them whole would require too much padding. Ties
are broken by the smaller id and the earlier sequence. Duplicate rows are each packed, null ids are
preserved, other document columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import lengths_to_offsets
from legwork.llm.batches import from_bytes, map_groups, to_bytes
from legwork.llm.documents import unique_column_name
from legwork.llm.word_bpe import ID_TYPE
from legwork.session import session_settings
from legwork.workspace import stage

# Token ids take more space than the source text, so use small Arrow batches and strong compression.
_STAGING_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Placement(NamedTuple):
    """The target sequence and offset for ``length`` tokens of a piece, starting after its first ``skipped`` tokens."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``capacity`` is the number of tokens per sequence, ``shard_pieces`` the target number of pieces per
    shard, and ``attention_parity`` the length at which attention costs as much as all other computation.

    For any input lengths, padding is at most the ``max_padding`` fraction of a shard's sequences, or less
    than one sequence if that is larger. With ``max_padding=1``, pieces are never split.
    """

    capacity: int = 2048
    shard_pieces: int = 8192
    attention_parity: float = 12_288
    max_padding: float = 0.01

    def __post_init__(self):
        if min(self.capacity, self.shard_pieces, self.attention_parity) <= 0:
            raise InvalidOptionError(
                "capacity, shard size and attention parity must be positive"
            )
        if not 0 <= self.max_padding <= 1:
            raise InvalidOptionError("the share of padding must be from 0 to 1")

    def cost(self, length: int) -> float:
        return length + length * length / self.attention_parity

    def assign(self, lengths: Sequence[int]) -> list[Placement]:
        """Assign pieces with the given ``lengths`` to sequences, longest first, breaking ties by input order.

        Starts with the minimum number of sequences that can hold all tokens. A sequence is skipped until
        the pieces are short enough to fit it. A piece that fits nowhere opens a new sequence if the padding
        limit allows. Otherwise it fills the emptiest sequence (lowest cost on ties) and its remainder is requeued.
        """
        total_tokens = sum(lengths)
        used_tokens = [0] * math.ceil(total_tokens / self.capacity)
        cost_heap = [(0.0, sequence) for sequence in range(len(used_tokens))]
        usage_heap = []
        pending = sorted((-length, piece) for piece, length in enumerate(lengths))
        placements = []
        while pending:
            neg_length, piece = heapq.heappop(pending)
            remaining = -neg_length
            while usage_heap and usage_heap[0][0] + remaining <= self.capacity:
                heapq.heappush(cost_heap, heapq.heappop(usage_heap)[1:])
            if not cost_heap and total_tokens >= (
                1 - self.max_padding
            ) * self.capacity * (len(used_tokens) + 1):
                cost_heap.append((0.0, len(used_tokens)))
                used_tokens.append(0)
            cost, sequence = (
                heapq.heappop(cost_heap) if cost_heap else heapq.heappop(usage_heap)[1:]
            )

            length = min(remaining, self.capacity - used_tokens[sequence])
            placements.append(
                Placement(
                    piece,
                    lengths[piece] - remaining,
                    length,
                    sequence,
                    used_tokens[sequence],
                )
            )
            used_tokens[sequence] += length
            heapq.heappush(
                usage_heap, (used_tokens[sequence], cost + self.cost(length), sequence)
            )
            if length < remaining:
                heapq.heappush(pending, (length - remaining, piece))
        return placements


def split_into_pieces(
    encoded_docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split binary ``ids`` into pieces that fit in a sequence.

    Returns ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``ids`` for each piece.
    """
    bytes_per_id = ID_TYPE.itemsize
    with_token_counts = encoded_docs.select(
        "doc_id",
        "ids",
        (F.length("ids") / bytes_per_id).cast("long").alias("doc_tokens"),
    )
    starts = F.when(
        F.col("doc_tokens") > 0,
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(packing.capacity)),
    )
    pieces = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("start"),
            F.least(F.col("doc_tokens") - start, F.lit(packing.capacity)).alias(
                "length"
            ),
            F.substring(
                "ids",
                (start * bytes_per_id + 1).cast("int"),
                packing.capacity * bytes_per_id,
            ).alias("ids"),
        ),
    )
    return with_token_counts.select("doc_id", "doc_tokens", F.inline(pieces))


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`split_into_pieces`, preserving other columns.

    A piece that is split further yields one row per part, each with its own ``start``, ``length`` and ``ids``.
    """
    with session_settings(pieces.sparkSession, _STAGING_SETTINGS):
        pieces = stage(pieces.drop("sequence_id", "offset"))
    shards = max(1, math.ceil(pieces.count() / packing.shard_pieces))
    shard = unique_column_name(pieces, "_shard")
    # Hash rows with a null id by their position in the staged table to avoid skewing one shard.
    row_key = F.coalesce(
        F.col("doc_id").cast("long"),
        F.xxhash64("_metadata.file_name", "_metadata.row_index"),
    )
    sharded = pieces.withColumn(
        shard, F.pmod(F.xxhash64(row_key, "start", "doc_tokens"), shards)
    )
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_groups(sharded, [shard], _pack_shard, schema, shard, shards, packing)


def assemble_sequences(
    packed: DataFrame, packing: PackingConfig = PackingConfig(), padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, per-piece ``doc_ids`` and ``lengths``, and ``cost``.

    A sequence whose length is a power of two is left unpadded.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    totals = F.sum("length").alias("tokens"), F.sum(
        packing.cost(F.col("length"))
    ).alias("cost")
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"), *totals)
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    target_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(packing.capacity)
        * ID_TYPE.itemsize
    )
    padded_ids = F.rpad(
        ids, target_bytes.cast("int"), F.lit(np.array(padding_id, ID_TYPE).tobytes())
    )
    piece_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.length"
    ).alias("lengths")
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), *piece_columns, "cost"
    )


def _pack_shard(
    pieces: pa.Table, shard: str, shards: int, packing: PackingConfig
) -> pa.Table:
    """Pack one shard, returning one row per part. Placement ignores input order, so task retries are deterministic."""
    order = pc.sort_indices(
        pieces,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    placements = np.array(packing.assign(pieces["length"].take(order).to_pylist()))
    placements[:, 0] = order.to_numpy()[placements[:, 0]]
    row_indices, skipped, lengths, sequences, offsets = placements[
        np.lexsort(placements.T[::-1])
    ].T

    # In this order the parts have the same contiguous layout as the pieces, so only the buffer offsets change.
    ids = from_bytes(
        to_bytes(pieces["ids"].combine_chunks())[0],
        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
    )
    parts = pieces.drop_columns([shard, "ids"]).take(row_indices)
    placement_columns = {
        "start": parts["start"].to_numpy() + skipped,
        "length": lengths,
        "ids": ids,
        "sequence_id": sequences * shards + pieces[shard][0].as_py(),
        "offset": offsets,
    }
    return pa.table(dict(zip(parts.column_names, parts.columns)) | placement_columns)
