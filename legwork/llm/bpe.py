"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Texts are split into pre-tokens (:mod:`legwork.llm.pretokens`), and each distinct pre-token is merged
using a segment tree (:mod:`legwork.llm.merge_trees`). The vocabulary is broadcast; there is no shuffle.

Null or empty text encodes to no ids, and null ids decode to an empty string. Added tokens that appear
in the text map to their ids; no other tokens are inserted. Decoding skips null and out-of-vocabulary
ids and replaces invalid UTF-8 with U+FFFD. Texts and words are never truncated. Rows are processed
independently, and output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import count_true, lengths_to_offsets, concat_ranges
from legwork.llm.batches import (
    WordCache,
    batch_column,
    to_code_points,
    from_bytes,
    from_lists,
    to_bytes,
    to_lists,
    to_struct_array,
    valid_utf8_text,
)
from legwork.llm.documents import with_struct_fields
from legwork.llm.merge_trees import TOMBSTONE, MergeRules
from legwork.llm.pretokens import character_classes, pretoken_starts

# Vocabulary files map printable bytes to the same code points, and the remaining bytes to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_OTHER_BYTES)
}


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a JSON file in the tokenizers library's format."""

    def __init__(self, path: Path | str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        self._merges = parse_merges(config["model"])
        self._byte_ids = get_byte_ids(config["model"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._classes = character_classes()

        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | self._added).items()
        }
        self._spellings = pa.array(
            [
                _token_to_bytes(id_to_token.get(i, ""))
                for i in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into an ``ids`` column."""
        return docs.withColumn(
            "ids",
            batch_column(
                docs.sparkSession, self.encode_batch, "array<int>", valid_utf8_text()
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column."""
        ids = F.array_compact(F.col("ids").cast("array<long>"))
        return df.withColumn(
            "decoded", batch_column(df.sparkSession, self.decode_batch, "string", ids)
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` with a single transfer to Python."""
        schema = "ids array<int>, decoded string"
        return with_struct_fields(
            docs,
            batch_column(
                docs.sparkSession, self._round_trip, schema, valid_utf8_text()
            ),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        (data, _), (code_points, offsets) = to_bytes(texts), to_code_points(texts)
        added_starts, added_ends = self._find_added(texts, offsets)
        is_start = pretoken_starts(
            code_points,
            np.concatenate([offsets, added_starts, added_ends]),
            self._classes,
        )
        is_start[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False

        boundaries = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        pretokens = from_bytes(data, byte_offsets[boundaries]).dictionary_encode()
        ids, lengths = from_lists(
            self._memo(pretokens.dictionary).take(pretokens.indices)
        )
        return to_lists(
            ids,
            np.diff(lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]),
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = from_lists(id_lists)
        unknown_id = len(self._spellings) - 1
        data, offsets = to_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        byte_strings = np.asarray(
            from_bytes(data, offsets[lengths_to_offsets(lengths)])
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_batch(texts)
        return to_struct_array(ids=ids, decoded=self.decode_batch(ids))

    def _find_added(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of added tokens in the texts, using leftmost-longest matching."""
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets.tolist(), np.asarray(texts))
            for match in pattern.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._merge)

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes(pretokens)
        symbols = self._byte_ids.take(data)
        lengths = np.diff(offsets)
        added_indices = pc.index_in(pretokens, pa.array(list(self._added), pa.binary()))
        added_rows = np.flatnonzero(np.asarray(added_indices.is_valid()))
        symbols[concat_ranges(offsets[added_rows], lengths[added_rows])] = TOMBSTONE
        symbols[offsets[added_rows]] = np.array(list(self._added.values()))[
            added_indices.drop_null().to_numpy()
        ]
        symbols = self._merges.apply(symbols, lengths)
        return to_lists(
            symbols[symbols != TOMBSTONE].astype(np.int32),
            count_true(symbols != TOMBSTONE, offsets),
        )


def parse_merges(model: dict) -> MergeRules:
    """Parse the merge rules from the ``model`` section of a tokenizer file."""
    vocab = model["vocab"]
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    return MergeRules(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    )


def get_byte_ids(model: dict, suffix: str = "") -> np.ndarray:
    """Return the id of each single-byte token with ``suffix`` appended, indexed by byte value."""
    return np.array(
        [
            model["vocab"][char + suffix]
            for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _require_plain_byte_level(config: dict) -> None:
    """Reject options that would make the tokenizers library produce different ids from this encoder."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InvalidOptionError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
