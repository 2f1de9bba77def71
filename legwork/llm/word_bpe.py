"""Encode text with lowercase BPE tokenizers that use an end-of-word suffix and discard whitespace.

These tokenizers encode words independently, so a worker encodes each distinct word once. Plain
words (Latin letters with optional trailing punctuation) use :mod:`legwork.llm.merge_trees`,
which is about three times as fast as the tokenizers library; all others fall back to the library.
"""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from legwork.errors import InvalidOptionError
from legwork.llm.arrays import count_true, lengths_to_offsets
from legwork.llm.batches import (
    WordCache,
    TokenizedTexts,
    batch_column,
    from_bytes,
    from_lists,
    to_bytes,
    slice_by_size,
    to_lists,
    valid_utf8_text,
)
from legwork.llm.bpe import get_byte_ids, parse_merges
from legwork.llm.merge_trees import TOMBSTONE

ID_TYPE = np.dtype("<u4")

_TRAILING_PUNCTUATION = '.,;:!?")#*$%&'
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_BYTES_PER_CALL = 1 << 10
_PROBE_TEXT = f" Two \t\n WORDS, Éclair{_TRAILING_PUNCTUATION} straße 42 "


class WordTokenizer:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file. It appends ``closing_id`` to each encoded text."""

    def __init__(self, path: Path | str, closing_id: int):
        self._description = Path(path).read_text(encoding="utf-8")
        self._closing_id = closing_id
        model = json.loads(self._description)["model"]
        unsupported_error = InvalidOptionError(
            f"{path} is no lower-case BPE tokenizer with word ends"
        )
        if not model.get("end_of_word_suffix"):
            raise unsupported_error
        self._merges = parse_merges(model)
        self._inner_ids = get_byte_ids(model)
        self._last_ids = get_byte_ids(model, model["end_of_word_suffix"])
        ids = (
            self._encode_words(pa.array(_PROBE_TEXT.split()), self._load())
            .flatten()
            .to_pylist()
        )
        if ids != self._load().encode(_PROBE_TEXT, add_special_tokens=False).ids:
            raise unsupported_error

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``: the token ids of ``text`` followed by the closing id, packed as little-endian uint32."""
        return docs.withColumn(
            "ids",
            batch_column(
                docs.sparkSession, self.encode_batch, "binary", valid_utf8_text()
            ),
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        ids, lengths = from_lists(self._memo(words.vocabulary).take(words.codes))
        offsets = lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        terminated_ids = np.insert(ids, offsets[1:], self._closing_id).astype(
            ID_TYPE, copy=False
        )
        return from_bytes(
            terminated_ids, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        tokenizer = self._load()
        return WordCache(lambda words: self._encode_words(words, tokenizer))

    def _encode_words(self, words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        fallback_words = words.filter(~is_plain)
        fallback_ids = [
            _encode_with_library(fallback_words[chunk], tokenizer)
            for chunk in slice_by_size(fallback_words, _BYTES_PER_CALL)
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [self._merge_plain(words.filter(is_plain)), *fallback_ids]
        ).take(indices)

    def _merge_plain(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to a word's letters and punctuation separately, each with an end-of-word suffix."""
        data, offsets = to_bytes(pc.utf8_lower(words))
        letter_lengths = pc.binary_length(
            pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        ).to_numpy()
        lengths = np.column_stack(
            [letter_lengths, np.diff(offsets) - letter_lengths]
        ).ravel()
        symbols = self._inner_ids.take(data)
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._last_ids[data[last_indices]]
        symbols = self._merges.apply(symbols, lengths)
        return to_lists(
            symbols[symbols != TOMBSTONE].astype(np.uint32),
            count_true(symbols != TOMBSTONE, offsets),
        )


def _encode_with_library(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    encoding = tokenizer.encode(
        np.asarray(words).tolist(), is_pretokenized=True, add_special_tokens=False
    )
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    return to_lists(np.array(encoding.ids, np.uint32), lengths)
