"""Compute structural text statistics and normalize them into comparable features."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from legwork.llm.arrays import (
    count_true,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from legwork.llm.batches import TokenizedTexts, to_code_points

SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\x0c\r "
REPEAT_WORDS = 5
PADDING = {"n_words": 10, "word_chars": 50, "n_lines": 2}

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_letterless_words",
)
MEASURES = (
    "length",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "letterless_words",
    "duplicate_lines",
    "repeated_words",
)

_PUNCTUATION, _SPACE, _SYMBOL, _DIGIT, _LETTER, _CAPITAL = range(6)


def count_structure(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` for each text.

    Lines end at U+000A and blank lines are ignored; a duplicate line equals an earlier one.
    Repeat words are those covered by a word 5-gram that occurs more than once in the text.
    """
    code_points, offsets = to_code_points(texts)
    char_classes = _build_char_class_table().take(code_points)
    word_code_points, word_offsets = to_code_points(words.vocabulary)
    is_letterless = (
        count_true(
            _build_char_class_table().take(word_code_points) >= _LETTER, word_offsets
        )
        == 0
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - count_true(char_classes == _SPACE, offsets),
        "n_symbols": count_true(char_classes == _SYMBOL, offsets),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_capitals": count_true(char_classes == _CAPITAL, offsets),
        "n_digits": count_true(char_classes == _DIGIT, offsets),
        "n_punctuation": count_true(char_classes == _PUNCTUATION, offsets),
        "n_letterless_words": count_true(
            is_letterless[words.codes], lengths_to_offsets(words.counts)
        ),
    }


def measure_structure(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of :data:`MEASURES` per text, with values typically between 0 and 1.

    Sizes are log-transformed and ratios square-root-transformed to make both roughly normal. Ratio
    denominators use additive smoothing, so one unusual word cannot dominate a short text.
    """
    n_words, n_chars, n_lines = (
        counts[name] + PADDING[name] for name in ("n_words", "word_chars", "n_lines")
    )
    ratios = [
        *(
            counts[name] / n_chars
            for name in ("n_symbols", "n_capitals", "n_digits", "n_punctuation")
        ),
        counts["n_letterless_words"] / n_words,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
    ]
    return np.column_stack(
        [
            np.log1p(counts["n_words"]) / 12,
            np.log(n_chars / n_words) / 4,
            *np.sqrt(ratios),
        ]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"Lu": _CAPITAL, "Nd": _DIGIT} | dict.fromkeys(
        ("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), _LETTER
    )
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (class_by_category.get(category, _PUNCTUATION) for category in categories),
        np.uint8,
    )
    char_classes[list(map(ord, SPACES))] = _SPACE
    char_classes[list(map(ord, SYMBOLS))] = _SYMBOL
    return char_classes


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(np.asarray(texts.cast(pa.binary()))):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, row] = len(lines), len(set(lines))
    return counts[0], counts[1]


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated n-grams. Candidates are found by hash, then verified word by word."""
    offsets = lengths_to_offsets(words.counts)
    window_counts = np.maximum(words.counts - REPEAT_WORDS + 1, 0)
    starts, rows = concat_ranges(offsets[:-1], window_counts), parent_indices(
        window_counts
    )
    hashes = window_hashes(mix64(words.codes.astype(np.uint64)), REPEAT_WORDS)[
        starts
    ] + rows.astype(np.uint64)
    candidates = _find_duplicate_rows(np.argsort(hashes), hashes)

    starts = starts[candidates]
    columns = rows[candidates], *(
        words.codes[starts + shift] for shift in range(REPEAT_WORDS)
    )
    repeated_starts = starts[_find_duplicate_rows(np.lexsort(columns), *columns)]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return count_true(is_repeated, offsets)


def _find_duplicate_rows(order: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that equal an adjacent row when sorted by ``order``."""
    equals_next = np.logical_and.reduce(
        [np.diff(column[order]) == 0 for column in columns]
    )
    return order[
        (np.append(equals_next, False) | np.append(False, equals_next))[: len(order)]
    ]
