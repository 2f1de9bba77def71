r"""Vectorised pre-tokenisation for byte-level tokenizers. Boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

and are computed for a whole batch at once from each character's class and its neighbours.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Return the character class of each code point. Uses the tokenizers library because Unicode versions differ."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    class_lookup = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        class_lookup[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return class_lookup


def pretoken_starts(
    code_points: np.ndarray, text_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts for the texts delimited by ``text_offsets``.

    The mask has one entry per code point, plus one for the end position.
    """
    char_classes = class_lookup.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a non-whitespace token. A plain space becomes that token's prefix.
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
