"""Passenger name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legwork.functions.text import compose, is_ascii, strip_accents, upper

TITLES = ("MR", "MRS", "MS", "MISS", "MSTR")

# Placeholders entered when the name is not yet known.
_PLACEHOLDER_NAME = r"\b(?:TBA|TBD|N/A|UNKNOWN)\b"

# Russian-to-Latin transliteration; the hard and soft signs have no equivalent and are dropped.
_CYRILLIC_LETTERS = "АБВГДЕЁЗИЙКЛМНОПРСТУФХЫЭЪЬ", "ABVGDEEZIJKLMNOPRSTUFHYE"
_CYRILLIC_DIGRAPHS = {
    "Ж": "ZH",
    "Ц": "TS",
    "Ч": "CH",
    "Ш": "SH",
    "Щ": "SHCH",
    "Ю": "YU",
    "Я": "YA",
}

_NICKNAME = r'"[^"]*+"'
_TEXT_AFTER_TITLE = rf"(?is)(?<=\S) ++(?:{'|'.join(TITLES)}) .*"
_LOWER_CASE_REMARK = r"(?s)\A([^\p{Ll}/]*+/\P{Ll}*) \p{Ll}.*"


def name_key(name: Column) -> Column:
    """Build a match key from a name's sorted, upper-case words, ignoring titles, punctuation and word order."""
    return F.array_join(
        F.sort_array(F.filter(_words(name), lambda word: ~word.isin("", *TITLES))), " "
    )


def extract_titles(name: Column) -> Column:
    """Return the sorted titles that :func:`name_key` excludes, or null if there are none."""
    return F.nullif(
        F.array_join(
            F.sort_array(F.filter(_words(name), lambda word: word.isin(*TITLES))), " "
        ),
        F.lit(""),
    )


def plain_name_words(name: Column) -> Column:
    """Return a name's sorted words, transliterating Cyrillic and removing titles, accents, nicknames and remarks.

    A remark is any text following a title that comes after the name, or lower-case text after an
    upper-case ``SURNAME/GIVEN``. Null, blank and placeholder names yield no words.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(name, _NICKNAME, " "), _TEXT_AFTER_TITLE, ""
    )
    cleaned = upper(F.regexp_replace(cleaned, _LOWER_CASE_REMARK, "$1"))
    normalized = F.when(is_ascii(name), cleaned).otherwise(
        strip_accents(_transliterate_cyrillic(compose(cleaned)))
    )
    words = F.split(
        F.regexp_replace(normalized, _PLACEHOLDER_NAME, ""), r"[^\p{L}\p{N}]+"
    )
    return F.sort_array(F.filter(words, lambda word: ~word.isin("", *TITLES)))


def _words(name: Column) -> Column:
    return F.split(compose(upper(name)), "[ /,.]")


def _transliterate_cyrillic(text: Column) -> Column:
    for letter, replacement in _CYRILLIC_DIGRAPHS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    return F.translate(text, *_CYRILLIC_LETTERS)
