"""Text normalisation as JVM-side column expressions.

Accent stripping uses one ``translate`` over a character table generated from
Unicode decompositions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters with no decomposition that still map to a plain letter.
EXTRA_PLAIN_LETTERS = {"đ": "d", "Đ": "D", "ø": "o", "Ø": "O"}
# Letters that become two letters; applied after the one-to-one table.
MULTI_LETTER = {"ß": "ss"}

WORD_RUN = r"[\p{L}\p{N}]+"
WHITESPACE_RUN = r"(?U)\s+"


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: every letter whose canonical
    decomposition is one base character followed only by combining marks."""
    src, dst = [], []
    for code in range(0x00C0, 0x20000):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if unicodedata.combining(base) or not all(unicodedata.combining(m) for m in marks):
            continue
        src.append(ch)
        dst.append(base)
    for ch, plain in EXTRA_PLAIN_LETTERS.items():
        src.append(ch)
        dst.append(plain)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Drop accents: decomposable letters to their base, loose marks removed,
    đ to d, ø to o and ß to ss."""
    src, dst = accent_table()
    out = F.translate(col, src, dst)
    out = F.regexp_replace(out, r"\p{M}+", "")
    for ch, repl in MULTI_LETTER.items():
        out = F.replace(out, F.lit(ch), F.lit(repl))
    return out


def collapse_ws(col: Column) -> Column:
    """Trim and turn every run of Unicode white space into one space."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def normalise_phrase(col: Column) -> Column:
    """Lower-cased, trimmed, inner white space collapsed: the key used to compare phrases."""
    return F.lower(collapse_ws(col))


def word_runs(col: Column) -> Column:
    """Maximal runs of Unicode letters and digits, in order; NULL input gives an empty list."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(WORD_RUN), 0), F.array().cast("array<string>"))


def search_tokens(col: Column) -> Column:
    """Distinct tokens in first-seen order of the unaccented, lower-cased text."""
    return F.array_distinct(word_runs(F.lower(strip_accents(col))))


def _padded_words(col: Column) -> Column:
    """Lower-cased word runs, each padded with two spaces before and one after."""
    words = word_runs(F.lower(col))
    return F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))


def trigram_set(col: Column) -> Column:
    """Distinct trigrams of a string: lower-case, split into word runs, pad each
    word with two spaces before and one after, take every three-character window."""
    grams = F.transform(
        _padded_words(col),
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


# Bits per Unicode code point; three of them pack one trigram into a bigint exactly.
CODE_POINT_BITS = 21


def trigram_codes(col: Column) -> Column:
    """The same trigram set as ``trigram_set``, each trigram packed into one bigint
    (three 21-bit code points), so set operations compare numbers, not strings."""

    def code(p: Column, i: Column) -> Column:
        first = F.ascii(F.substring(p, i, 1)).cast("long")
        second = F.ascii(F.substring(p, i + 1, 1)).cast("long")
        third = F.ascii(F.substring(p, i + 2, 1)).cast("long")
        return F.shiftleft(first, 2 * CODE_POINT_BITS) + F.shiftleft(second, CODE_POINT_BITS) + third

    grams = F.transform(
        _padded_words(col),
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: code(p, i)),
    )
    return F.array_distinct(F.flatten(grams))
