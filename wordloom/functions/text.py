"""Column expressions for words, n-grams and text cleaning.

Everything here is a built-in Spark SQL expression (regular expressions run in
the JVM), so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters and marks with inner apostrophes or dots (don't, don’t, e.g),
# numbers with inner dots or commas (3.14, 1,000), or runs of underscores;
# adjacent pieces join into one word (a_b, x2). Hyphens and dashes split words.
# Repeats never give back what they took, so long tokens need no deep recursion.
WORD_PATTERN = r"(?:[\p{L}\p{M}]++(?:['’.][\p{L}\p{M}]++)*+|\p{N}++(?:[.,]\p{N}++)*+|_++)++"

# Characters a cleaned text deletes: every Unicode punctuation (P) and symbol (S).
PUNCT_PATTERN = r"[\p{P}\p{S}]"

# Unicode white space (tab, no-break space and the other White_Space characters).
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

# Characters that make up a whole word for word deletion.
WORD_CHAR_CLASS = r"\p{L}\p{M}\p{Nd}_"


def is_blank(text: Column) -> Column:
    """True when the text is null, empty, or holds only white space."""
    return text.isNull() | text.rlike(rf"^[{WHITE_SPACE_CLASS}]*$")


def word_array(text: Column) -> Column:
    """Lower-cased words of a text, in order (an empty array for no match)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def ngram_array(tokens: Column, n: int = 2) -> Column:
    """Overlapping n-grams of a token array, joined by single spaces.

    An array shorter than ``n`` gives an empty array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return tokens
    if n == 2:
        length = F.greatest(F.size(tokens) - 1, F.lit(0))
        return F.zip_with(
            F.slice(tokens, 1, length),
            F.slice(tokens, 2, length),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
    starts = F.sequence(F.lit(1), F.size(tokens) - n + 1)
    grams = F.transform(starts, lambda p: F.array_join(F.slice(tokens, p, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def word_runs(text: Column) -> Column:
    """A text cut into whole words and what stands between them, in order."""
    return F.regexp_extract_all(text, F.lit(rf"[{WORD_CHAR_CLASS}]++|[^{WORD_CHAR_CLASS}]++"), 0)


def phrase_pattern(phrases: list[str]) -> str | None:
    """A Java pattern matching any listed phrase between word borders, longest first.

    Entries are literal text. Returns None for an empty list.
    """
    unique = sorted({w for w in phrases if w}, key=lambda w: (-len(w), w))
    if not unique:
        return None
    alternation = "|".join(re.escape(w) for w in unique)
    return rf"(?<![{WORD_CHAR_CLASS}])(?:{alternation})(?![{WORD_CHAR_CLASS}])"


def is_phrase(entry: Column) -> Column:
    """True for a list entry that is more than one whole word, such as ``don't`` or ``of the``."""
    return entry.rlike(rf"[^{WORD_CHAR_CLASS}]")


def remove_phrases_expr(text: Column, phrases: list[str]) -> Column:
    """Delete every occurrence of the listed phrases; where they overlap the longer one goes."""
    pattern = phrase_pattern(phrases)
    return text if pattern is None else F.regexp_replace(text, F.lit(pattern), F.lit(""))


def remove_words_expr(text: Column, words: list[str]) -> Column:
    """Delete the listed whole words by looking up each word of the text in their set."""
    if not words:
        return text
    return F.array_join(F.filter(word_runs(text), lambda run: ~run.isin(words)), "")


def without_punctuation(text: Column) -> Column:
    """Line breaks as spaces, punctuation and symbols deleted (well-known becomes wellknown), lower case."""
    out = F.regexp_replace(text, F.lit(r"[\r\n]"), F.lit(" "))
    return F.lower(F.regexp_replace(out, F.lit(PUNCT_PATTERN), F.lit("")))


def single_spaces(text: Column) -> Column:
    """Each run of white space as one space; the result is not trimmed."""
    return F.regexp_replace(text, F.lit(rf"[{WHITE_SPACE_CLASS}]+"), F.lit(" "))


def space_tokens(text: Column) -> Column:
    """Split a cleaned text at single spaces, dropping empty pieces."""
    return F.array_remove(F.split(text, " "), "")
