"""Text expressions for crawled course pages, built on Spark's regex and array functions.

Every function here returns a ``Column``; nothing leaves the JVM.  Regular
expressions use the Java dialect with only constructs RE2 also reads
(``\\x{...}`` escapes, ``\\A``/``\\z`` anchors), so the same pattern can be
checked in another engine.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Punctuation removed by the Chinese filter and turned into spaces by the
# English filter: every ASCII punctuation mark except the backslash, plus
# these full-width and typographic marks.
PUNCT_CLASS = r"\x21-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e‘’“”，：。★、…【】《》？！"

# The same characters one by one.  Looking each character of a text up in a list is many times faster than a class.
PUNCT = string.punctuation.replace("\\", "") + "‘’“”，：。★、…【】《》？！"

# Characters at which the scrub cuts crawled text: ASCII tab to carriage
# return, space through ';' (digits included), then = ? @ [ ] ^ _ ~ and these
# marks.  It leaves < > { } | backslash and backquote in place.
SCRUB_CLASS = r"\x09-\x0d\x20-\x3b=?@\x5b\x5d\x5e_~©—！；，。？、￥…（）"

# The six ASCII whitespace characters: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_WS_CLASS = r" \t\n\x0B\f\r"


def _code_point_ranges(pred) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    for cp in range(sys.maxunicode + 1):
        if pred(chr(cp)):
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    return ranges


def _class_body(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


# Digit characters: every code point whose Unicode Numeric_Type is Decimal or
# Digit (ASCII and full-width digits, other scripts' digits, superscripts,
# circled digits), derived from the Unicode database rather than listed.
DIGIT_CLASS = _class_body(_code_point_ranges(str.isdigit))
ALL_DIGITS_PATTERN = rf"\A[{DIGIT_CLASS}]+\z"


def regex_literal(text: str) -> str:
    """A regex matching ``text`` literally: ASCII letters and digits and non-ASCII letters as they are,
    everything else as a ``\\x{..}`` escape."""
    out = []
    for ch in text:
        if (ch.isascii() and ch.isalnum()) or (not ch.isascii() and ch.isalnum()):
            out.append(ch)
        else:
            out.append(f"\\x{{{ord(ch):X}}}")
    return "".join(out)


# -- character filters -------------------------------------------------------

def zh_char_filter(text: Column, allow_number: bool = False) -> Column:
    """Delete ASCII letters, PUNCT and (unless numbers are allowed) ASCII digits, leaving no gap."""
    return F.translate(text, string.ascii_letters + ("" if allow_number else string.digits) + PUNCT, "")


def en_char_filter(text: Column, allow_number: bool = False) -> Column:
    """Turn each maximal run of PUNCT and (unless numbers are allowed) ASCII digits into one space."""
    marks = PUNCT + ("" if allow_number else string.digits)
    return F.regexp_replace(F.translate(text, marks, "!" * len(marks)), "!+", " ")


# -- tokenization ------------------------------------------------------------

def strip_trailing_whitespace(text: Column) -> Column:
    """Lower-cased text without its trailing run of ASCII whitespace."""
    return F.rtrim(F.lower(text), F.lit(ASCII_WHITESPACE))


def split_stripped(text: Column, stripped: Column) -> Column:
    """Split ``stripped`` (from :func:`strip_trailing_whitespace`) at each ASCII whitespace character.

    Whitespace-only text gives an empty array, the empty string ``[""]``,
    null an empty array.
    """
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull(), empty)
             .when((F.length(text) > 0) & (F.length(stripped) == 0), empty)
             .otherwise(F.split(stripped, f"[{ASCII_WS_CLASS}]", -1)))


def whitespace_tokens(text: Column) -> Column:
    """Lower-case and split at every single ASCII whitespace character.

    Adjacent separators give empty tokens and trailing empty tokens are
    dropped, so whitespace-only text gives an empty array and the empty
    string gives ``[""]``.  Null gives an empty array.  For large texts
    prefer :func:`with_whitespace_tokens`, which evaluates the text once.
    """
    return split_stripped(text, strip_trailing_whitespace(text))


def with_whitespace_tokens(df: DataFrame, text: Column, keep: list[str], out_col: str = "tokens") -> DataFrame:
    """``keep`` columns plus the whitespace tokens of ``text``, each stage evaluated once.

    The text expression and its stripped form are separate projections, so
    an expensive text expression is not evaluated again for each use.
    """
    staged = df.select(*keep, text.alias("_text"))
    staged = staged.select(*keep, "_text", strip_trailing_whitespace(F.col("_text")).alias("_stripped"))
    return staged.select(*keep, split_stripped(F.col("_text"), F.col("_stripped")).alias(out_col))


# -- token filters -----------------------------------------------------------

def drop_words_ignore_case(tokens: Column, words: Iterable[str]) -> Column:
    """Remove tokens equal to one of ``words`` when both are lower-cased; order and repeats stay."""
    lowered = sorted({w.lower() for w in words if w})
    if not lowered:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))


def drop_words_exact(tokens: Column, words: Iterable[str]) -> Column:
    """Remove tokens exactly equal to one of ``words`` (case-sensitive)."""
    words = sorted({w for w in words if w})
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def _not_numeric(t: Column) -> Column:
    """Whether a token is empty or holds a character that is no digit.

    The first character tells this for most words: no digit lies between ``:`` and the end of ASCII, nor among the
    Chinese characters from U+3400 to U+9FFF.
    """
    word = ((t >= ":") & (t < "\x80")) | ((t >= "\u3400") & (t < "\ua000"))
    return word | (t == F.lit("")) | ~t.rlike(ALL_DIGITS_PATTERN)


def drop_numeric(tokens: Column) -> Column:
    """Remove non-empty tokens made only of digit characters; ``3.5``, ``1a`` and ``""`` stay."""
    return F.filter(tokens, _not_numeric)


def keep_min_length(tokens: Column, min_length: int) -> Column:
    """Keep tokens of at least ``min_length`` code points."""
    return F.filter(tokens, lambda t: F.length(t) >= F.lit(min_length))


def token_predicate(t: Column, ignore_case_words: Iterable[str] = (), exact_words: Iterable[str] = (),
                    drop_numbers: bool = False, min_length: int = 0) -> Column:
    """One keep-condition for a token combining the filters above, for a single pass over an array."""
    cond = F.length(t) >= F.lit(min_length) if min_length > 0 else F.lit(True)
    lowered = sorted({w.lower() for w in ignore_case_words if w})
    if lowered:
        cond = cond & ~F.lower(t).isin(lowered)
    exact = sorted({w for w in exact_words if w})
    if exact:
        cond = cond & ~t.isin(exact)
    if drop_numbers:
        cond = cond & _not_numeric(t)
    return cond


def filter_tokens(tokens: Column, **predicate) -> Column:
    """Keep the tokens satisfying :func:`token_predicate` with ``predicate``, in one pass."""
    return F.filter(tokens, lambda t: token_predicate(t, **predicate))


def split_user_words(words: str | None) -> list[str]:
    """User stop words come as one string separated by single spaces; empty pieces are ignored."""
    return [w for w in (words or "").split(" ") if w]


# -- scrub -------------------------------------------------------------------

def scrub(text: Column) -> Column:
    """Cut at SCRUB characters, keep pieces longer than 2 UTF-8 bytes, join with single spaces."""
    pieces = F.split(text, f"[{SCRUB_CLASS}]", -1)
    return F.array_join(F.filter(pieces, lambda w: F.octet_length(w) > 2), " ")
