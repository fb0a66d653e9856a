"""Column expressions over post texts.

Every function returns a Spark ``Column`` built from built-in functions,
so it runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postscope.functions import patterns as P

FORMAT_CLASSES = ("HTML", "Markdown", "LaTeX", "Emoji", "None")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c))


# Each markup pattern needs a particular character to match; a substring
# test for it is a fast byte search, and AND evaluates the regular
# expression only for the few texts that pass.  Results are unchanged.


def has_html(c) -> Column:
    c = _col(c)
    return c.contains("<") & c.rlike(P.HTML)


def has_markdown(c) -> Column:
    c = _col(c)
    return (c.contains("*") | c.contains("`")) & c.rlike(P.MARKDOWN)


def has_latex_loose(c) -> Column:
    c = _col(c)
    return (c.contains("\\") | c.contains("$")) & c.rlike(P.LATEX_LOOSE)


def has_latex_strict(c) -> Column:
    c = _col(c)
    return (c.contains("\\") | c.contains("$")) & c.rlike(P.LATEX_STRICT)


def has_emoji(c) -> Column:
    """Every emoji, flag and keycap involves a non-ASCII code point, so a
    text whose UTF-8 byte length equals its length cannot match."""
    c = _col(c)
    return (F.octet_length(c) > F.length(c)) & c.rlike(P.has_emoji_screened_pattern())


def format_class(c) -> Column:
    """The first of HTML, Markdown, LaTeX (strict rule) and Emoji that the
    text matches, else the string 'None'."""
    c = _col(c)
    return (
        F.when(has_html(c), F.lit("HTML"))
        .when(has_markdown(c), F.lit("Markdown"))
        .when(has_latex_strict(c), F.lit("LaTeX"))
        .when(has_emoji(c), F.lit("Emoji"))
        .otherwise(F.lit("None"))
    )


def tokenize(c) -> Column:
    """Tokens of a text, left to right, as an array of strings."""
    return F.regexp_extract_all(_col(c), F.lit(P.TOKEN), 0)


def is_emoji_token(c) -> Column:
    """True for a token whose first code point is an emoji."""
    return _col(c).rlike(P.emoji_token_pattern())


def is_word(c) -> Column:
    """True for a token made of letters only."""
    return _col(c).rlike(P.ALPHA)


def emoji_tokens(tokens) -> Column:
    """The tokens of an array that start with an emoji, in order."""
    from postscope.functions import patterns as P

    return F.filter(_col(tokens), lambda t: t.rlike(P.emoji_token_pattern()))


def word_lengths(tokens) -> Column:
    """Code-point lengths of the all-letter tokens of an array, in order."""
    return F.transform(F.filter(_col(tokens), lambda t: t.rlike(P.ALPHA)), lambda t: F.length(t))
