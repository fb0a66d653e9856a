"""Regular expressions that classify and tokenise post texts.

The patterns are plain strings so that they can be handed to Spark as
literals (``F.lit``) and reused verbatim by DuckDB in SQL cross-checks.
Both engines understand this subset: ``\\p{..}`` classes, ``\\x{..}``
escapes and ``\\A``/``\\z`` anchors.  A literal ``.`` is avoided on
purpose: Java's dot also stops at CR and U+2028, so "no line feed
between" is spelled ``[^\\n]``.
"""

from __future__ import annotations

import functools
import unicodedata

# An HTML tag: '<', one or more characters other than '>', then '>'; may span lines.
HTML = r"<[^>]+>"

# Markdown emphasis or code: two '*' or two '`' with no line feed between them.
MARKDOWN = r"\*[^\n]*\*|`[^\n]*`"

# Profile rule for LaTeX: any backslash, or two '$' with no line feed between.
LATEX_LOOSE = r"\\|\$[^\n]*\$"

# Format-class rule for LaTeX: \begin{ or \end{ closed by '}' on the same
# line, or two '$' with no line feed between.
LATEX_STRICT = r"\\(?:begin|end)\{[^\n]*\}|\$[^\n]*\$"

# A token is a maximal run of letters, numbers and '_', or else one
# character that is not white space (Zs, Zl, Zp, U+0009..U+000D,
# U+001C..U+001F, U+0085).
TOKEN = r"[\p{L}\p{N}_]+|[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

# A word: every code point is a letter.
ALPHA = r"\A\p{L}+\z"

# Regional indicator symbols; a pair of them spells a flag.
REGIONAL_INDICATORS = (0x1F1E6, 0x1F1FF)

# Code points that carry the Emoji property but are ordinary keyboard
# characters: the digits, '#' and '*'.
KEYBOARD_EMOJI = "0123456789#*"

# Emoji code points added by Unicode 14.0 and 15.0.  Together with the
# code points still unassigned in the interpreter's Unicode 15.1 tables,
# they are removed to restrict the Emoji property to Unicode 13.
EMOJI_ADDED_AFTER_UNICODE_13 = (
    # Unicode 14.0
    (0x1F6DD, 0x1F6DF), (0x1F7F0, 0x1F7F0), (0x1F979, 0x1F979), (0x1F9CC, 0x1F9CC),
    (0x1FA7B, 0x1FA7C), (0x1FAA9, 0x1FAAC), (0x1FAB7, 0x1FABA), (0x1FAC3, 0x1FAC5),
    (0x1FAD7, 0x1FAD9), (0x1FAE0, 0x1FAE7), (0x1FAF0, 0x1FAF6),
    # Unicode 15.0
    (0x1F6DC, 0x1F6DC), (0x1FA75, 0x1FA77), (0x1FA87, 0x1FA88), (0x1FAAD, 0x1FAAF),
    (0x1FABB, 0x1FABD), (0x1FABF, 0x1FABF), (0x1FACE, 0x1FACF), (0x1FADA, 0x1FADB),
    (0x1FAE8, 0x1FAE8), (0x1FAF7, 0x1FAF8),
)


def _in_ranges(cp: int, ranges) -> bool:
    return any(lo <= cp <= hi for lo, hi in ranges)


@functools.lru_cache(maxsize=1)
def emoji_code_points() -> tuple[int, ...]:
    """Code points with the Unicode 13 Emoji property, minus keyboard
    characters and regional indicators."""
    import regex

    prop = regex.compile(r"\p{Emoji}")
    keep = []
    for cp in range(0x110000):
        ch = chr(cp)
        if not prop.match(ch):
            continue
        if ch in KEYBOARD_EMOJI or REGIONAL_INDICATORS[0] <= cp <= REGIONAL_INDICATORS[1]:
            continue
        if unicodedata.category(ch) == "Cn" or _in_ranges(cp, EMOJI_ADDED_AFTER_UNICODE_13):
            continue
        keep.append(cp)
    return tuple(keep)


def _ranges(cps) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for cp in cps:
        if out and out[-1][1] + 1 == cp:
            out[-1][1] = cp
        else:
            out.append([cp, cp])
    return [(a, b) for a, b in out]


@functools.lru_cache(maxsize=1)
def emoji_class() -> str:
    """A bracket expression matching one emoji code point."""
    parts = []
    for lo, hi in _ranges(emoji_code_points()):
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


@functools.lru_cache(maxsize=1)
def has_emoji_pattern() -> str:
    """An emoji code point, a regional-indicator pair (a flag) or a keycap
    sequence (digit, '#' or '*', optional VS16, U+20E3)."""
    lo, hi = REGIONAL_INDICATORS
    flag = f"[\\x{{{lo:x}}}-\\x{{{hi:x}}}]{{2}}"
    keycap = "[0-9#*]\\x{fe0f}?\\x{20e3}"
    return f"{emoji_class()}|{flag}|{keycap}"


@functools.lru_cache(maxsize=1)
def emoji_token_pattern() -> str:
    """A token whose first code point is an emoji."""
    return "\\A" + emoji_class()


@functools.lru_cache(maxsize=1)
def has_emoji_screened_pattern() -> str:
    """``has_emoji_pattern`` with a cheap look-ahead screen in front.

    Java tests a large bracket expression range by range at every
    position; screening each position against a handful of ranges that
    cover all emoji and regional indicators first skips nearly all text
    characters at once.  Matches are the same as ``has_emoji_pattern``."""
    cps = emoji_code_points()
    low = [c for c in cps if c < 0x2000]
    high = [c for c in cps if c >= 0x2000] + list(REGIONAL_INDICATORS)
    screen = "[" + "".join(f"\\x{{{c:x}}}" for c in low) + f"\\x{{{min(high):x}}}-\\x{{{max(high):x}}}]"
    lo, hi = REGIONAL_INDICATORS
    flag = f"[\\x{{{lo:x}}}-\\x{{{hi:x}}}]{{2}}"
    keycap = "[0-9#*]\\x{fe0f}?\\x{20e3}"
    return f"(?={screen})(?:{emoji_class()}|{flag})|{keycap}"
