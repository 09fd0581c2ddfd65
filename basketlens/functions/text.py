"""Column expressions for text: Unicode white space, stripping, tokens.

All are built-in Spark expressions (regular expressions, ``split``,
higher-order array functions), so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that counts as white space for stripping and splitting:
#: the characters for which Python's ``str.isspace`` is true (tab, line feed,
#: vertical tab, form feed, carriage return, the four information separators
#: U+001C..U+001F, space, next line U+0085, no-break space U+00A0, ogham space
#: U+1680, the spaces U+2000..U+200A, line and paragraph separators
#: U+2028/U+2029, narrow no-break space U+202F, medium mathematical space
#: U+205F and ideographic space U+3000).
WHITE_SPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

#: The same set as the body of a Java regular-expression character class.
WS_CLASS = "".join(f"\\x{{{ord(c):X}}}" for c in WHITE_SPACE_CHARS)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when the text is empty or white space only (NULL stays NULL)."""
    return strip_ws(c) == F.lit("")


def collapse_ws(c: Column) -> Column:
    """Collapse every white-space run to one space and strip both ends."""
    return strip_ws(F.regexp_replace(c, f"[{WS_CLASS}]+", " "))


def normalise_newlines(c: Column) -> Column:
    """CRLF and lone CR become LF; nothing else changes."""
    return F.regexp_replace(c, "\\r\\n?", "\n")


def tokens(c: Column) -> Column:
    """Search tokens of a text.

    Lower-case; every character that is not a Unicode letter, number,
    underscore, white space or hyphen becomes a space; split on white space;
    empty pieces are dropped.  Repeated words stay repeated.
    """
    cleaned = F.regexp_replace(F.lower(c), f"[^\\p{{L}}\\p{{N}}_{WS_CLASS}-]", " ")
    return F.filter(F.split(cleaned, f"[{WS_CLASS}]+"), lambda t: t != F.lit(""))


def contains_ci(text: Column, needle: Column) -> Column:
    """Case-insensitive substring test."""
    return F.contains(F.lower(text), F.lower(needle))
