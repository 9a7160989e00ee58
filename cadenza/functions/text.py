"""Text expressions shared by the search, key and constraint jobs.

All of them are built from Spark's own column functions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's lower() follows Java's String.toLowerCase, which lower-cases a capital
# sigma by context (final sigma) and expands a dotted capital I into two
# characters.  Mapping these two characters first gives the plain one-character
# lower-case mapping that case-insensitive search uses.
CONTEXT_CASED_UPPER = "Σİ"
CONTEXT_CASED_SIMPLE = "σi"

# The Unicode White_Space characters, as one regular-expression class that both
# Java's regex engine and RE2 accept: U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def lower_chars(col: Column | str) -> Column:
    """Lower-case a string column one character at a time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(c, CONTEXT_CASED_UPPER, CONTEXT_CASED_SIMPLE))


def lower_chars_text(value: str) -> str:
    """The same character-by-character lower-casing for a Python string."""
    return "".join("i" if ch == "İ" else ch.lower() for ch in value)


def like_literal(value: str) -> str:
    """Turn user search text into a Spark LIKE pattern.

    ``%`` and ``_`` stay wildcards, as in the search input of the directory.
    A backslash escapes the next character; before an ordinary character it is
    dropped (Spark would otherwise reject the pattern), and a trailing lone
    backslash is taken literally.
    """
    out: list[str] = []
    i = 0
    while i < len(value):
        ch = value[i]
        if ch == "\\":
            if i + 1 < len(value):
                nxt = value[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def ilike_contains(col: Column | str, term: str) -> Column:
    """True where the column contains ``term``, ignoring case; NULL stays NULL."""
    return lower_chars(col).like("%" + like_literal(lower_chars_text(term)) + "%")


def ilike_prefix(col: Column | str, prefix: str) -> Column:
    return lower_chars(col).like(like_literal(lower_chars_text(prefix)) + "%")


def ilike_whole(col: Column | str, value: str) -> Column:
    return lower_chars(col).like(like_literal(lower_chars_text(value)))


def length_without_trailing_spaces(col: Column | str) -> Column:
    """Character length after dropping trailing U+0020 spaces (VARCHAR(n) rule)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


def strip_white_space(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def collapse_white_space(col: Column | str) -> Column:
    """Each run of white space becomes one space; the ends are stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_white_space(F.regexp_replace(c, f"{WHITE_SPACE_CLASS}+", " "))


def supplied(col: Column | str) -> Column:
    """A request field counts as supplied when it is neither NULL nor ''."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))
