"""String rules of the shop: search matching, white space, emails, lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java regex with the UNICODE_CHARACTER_CLASS flag).
_WS = "(?U)\\s"

# Stand-in for an escaped backslash while rewriting search patterns; the NUL
# character does not occur in search text.
_HOLD = "\u0000"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def squash_ws(c: Column) -> Column:
    """Trim, and turn every inner run of white space into one blank."""
    return F.regexp_replace(strip_ws(c), f"{_WS}+", " ")


def has_ws(c: Column) -> Column:
    return c.rlike(_WS)


def contains_ci(c: Column, text: str) -> Column:
    """``c`` contains ``text`` with letter case ignored (per-character lower case)."""
    return F.lower(c).contains(text.lower())


def search_pattern(q: Column) -> Column:
    """The ``%q%`` pattern of a search text, in Spark's LIKE escape syntax.

    In the shop's search, ``%`` and ``_`` in the text are wildcards and a
    backslash makes the next character literal.  Spark's LIKE accepts only
    ``\\%``, ``\\_`` and ``\\\\`` as escapes, so a backslash before an ordinary
    character is dropped, and a trailing lone backslash is kept as a literal.
    """
    held = F.regexp_replace(q, "\\\\\\\\", _HOLD)  # escaped backslashes
    plain = F.regexp_replace(held, "\\\\([^%_])", "$1")  # \c -> c
    tail = F.regexp_replace(plain, "\\\\$", "\\\\\\\\")  # lone trailing backslash
    restored = F.regexp_replace(tail, _HOLD, "\\\\\\\\")
    return F.concat(F.lit("%"), restored, F.lit("%"))


def matches_search(c: Column, pattern: Column) -> Column:
    """Case-insensitive LIKE of ``c`` against a pattern from ``search_pattern``."""
    return F.ilike(c, pattern)


def code_points(c: Column) -> Column:
    """Length in Unicode code points, untrimmed."""
    return F.length(c)


def well_formed_email(c: Column) -> Column:
    """One '@', something before it, a dot after it and no white space."""
    return c.rlike("^[^@]+@[^@]*\\.[^@]*$") & ~has_ws(c)


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")
