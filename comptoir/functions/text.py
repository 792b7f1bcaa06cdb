"""Text columns: trimming, tokens, slices, case and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a JVM String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def control_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def tokenize(line: Column | str) -> Column:
    """Split a line at every single space.

    Trailing empty tokens are dropped, leading and inner ones kept:
    ``" a  b  "`` gives ``["", "a", "", "b"]``; a line of spaces gives ``[]``
    and an empty line ``[""]``.  Tabs do not split; case and punctuation are
    kept.  NULL gives NULL.
    """
    c = _col(line)
    stripped = F.rtrim(c)
    return (F.when((stripped == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def capitalise_first(token: Column) -> Column:
    """Upper-case only the first character of ``token`` (not title case).

    The first character is replaced by its upper-case form when that form is
    a single character ("éTé" gives "ÉTé"); otherwise ("ß") the token is
    unchanged.  "" stays "".
    """
    first = F.substring(token, 1, 1)
    upper_first = F.upper(first)
    return (F.when((token != "") & (F.length(upper_first) == 1),
                   F.concat(upper_first, F.substring(token, 2, 2147483647)))
            .otherwise(token))


def code_slice(c: Column | str, start: int, length: int) -> Column:
    """1-based substring; shorter text gives what exists."""
    return F.substring(_col(c), start, length)


def text_length(c: Column | str, trim: bool = False) -> Column:
    """Number of characters (code points), optionally after :func:`control_trim`."""
    col = _col(c)
    return F.length(control_trim(col) if trim else col)


def change_case(c: Column | str, mode: str) -> Column:
    """``mode`` "upper" (full Unicode mapping, "ß" -> "SS") or "lower"."""
    if mode == "upper":
        return F.upper(_col(c))
    if mode == "lower":
        return F.lower(_col(c))
    raise ValueError(f"unknown case mode {mode!r}")


def composite_key(*columns: Column | str, sep: str = "|") -> Column:
    """Values joined by ``sep`` as text, skipping NULLs (all NULL gives "")."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in columns])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
