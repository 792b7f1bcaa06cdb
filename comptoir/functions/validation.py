"""Identifier and phone-number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import control_trim

# A national phone number: "0" then exactly nine ASCII digits, nothing else.
PHONE_PATTERN = r"\A0[0-9]{9}\z"


def valid_phone(c: Column | str, pattern: str = PHONE_PATTERN) -> Column:
    """True when the trimmed text is a national number; NULL for NULL."""
    return control_trim(_col(c)).rlike(pattern)


# Text that can be a whole number in int range: optional sign, any
# leading zeros, then at most 10 digits.
_INT_TEXT = r"^[+-]?0*[0-9]{1,10}\z"


def lenient_int(c: Column | str) -> Column:
    """Text to int when, surrounding spaces trimmed, it is a whole number in int range; else NULL.

    Only text shaped like an integer reaches the cast: a failed cast is
    expensive (an exception per row), and most non-numeric codes are words.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def is_exact_digits(c: Column | str, digits: int = 5) -> Column:
    """The trimmed decimal text is one run of exactly ``digits`` digits."""
    text = F.trim(_col(c).cast("string"))
    return F.regexp_extract(text, f"[0-9]{{{digits}}}", 0) == text


def has_digit_run(c: Column | str, digits: int = 5) -> Column:
    """The decimal text contains ``digits`` consecutive digits somewhere."""
    return _col(c).cast("string").rlike(f"[0-9]{{{digits}}}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
