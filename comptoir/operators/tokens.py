"""Token rows and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import tokenize


def explode_tokens(df: DataFrame, line: str = "value", keep: Sequence[str] = (),
                   out: str = "word") -> DataFrame:
    """One row per token occurrence of ``line`` (see :func:`tokenize`), with ``keep`` columns."""
    return df.select(*keep, F.explode(tokenize(line)).alias(out))


def word_counts(tokens: DataFrame, by: Sequence[str] = (), word: str = "word",
                out: str = "count") -> DataFrame:
    """Occurrences of each token (per ``by`` group), combined map-side before the shuffle."""
    return tokens.groupBy(*by, word).agg(F.count(F.lit(1)).alias(out))
