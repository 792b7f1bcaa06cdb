"""Text files: tokens, word counts and per-line features.

Tokens follow one rule everywhere (:func:`comptoir.functions.text.tokenize`):
split at every single space, trailing empty tokens dropped, leading and
inner ones kept.  Word counts combine map-side, so a word making up a third
of all text costs one partial count per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.config import run_dir, shared_dir
from comptoir.functions.text import capitalise_first, text_length, tokenize
from comptoir.operators.tokens import explode_tokens, word_counts
from comptoir.sinks.files import read_text_pairs, sink_text_pairs
from comptoir.tables import read_table

# Word looked for by the keyword reports (case-sensitive substring).
KEYWORD = "banane"

# DuckDB form of the token rule, used by the reference statements below.
_TOKENS_SQL = ("CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[] "
               "ELSE string_split(rtrim(value, ' '), ' ') END")


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


# ------------------------------------------------------------- word counts

def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences of every token over all lines."""
    return word_counts(explode_tokens(lines, "value"))


def export_word_counts(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write ``(word,count)`` lines to ``path`` (failing if it exists) and return them read back."""
    sink_text_pairs(count_words(lines), "word", "count", path, mode="errorifexists")
    return read_text_pairs(spark, path, "word", "count")


def read_text_files(spark: SparkSession, paths) -> DataFrame:
    """Lines of the text files under ``paths`` (``file_path``, ``value``).

    A folder laid out as ``file_path=<name>/`` directories keeps the name;
    otherwise ``file_path`` is the file's path.
    """
    from comptoir.sources.files import scan_text

    lines = scan_text(spark, paths, with_file=False)
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.col("_metadata.file_path"))
    return lines.select("file_path", "value")


def word_count_files(spark: SparkSession, paths, target: str) -> DataFrame:
    """Count every word of the text files under ``paths``; save ``(word,count)`` lines to ``target``."""
    return export_word_counts(spark, read_text_files(spark, paths), target)


def word_count_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count every word of the text files and save the counts as text in a separate folder."""
    target = path or run_dir(spark, "word_count_export")
    return export_word_counts(spark, _text_lines(spark, folder), target)


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies per text file."""
    tokens = explode_tokens(_text_lines(spark, folder), "value", keep=["file_path"])
    return word_counts(tokens, by=["file_path"])


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_path, word, count(*) AS count
FROM (SELECT file_path, unnest({_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY file_path, word
"""


def word_frequency_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by word in code-point order), ranked from 1.

    The top-k is taken per partition and merged, so only ``k`` rows per task
    move; the rank is numbered over those ``k`` rows.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = count_words(_text_lines(spark, folder)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


WORD_FREQUENCY_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""


def approx_frequent_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with their counts.

    One pass keeps a sketch of bounded size in each task and merges them, so
    that the vocabulary is never shuffled.  The sketch tracks 100 words for
    each one that can reach the support: counts are too high by a hundredth of
    the support at most, and no frequent word is missed.
    """
    most = math.ceil(1 / support)
    tokens = explode_tokens(_text_lines(spark, folder), "value")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {2 * most}, {100 * most})").alias("top"))
    return (found.select("total", F.inline("top"))
            .where(F.col("count") >= F.lit(support) * F.col("total")).select(F.col("item").alias("word"), F.col("count").alias("approx_count")))


def approx_distinct_words(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct tokens (HyperLogLog++) and the exact token total, in one pass."""
    tokens = explode_tokens(_text_lines(spark, folder), "value")
    return tokens.agg(F.approx_count_distinct("word", rsd=relative_sd).alias("distinct_words"),
                      F.count(F.lit(1)).alias("tokens"))


# ---------------------------------------------------------- per-line views

def line_features(lines: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Upper-cased line, keyword flag, raw and trimmed lengths (flag and lengths from the raw line)."""
    v = F.col("value")
    return lines.select("file_path", "line_no",
                        F.upper(v).alias("upper_line"),
                        v.contains(keyword).alias("has_keyword"),
                        text_length(v).alias("line_length"),
                        text_length(v, trim=True).alias("trimmed_length"))


def text_line_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per text line: upper-cased text, keyword flag and lengths."""
    return line_features(_text_lines(spark, folder))


TEXT_LINE_FEATURES_SQL = f"""
SELECT file_path, line_no, upper(replace(value, 'ß', 'SS')) AS upper_line,
       contains(value, '{KEYWORD}') AS has_keyword,
       CAST(length(value) AS INTEGER) AS line_length,
       CAST(length(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER) AS trimmed_length
FROM text_lines
"""


def first_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """First token of each upper-cased line, paired with 1 (NULL for a line of spaces)."""
    return _text_lines(spark, folder).select(
        "file_path", "line_no",
        F.get(tokenize(F.upper("value")), 0).alias("first_word"),
        F.lit(1).alias("one"))


FIRST_WORD_PAIRS_SQL = """
SELECT file_path, line_no,
       CASE WHEN rtrim(u, ' ') = '' AND u <> '' THEN NULL
            ELSE string_split(rtrim(u, ' '), ' ')[1] END AS first_word,
       1 AS one
FROM (SELECT *, upper(replace(value, 'ß', 'SS')) AS u FROM text_lines)
"""


def keyword_tokens(spark: SparkSession, folder: str, keyword: str = KEYWORD) -> DataFrame:
    """Every token containing ``keyword``, as (word, 1) rows with their line."""
    tokens = explode_tokens(_text_lines(spark, folder), "value", keep=["file_path", "line_no"])
    return tokens.where(F.col("word").contains(keyword)).withColumn("value", F.lit(1))


KEYWORD_TOKENS_SQL = f"""
SELECT file_path, line_no, word, 1 AS value
FROM (SELECT file_path, line_no, unnest({_TOKENS_SQL}) AS word FROM text_lines)
WHERE contains(word, '{KEYWORD}')
"""


def token_suffix_filter(spark: SparkSession, folder: str, suffix: str = "n") -> DataFrame:
    """Per line, the tokens ending with ``suffix`` (in order, repeats kept)."""
    return _text_lines(spark, folder).select(
        "file_path", "line_no",
        F.filter(tokenize("value"), lambda t: t.endswith(suffix)).alias("words_n"))


TOKEN_SUFFIX_FILTER_SQL = f"""
SELECT file_path, line_no, list_filter({_TOKENS_SQL}, lambda t: suffix(t, 'n')) AS words_n
FROM text_lines
"""


def token_suffix_count(spark: SparkSession, folder: str, suffix: str = "a") -> DataFrame:
    """Per line, how many tokens end with ``suffix``."""
    return _text_lines(spark, folder).select(
        "file_path", "line_no",
        F.size(F.filter(tokenize("value"), lambda t: t.endswith(suffix))).alias("count_a"))


TOKEN_SUFFIX_COUNT_SQL = f"""
SELECT file_path, line_no, CAST(len(list_filter({_TOKENS_SQL}, lambda t: suffix(t, 'a'))) AS INTEGER) AS count_a
FROM text_lines
"""


def capitalised_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, its tokens with only the first character upper-cased."""
    return _text_lines(spark, folder).select(
        "file_path", "line_no", F.transform(tokenize("value"), capitalise_first).alias("capitalised"))


def repeated_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts that occur on more than one line, with how many lines and files hold them.

    Repeated lines count again in every word count; this shows which texts
    repeat and how widely.  Blank lines are included (they hold no words but
    an empty line is one empty token).
    """
    lines = _text_lines(spark, folder)
    return (lines.groupBy("value").agg(F.count(F.lit(1)).alias("lines"),
                                       F.countDistinct("file_path").alias("files"))
            .where(F.col("lines") > 1))


REPEATED_TEXT_LINES_SQL = """
SELECT value, count(*) AS lines, count(DISTINCT file_path) AS files
FROM text_lines GROUP BY value HAVING count(*) > 1
"""
