"""Token counts of documents, kept in a cache that later runs reuse.

Each text is known by a digest of its content, each tokenizer by a digest of
its file.  Counts already in the cache are joined; only texts that are in no
stored row are encoded, each distinct one once, and appended to the cache.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from comptoir.config import run_dir
from comptoir.llm import tokens
from comptoir.llm.batches import map_slices, texts
from comptoir.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: A space before a visible character always starts a token.
_SPACE = re.compile(r" (?=\S)")


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """Counts of this tokenizer in the cache, one row per content; None if there is no cache yet."""
    try:
        stored = spark.read.schema("tokenizer string, content binary, n_tokens long").parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # Two runs at a time may both have stored a text.
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def encode_lengths(frame: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by its number of tokens; ``content`` is kept."""

    def make():
        encoder = tokens.load(tokenizer)
        length = lambda text: len(encoder.encode(text, add_special_tokens=False))
        first, later = tokens.Pieces(length), tokens.Pieces(length, " ")

        def step(part):
            counts = []
            for text in texts(part):
                head, *pieces = _SPACE.split(text)
                counts.append(first[head] + sum(map(later.__getitem__, pieces)))
            return {"content": part.column("content"), "n_tokens": counts}

        return step

    return map_slices(frame.select("content", "text"), "text", "content binary, n_tokens long", make)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every text with the help of a cache folder.

    ``tokenizer`` is the path of a tokenizer file, ``cache`` a shared folder
    that holds the counts (made on first use, appended to later).  Null texts
    count as empty, an empty text has no tokens.  Special strings inside a text
    are read as the tokenizer does by default.  Rows with repeated or null ids
    each get their count; columns other than doc_id and text are ignored.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens).
    """
    spark = documents.sparkSession
    version = tokens.file_digest(tokenizer)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("content"))
    keys_path = run_dir(spark, "token_counts")
    rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")).write.parquet(keys_path)
    keys = spark.read.parquet(keys_path)

    stored = _stored(spark, cache, version)
    missing = keys if stored is None else keys.join(stored, "content", "left_anti")
    # One document stands for each text; ids, not texts, are compared to find it.
    chosen = missing.groupBy("content").agg(F.min("doc_id").alias("chosen"))
    chosen = chosen.withColumnRenamed("content", "chosen_content").hint("shuffle_hash")
    misses = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen"))
                       & (F.col("content") == F.col("chosen_content")), "left_semi")
    (encode_lengths(misses, tokenizer).withColumn("tokenizer", F.lit(version))
     .select("tokenizer", "content", "n_tokens").write.mode("append").parquet(cache))

    return (keys.join(_stored(spark, cache, version), "content")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Token counts of the documents of ``folder``; without ``cache``, a fresh one is made for this run."""
    return count_tokens(read_table(spark, folder, "documents"), tokens.tokenizer_path(TOKENIZER),
                        cache or f"{run_dir(spark, 'token_cache')}/counts")
