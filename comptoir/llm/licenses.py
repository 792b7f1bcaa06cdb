"""License statements in documents, found by diagonal voting.

Every run of four words is compared with those of known license statements.
Equal runs vote for the diagonal on which document and template line up;
neighbouring diagonals are merged, so that words added or left out don't break
a match, and a match counts if it covers enough of the template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.config import run_dir
from comptoir.llm.batches import ALNUM, gram_hashes, map_slices, word_hashes
from comptoir.tables import read_table

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual license statements and the start of license texts.
TEMPLATES = [
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
            "Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]

GRAM = 4
#: Diagonals at most this far apart belong to one match.
NEAR_DIAGONALS = 3
#: Share of a template's runs that a match has to hold.
LEAST_COVERED = 0.6


def _hashed(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), ALNUM)[0]


def _template_positions(templates: list[tuple[str, str]]) -> list[tuple[int, int, str, int, int]]:
    """Rows of template, its label, position and hash of each run, and the number of runs."""
    rows = []
    for number, (label, text) in enumerate(templates):
        grams = gram_hashes(_hashed(text), GRAM).view(np.int64).tolist()
        rows += [(gram, number, label, place, len(grams)) for place, gram in enumerate(grams)]
    return rows


def _word_statistics(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """Words and base phrases of each document, and its runs that occur in a template at all."""
    phrases = [(_hashed(phrase), label) for phrase, label in PHRASES.items()]

    def make():
        def step(part):
            words, bounds = word_hashes(part.column("text"), ALNUM)
            count = part.num_rows
            places, labels = [[] for _ in range(count)], [set() for _ in range(count)]
            for phrase, label in phrases:
                at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
                for i in range(1, len(phrase)):
                    at = at[words[at + i] == phrase[i]]
                owner = np.searchsorted(bounds, at, "right") - 1
                for start, document in zip(at.tolist(), owner.tolist()):
                    if start + len(phrase) <= bounds[document + 1]:
                        places[document].append(int(start - bounds[document]))
                        labels[document].add(label)
            grams = gram_hashes(words, GRAM)
            at = np.flatnonzero(np.isin(grams, known))
            owner = np.searchsorted(bounds, at, "right") - 1
            runs = [[] for _ in range(count)]
            for start, document in zip(at.tolist(), owner.tolist()):
                if start + GRAM <= bounds[document + 1]:
                    runs[document].append({"place": int(start - bounds[document]), "gram": int(grams[start].view(np.int64))})
            return {"doc_id": part.column("doc_id"), "n_words": np.diff(bounds), "n_base": [len(x) for x in places],
                    "first_word": [min(x, default=None) for x in places], "last_word": [max(x, default=None) for x in places],
                    "base": [sorted(x) for x in labels], "runs": runs}

        return step

    return map_slices(documents.select("doc_id", "text"), "text",
                      "doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>, "
                      "runs array<struct<place: long, gram: long>>", make)


def license_statements(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Find license phrases and license statements in whole documents.

    Returns per row doc_id, n_words, n_base (places of a phrase of
    ``PHRASES``), first_word and last_word (smallest and largest start of
    those, from 0; null without any), base_labels, labels (with those that
    statements add; both distinct, sorted and joined by commas) and score: the
    share of a template that the best match covers, or 1 if a phrase occurs.
    Null and empty texts have no words and score 0.
    """
    spark = documents.sparkSession
    positions = _template_positions(templates)
    known = np.unique(np.array([row[0] for row in positions], np.int64).view(np.uint64))
    path = run_dir(spark, "licenses")
    _word_statistics(documents, known).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    statistics = spark.read.parquet(path)

    # The table of templates is a constant of a few hundred rows.
    table = spark.createDataFrame(positions, "gram long, template int, label string, at int, runs long")
    votes = (statistics.select("row", F.explode("runs").alias("run")).select("row", "run.*")
             .join(F.broadcast(table), "gram")
             .groupBy("row", "template", "label", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("covered")))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS
    merged = (votes.withColumn("new", F.coalesce(gap.cast("int"), F.lit(0))).withColumn("match", F.sum("new").over(along))
              .groupBy("row", "template", "label", "runs", "match")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("covered")))
    matches = (merged.withColumn("share", F.col("covered") / F.col("runs")).where(F.col("share") >= LEAST_COVERED)
               .groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return (statistics.join(matches, "row", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base").alias("base_labels"),
                    F.concat_ws(",", labels).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in the documents of ``folder``."""
    return license_statements(read_table(spark, folder, "documents"))
