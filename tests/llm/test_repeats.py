"""Removal of repeated passages, against a plain version.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from comptoir.llm.batches import EXACT_BYTES, NOT_SPACE, word_hashes
from comptoir.llm.recompression import WINDOW, landmarks, unrepeated_documents, without_repeats
from comptoir.tables import read_table
from tests.helpers import sf_folder


def plain(texts, n=WINDOW):
    words = [(text or "").encode().split() for text in texts]
    times = Counter(tuple(some[i:i + n]) for some in words for i in range(len(some) - n + 1))
    for some in words:
        gone = {i + k for i in range(len(some) - n + 1) if times[tuple(some[i:i + n])] > 1 for k in range(n)}
        kept = b" ".join(word for i, word in enumerate(some) if i not in gone)
        yield len(some), len(gone), hashlib.sha256(kept).hexdigest()


def made_up_texts(seed, count=150):
    """Texts that share passages of about the window's length, with loops, doubled words and few different words."""
    pick = random.Random(seed)
    words = [w + end for w in ("la", "La", "ou", "é", "un", "x") for end in ("", ".", "re")]
    text = lambda n: [pick.choice(words) for _ in range(n)]
    passages = [text(pick.choice([33, 34, 35, 36, 50, 90])) for _ in range(20)] + [["x"] * 80, ["a", "b"] * 40, ["a", "b", "c", "c"] * 15, ["x"] * 35]
    texts = []
    for _ in range(count):
        parts = [text(pick.choice([0, 1, 5, 40])) if pick.random() < 0.5 else pick.choice(passages)[pick.randrange(3):] for _ in range(pick.randrange(5))]
        texts.append(pick.choice([" ", "\n", " \t "]).join(word for part in parts for word in part))
    return [*texts, None, "", "  ", texts[0], texts[1]]


@pytest.mark.parametrize("seed", range(20))
def test_equal_windows_have_the_same_landmark(seed):
    texts = [text or "" for text in made_up_texts(seed)]
    found = landmarks(*word_hashes(pa.array(texts), NOT_SPACE, EXACT_BYTES))
    words, names, number = [text.encode().split() for text in texts], {}, 0
    for text, start, count, name in zip(*(found[c].tolist() for c in ("text", "start", "count", "name"))):
        for at in range(start, start + count):
            window = tuple(words[text][at:at + WINDOW])
            assert len(window) == WINDOW and names.setdefault(window, name) == name
            number += 1
    assert number == sum(max(0, len(some) - WINDOW + 1) for some in words)
    assert np.all(found["count"] < 64)


def test_repeats_equal_a_plain_search(spark):
    texts = [text for seed in (1, 2) for text in made_up_texts(seed, 300)]
    rows = [(None if i % 50 == 7 else i // 2 if i % 50 == 8 else i, text, "x") for i, text in enumerate(texts)]
    result = without_repeats(spark.createDataFrame(rows + rows[3:9], "doc_id long, text string, name string")).collect()
    expected = plain([text for _, text, _ in rows + rows[3:9]])
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(map(key, result)) == sorted(key((row[0], *found)) for row, found in zip(rows + rows[3:9], expected))


def test_repeats_of_the_tables(spark):
    rows = read_table(spark, sf_folder("sf0.001"), "documents").select("doc_id", "text").collect()
    expected = {row[0]: found for row, found in zip(rows, plain([text for _, text in rows]))}
    assert {row[0]: tuple(row[1:]) for row in unrepeated_documents(spark, sf_folder("sf0.001")).collect()} == expected


def test_no_documents_give_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
