"""Jobs over documents, against plain versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm import decontamination, fingerprints, licenses, ngram_join, packing, quality, secrets, token_counts
from comptoir.llm.components import components
from comptoir.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, n_words string, row string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(seed, count):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiouéü')}{rng.choice('lmnrst')}{rng.randrange(60)}" for _ in range(count)]


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"x{rng.randrange(9999)}" if rng.random() < share else word for word in text.split(" "))


# Invented texts: copies, near copies, odd white space, short, empty and null ones, and a long one.
ORIGINAL = " ".join(words(1, 150))
TEXTS = [ORIGINAL, ORIGINAL, *(edited(ORIGINAL, seed, 0.02) for seed in range(12)), *(edited(ORIGINAL, seed, 0.05) for seed in range(20, 32)),
         *(" ".join(words(seed, 60)) for seed in range(40, 50)), "One two three", "one TWO three", "É é", " \n\t ", "", None, None,
         " ".join(words(99, 9000)), "İ Σ ß ŉ<|endoftext|> a\x00b  c  d\x1ce don't STOP!!", "a\r\nb \n c " * 7, "word"]


@pytest.fixture(scope="module")
def documents(spark):
    # The further columns have names that the jobs use too.
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(TEXTS)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def jaccard_components(texts):
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(found[j:j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in sets):
            break
    return sorted(((i, len(sets[i]), root[i]) for i in sets), key=str)


def test_near_duplicates_are_those_of_all_pairs(documents):
    assert rows(ngram_join.similar_documents(documents)) == jaccard_components(dict(enumerate(TEXTS)))


def test_parity_bits_differ_at_most_as_sets_do():
    rng = np.random.default_rng(5)
    for size in (1, 40, 300, 5000):
        one = np.unique(rng.integers(1 << 63, size=size, dtype=np.uint64))
        for changed in {0, 1, size // 7, size // 4, size}:
            other = np.unique(np.concatenate([one[changed:], rng.integers(1 << 63, size=changed, dtype=np.uint64)]))
            odd = sum(int(word).bit_count() for word in (ngram_join.parity_bits(one) ^ ngram_join.parity_bits(other)).view(np.uint64))
            assert odd <= len(np.setxor1d(one, other))
            assert odd % 2 == len(np.setxor1d(one, other)) % 2


def test_one_of_each_group_stays_with_all_columns(spark, documents):
    again = spark.createDataFrame([(0, ORIGINAL, "x", "y"), (None, "no id", "x", "y"), (None, "no id", "x", "y")], SCHEMA)
    kept = ngram_join.one_of_each_group(documents.union(again))
    expected = {i for i, _, root in jaccard_components(dict(enumerate(TEXTS))) if i == root}
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(expected)
    assert kept.where("doc_id IS NULL").count() == 1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_token_counts_and_their_cache(documents, tmp_path, monkeypatch):
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    encoder = Tokenizer.from_file(path)
    expected = sorted(((i, len((t or "").encode()), n := len(encoder.encode(t or "", add_special_tokens=False)), n > 1024)
                       for i, t in enumerate(TEXTS)), key=str)
    assert rows(token_counts.count_tokens(documents.where("doc_id < 20"), path, cache)) == [x for x in expected if x[0] < 20]
    # Only texts that aren't stored yet are encoded, each once.
    given = []
    encode = token_counts.encode_lengths
    monkeypatch.setattr(token_counts, "encode_lengths", lambda frame, *rest: given.append(frame.count()) or encode(frame, *rest))
    assert rows(token_counts.count_tokens(documents, path, cache)) == expected
    assert given == [len({t or "" for t in TEXTS[20:]} - set(TEXTS[:20]))]
    assert rows(token_counts.count_tokens(documents, path, cache)) == expected and given[1] == 0


def test_packing_keeps_every_id_in_gapless_sequences(documents):
    path = tokenizer_path("word_bpe_49k.json")
    encoder, expected = Tokenizer.from_file(path), []
    for i, text in enumerate(TEXTS):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i, piece, start, len(ids[start:start + 4096]), zlib.crc32(ids[start:start + 4096].tobytes()))
                     for piece, start in enumerate(range(0, len(ids), 4096))]
    packed = packing.pack_documents(documents, path).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.iloc[:, :5].itertuples(index=False, name=None), key=str) == sorted(expected, key=str)
    ends = packed["offset"] + packed["length"]
    assert (packed["offset"] == ends.groupby(packed["sequence_id"]).shift(fill_value=0)).all() and ends.max() <= 4096


def test_ids_of_odd_letters_are_those_of_the_tokenizer():
    path = tokenizer_path("word_bpe_49k.json")
    encoder = Tokenizer.from_file(path)
    for piece in ("TARİHİ.", "İ!", "ı.", "Į,", "ŒUVRE.", "Straße)", "ĲSSEL-", "don't", "ǅ."):
        assert np.frombuffer(packing._ids_of_pieces(path)[piece], "<u4").tolist() == encoder.encode(piece, add_special_tokens=False).ids


def test_packing_over_many_groups_is_near_the_bound(spark):
    lengths = np.random.default_rng(1).integers(1, 1500, 6000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    packed = packing.pack(pieces, group_rows=700)
    assert packed.count() == packed.select("doc_id").distinct().count() == 6000
    assert packed.groupBy("sequence_id").agg(F.sum("length")).agg(F.max("sum(length)")).first()[0] <= 4096
    assert packed.select("sequence_id").distinct().count() <= 1.01 * packing.bins_needed(lengths, 4096)


@pytest.mark.parametrize("lengths, bins", [([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([10], 1), ([7, 7, 3, 3], 2), ([], 0)])
def test_lower_bound_of_bins(lengths, bins):
    assert packing.bins_needed(np.array(lengths, int), 10) == bins


def test_contamination_marks_every_word_of_every_window(spark, documents, monkeypatch):
    passage = " ".join(TEXTS[30].split(" ")[5:25])
    items = [(7, passage), (70, "ONE two-three"), (8, None), (9, " .. "), (10, " ".join(words(500, 30))), (11, "word"), (None, "a b c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items[:-1]:
        found = ALNUM.findall((text or "").translate(LOWER))
        for start in range(max(1, len(found) - 12)) if found else ():
            windows.setdefault(tuple(found[start:start + 13]), set()).add(str(item))
    expected = []
    for i, text in enumerate(TEXTS):
        found, hit, ids = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for window, names in windows.items():
            for start in range(len(found) - len(window) + 1):
                if tuple(found[start:start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    ids |= names
        expected.append((i, len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(found)))
    found = decontamination.contamination(documents, benchmark).drop("items")
    assert rows(found) == sorted(expected, key=str) and sum(row[5] for row in expected) >= 4
    # A large benchmark is searched in several turns.
    monkeypatch.setattr(decontamination, "SEARCH_WORDS", 3)
    assert rows(decontamination.contamination(documents, benchmark).drop("items")) == sorted(expected, key=str)
    clean = decontamination.without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and {r.doc_id for r in clean.collect()} == {r[0] for r in expected if not r[5]}
    assert rows(decontamination.contamination(documents, benchmark.limit(0)).select("n_hit").distinct()) == [(0,)]


def test_secrets_of_fixed_patterns_and_learned_formats(spark):
    # All credentials are made up.
    rng = random.Random(5)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    cards = [(i, f"paid with {rng.randrange(10 ** 15, 10 ** 16)} today", "", "") for i in range(300)]
    known = [(1000 + i, f'the Token = "{key(20)}" and é', "", "") for i in range(300)]
    extra = [(1, "bare a1b2c3d4e5f60718293a end", "", ""), (2, None, "", ""), (3, "", "", ""), (4, "password: short1 AKIA" + "Z9" * 8 + " " + "0f" * 12, "", "")]
    documents = spark.createDataFrame(cards[10:] + known + extra, SCHEMA)
    found = {row.doc_id: row for row in secrets.find_secrets(documents).collect()}
    assert found[4].base == "assign:0:16,access:17:37,hex:38:62" and (found[4].n_assign, found[4].n_access, found[4].n_hex) == (1, 1, 1)
    assert found[1].base == "" and found[1].spans == "format:5:25"
    assert found[2].spans == found[3].spans == "" and not any(found[i].spans for i in range(10, 300))
    clean = {row.doc_id: row.text for row in secrets.without_secrets(documents).collect()}
    assert clean[1] == "bare [format removed] end" and clean[2] is None and clean[20] == cards[20][1]
    assert clean[4] == "password: [assign removed] [access removed] [hex removed]" and key(1) and "Token" in clean[1000]


def test_many_leaked_keys_are_all_found(spark):
    # All credentials are made up.
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    known = [(i, f"token = {key()}", "", "") for i in range(300)]
    bare = [(1000 + i, f"see {key()}", "", "") for i in range(1500)]
    cards = [(5000 + i, f"paid with {rng.randrange(10 ** 15, 10 ** 16)} today", "", "") for i in range(60)]
    found = {row.doc_id: row.spans for row in secrets.find_secrets(spark.createDataFrame(known + bare + cards, SCHEMA)).collect()}
    assert sum(found[row[0]] == "format:4:24" for row in bare) > 0.95 * len(bare)
    assert not any(found[row[0]] for row in cards)


def test_short_keys_and_keys_without_digits_are_found(spark):
    # All credentials are made up.
    rng = random.Random(7)
    short = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(12))
    letters = lambda: "".join(rng.choice("bcdfghBCDFGHKLMNPQ") for _ in range(14))
    prose = [(i, " ".join(rng.choice(["everything", "considered", "ordinary", "sentences", "contain", "another"]) for _ in range(20)) + ".", "", "") for i in range(200)]
    known = [(1000 + i, f"password: {short() if i % 2 else letters()}", "", "") for i in range(600)]
    known += [(1999, "the secret: everything", "", "")]
    bare = [(2000 + i, f"use {short() if i % 2 else letters()}.", "", "") for i in range(100)]
    documents = spark.createDataFrame(prose + known + bare, SCHEMA)
    found = {row.doc_id: row.spans for row in secrets.find_secrets(documents).collect()}
    assert sum(found[2000 + i] == "format:4:16" for i in range(1, 100, 2)) >= 45
    assert sum(found[2000 + i] == "format:4:18" for i in range(0, 100, 2)) >= 45
    assert not any(found[row[0]] for row in prose)


def test_keys_are_found_behind_signs_and_dates_stay(spark):
    # All credentials are made up.
    rng = random.Random(8)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    date = lambda: f"20{rng.randrange(10, 30)}{rng.randrange(1, 13):02}{rng.randrange(1, 29):02}"
    known = [(i, f"password: {date() if i % 10 == 0 else key()}", "", "") for i in range(600)]
    before = ["use ", "GH_AUTH=", "https://example.net/find?k=", "https://example.net/a/", "x-"]
    bare = [(1000 + i, f"{before[i % 5]}{key()} there", "", "") for i in range(500)]
    dates = [(2000 + i, f"on {date()} or {rng.randrange(10 ** 7, 10 ** 8)} in https://example.net/{date()}/{date()}.html", "", "") for i in range(1000)]
    found = {row.doc_id: row.spans for row in secrets.find_secrets(spark.createDataFrame(known + bare + dates, SCHEMA)).collect()}
    for kind, start in enumerate(before):
        assert sum(found[1000 + i] == f"format:{len(start)}:{len(start) + 20}" for i in range(kind, 500, 5)) >= 95
    assert not any(found[row[0]] for row in dates)


def test_other_tokens_overlap_no_span():
    # Made-up credentials that overlap each other, touch other tokens or stand apart.
    text = f"token=abc{'0f' * 12} {'9' * 16} secret: {'x1' * 9} AKIA{'Z9' * 8}+{'1' * 16} " * 3000
    spans = secrets.base_spans(text)
    found = secrets.other_tokens(text, spans)
    assert found == [(m.start(), m[0]) for m in re.finditer("9{16}", text)]


def test_license_phrases_and_statements(spark):
    texts = ["Released under the MIT License.", "the mit. LICENSE, general public license; x", "Licensed under CC BY-NC 4.0", "", None,
             "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met",
             "a licence of mit"]
    found = licenses.license_statements(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA))
    got = {row.doc_id: (row.n_base, row.first_word, row.last_word, row.base_labels, row.labels, row.score > 0) for row in found.collect()}
    assert got == {0: (1, 3, 3, "mit", "mit", True), 1: (2, 1, 3, "gpl,mit", "gpl,mit", True), 2: (0, None, None, "", "cc-by-nc", True),
                   3: (0, None, None, "", "", False), 4: (0, None, None, "", "", False), 5: (0, None, None, "", "bsd", True),
                   6: (0, None, None, "", "", False)}


def test_fingerprints_and_edited_texts(spark, documents, monkeypatch):
    ordered = [text or "" for text in TEXTS[::-1]]
    expected = {}
    for place, text in enumerate(ordered):
        third = len(text) // 3
        changed = text[:len(text) - third] + ordered[(place + 1) % len(ordered)][:third]
        expected[len(TEXTS) - 1 - place] = (len(text), hashlib.sha256(changed.encode()).hexdigest())
    for size in (fingerprints.RANGE_BYTES, 20_000):
        monkeypatch.setattr(fingerprints, "RANGE_BYTES", size)
        found = {row.doc_id: row for row in fingerprints.edited_fingerprints(documents).collect()}
        assert {i: (row.n_chars, row.edited_sha256) for i, row in found.items()} == expected
    # Rows without an id, many of them equal, all come back.
    nameless = spark.createDataFrame([(None, ORIGINAL, "", "")] * 30 + [(None, None, "", "")], SCHEMA)
    assert sorted(row.n_chars for row in fingerprints.edited_fingerprints(nameless).collect()) == [0, *[len(ORIGINAL)] * 30]
    # Different texts without an id are spread over the ranges, and each is next to one other.
    texts = [" ".join(words(seed, 200)) for seed in range(100, 200)]
    nameless = spark.createDataFrame([(None, text, "", "") for text in texts], SCHEMA)
    assert fingerprints._in_ranges(nameless).select("range").distinct().count() > 4
    edits = {row.edited_sha256 for row in fingerprints.edited_fingerprints(nameless).collect()}
    assert len(edits) == 100
    assert found[0].fingerprint == found[1].fingerprint and found[1].near_next == 1.0
    assert found[2].near_edited > 0.3 and found[40].near_edited == 0


def test_quality_on_held_out_documents(spark):
    # Invented prose, and junk of signs, capitals and repeated words.
    good = [" ".join(words(i, 80 + i % 50)).capitalize() + "." for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in words(i, 90)) if i % 3 == 0 else " ".join(w + "$$$" for w in words(i, 90)) if i % 3 == 1
           else " ".join(w for w in words(i, 12) for _ in range(9)) for i in range(1000, 1300)]
    documents = spark.createDataFrame([(i, t, "", "") for i, t in enumerate([*good, *bad, "", None])], SCHEMA)
    labels = documents.where("doc_id < 600").selectExpr("doc_id", "int(doc_id < 300) quality", "0 toxic")
    scored = quality.score_quality(documents, labels).toPandas().set_index("doc_id")
    held = scored[scored["held_out"] & (scored.index < 600)]
    assert len(held) > 150 and ((held.index < 300) == held["predicted"]).mean() > 0.97
    assert scored["score"].between(0, 1).all() and scored["score"][600] == scored["score"][601]
    assert all(scored["held_out"][i] == (zlib.crc32(str(i).encode()) % 3 == 1) for i in scored.index)
    kept = quality.without_low_quality(documents, labels)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(scored.index[scored["predicted"] == 1])
    # Without labels of both kinds nothing is known, so all stay.
    for few in (labels.limit(0), labels.where("quality = 1")):
        assert {(r.score, r.predicted) for r in quality.score_quality(documents, few).collect()} == {(0.5, 1)}
        assert quality.without_low_quality(documents, few).count() == documents.count()
    assert quality.score_quality(documents.limit(0), labels).count() == quality.without_low_quality(documents.limit(0), labels).count() == 0


def test_empty_tables_give_no_rows(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    for found in (ngram_join.similar_documents(nothing), ngram_join.one_of_each_group(nothing), secrets.find_secrets(nothing),
                  secrets.without_secrets(nothing), decontamination.contamination(nothing, benchmark), licenses.license_statements(nothing),
                  fingerprints.edited_fingerprints(nothing), packing.pack_documents(nothing, tokenizer_path("word_bpe_49k.json")),
                  token_counts.count_tokens(nothing, path, os.path.join(str(spark.conf.get("spark.checkpoint.dir", None) or "/tmp"), f"cache-{os.getpid()}"))):
        assert found.count() == 0
