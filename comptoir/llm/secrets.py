"""Secrets in documents: fixed patterns, and formats learned from what these find.

The values that the patterns find are labelled credentials.  For each kind a
probabilistic automaton is inferred from them (ALERGIA: states of the prefix
tree are merged while their frequencies are statistically compatible), and one
more from other tokens, without those in the format of a credential.  A token
that no pattern covers is a secret too if a credential automaton explains it far
better than the ordinary one, and about as well as real credentials.  So are
its parts between signs, such as a key at the end of an address.  Tokens without
a digit are mostly words, so they are judged apart from the others.  Labelled
values without a letter teach no format: it would be that of any date or number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.config import run_dir
from comptoir.llm.batches import map_slices, rows_schema, texts, with_rows
from comptoir.tables import read_table

#: In order of their rank at equal starts; ``format`` are the learned ones.
KINDS = ["assign", "access", "hex", "format"]
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
#: Tokens with a digit are scored from this length on, or from that of the shortest labelled value.
LONG = 16
_DIGIT = re.compile("[0-9]")
#: Signs within tokens, from those that part them most clearly; what stands between is judged by itself too.
_SIGNS = [re.compile(signs) for signs in ("=", "/", "[+_.-]")]

#: Distinct labelled values of each kind, and ordinary tokens, that automata are learned from.
SAMPLE = 400
#: Natural logarithm of the odds against an ordinary token that a secret must reach.
LEAST_ODDS = 6.0
#: Share of the labelled values that may score lower than the threshold of their automaton.
TAIL = 0.02


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (index in ``KINDS``), end and value of what the fixed patterns find, by start."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(spans)


def other_tokens(text: str, spans: list[tuple[int, int, int, str]], digits: int = LONG, letters: int | None = None) -> list[tuple[int, str]]:
    """Start and value of tokens that overlap no span, without a full stop at their end, each followed by its parts.

    ``digits`` is the least length of those with a digit, and ``letters`` of
    the others, which are left out without it.  ``spans`` are sorted by start.
    """
    found, at, covered = [], 0, 0
    for match in re.finditer(f"[A-Za-z0-9+/_.=-]{{{min(digits, letters or digits)},}}", text):
        while at < len(spans) and spans[at][0] < match.end():
            covered = max(covered, spans[at][2])
            at += 1
        if match.start() >= covered:
            for start, value in _with_parts(match.start(), match[0].rstrip(".")):
                least = digits if _DIGIT.search(value) else letters
                if least is not None and len(value) >= least:
                    found.append((start, value))
    return found


def _with_parts(start: int, value: str, level: int = 0) -> Iterator[tuple[int, str]]:
    """A token and its parts between signs, each before the parts within it."""
    yield start, value
    if value.isalnum():
        return
    for level in range(level, len(_SIGNS)):
        parts = _SIGNS[level].split(value)
        if len(parts) > 1:
            for part in parts:
                if part:
                    yield from _with_parts(start, part, level + 1)
                start += len(part) + 1
            return


def _symbols(value: str) -> str:
    """The first four characters as they are (keys often start alike), then classes of characters."""
    kinds = ("d" if c.isdigit() else "h" if c in "abcdef" else "l" if c.islower() else "U" if c.isupper() else c for c in value[4:])
    return value[:4] + "".join(kinds)


class Automaton:
    """A probabilistic automaton inferred from strings by state merging (ALERGIA).

    ``alpha`` sets how sure a difference between two states must be to keep
    them apart (Hoeffding bound).
    """

    def __init__(self, strings: Iterable[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]
        self.ended = [0]
        for string in strings:
            self._add(string)
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _add(self, string: str) -> None:
        state = 0
        for symbol in string:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.passed.append({})
                self.ended.append(0)
            self.passed[state][symbol] = self.passed[state].get(symbol, 0) + 1
            state = self.next[state][symbol]
        self.ended[state] += 1

    def _total(self, state: int) -> int:
        return self.ended[state] + sum(self.passed[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the states, and all that follow them, differ by chance only."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            all_a, all_b = self._total(a), self._total(b)
            if not all_a or not all_b:
                continue
            most = self._bound * (1 / math.sqrt(all_a) + 1 / math.sqrt(all_b))
            if abs(self.ended[a] / all_a - self.ended[b] / all_b) > most:
                return False
            for symbol in self.passed[a].keys() | self.passed[b].keys():
                if abs(self.passed[a].get(symbol, 0) / all_a - self.passed[b].get(symbol, 0) / all_b) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    waiting.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton from ``into`` on."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.ended[into] += self.ended[state]
            for symbol, count in self.passed[state].items():
                self.passed[into][symbol] = self.passed[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            edge = next(((state, symbol, after) for state in kept for symbol, after in sorted(self.next[state].items())
                         if after not in known), None)
            if edge is None:
                return
            state, symbol, after = edge
            same = next((other for other in kept if self._compatible(other, after)), None)
            if same is None:
                kept.append(after)
            else:
                self.next[state][symbol] = same
                self._fold(same, after)

    def log_likelihood(self, string: str, unseen: float = 1e-4) -> float:
        """Log probability of the string; what was never seen counts as ``unseen``."""
        state: int | None = 0
        total = 0.0
        for symbol in string:
            count = self.passed[state].get(symbol, 0) if state is not None else 0
            total += math.log(count / self._total(state)) if count else math.log(unseen)
            if count:
                state = self.next[state][symbol]
        ends = self.ended[state]
        return total + (math.log(ends / self._total(state)) if ends else math.log(unseen))


def _characters(value: str) -> frozenset[str]:
    """The kinds of characters in a value."""
    return frozenset("d" if c.isdigit() else "l" if c.islower() else "U" if c.isupper() else c for c in value)


class Formats:
    """Automata of labelled credentials by kind, and one of ordinary tokens.

    ``odds`` is the natural logarithm of the odds that a secret must reach.
    """

    def __init__(self, labelled: dict[str, list[str]], ordinary: Iterable[str] = (), odds: float = LEAST_ODDS):
        self.odds = odds
        self.kinds: list[tuple[Automaton, float]] = []
        self.lowest: list[float] = []
        self.lengths: dict[frozenset[str], tuple[int, int]] = {}
        for kind in sorted(labelled):
            values = [_symbols(value) for value in labelled[kind]]
            automaton = Automaton(values)
            # Values that an automaton was learned from score higher than new ones of the same format.
            halves = [(Automaton(values[i::2]), values[1 - i::2]) for i in (0, 1)] if len(values) > 1 else [(automaton, values)]
            scores = sorted(half.log_likelihood(value) / (len(value) + 1) for half, others in halves for value in others)
            self.kinds.append((automaton, scores[int(TAIL * len(scores))]))
            self.lowest.append(scores[0])
            for value in labelled[kind]:
                low, high = self.lengths.get(_characters(value), (len(value), 0))
                self.lengths[_characters(value)] = min(low, len(value)), max(high, len(value))
        self.learn_ordinary([*ordinary])

    def learn_ordinary(self, tokens: list[str]) -> None:
        self.ordinary = Automaton(map(_symbols, tokens)) if tokens else None

    def has_format(self, token: str) -> bool:
        """Whether a token has the length, the kinds of characters and the likelihood of a labelled credential."""
        low, high = self.lengths.get(_characters(token), (1, 0))
        symbols = _symbols(token)
        return low <= len(token) <= high and any(
            automaton.log_likelihood(symbols) / (len(symbols) + 1) >= least for (automaton, _), least in zip(self.kinds, self.lowest))

    def is_secret(self, token: str) -> bool:
        symbols = _symbols(token)
        usual = self.ordinary.log_likelihood(symbols) if self.ordinary else -math.inf
        for automaton, least in self.kinds:
            score = automaton.log_likelihood(symbols)
            if score / (len(symbols) + 1) >= least and score - usual >= self.odds:
                return True
        return False


class Detector:
    """What was learned about tokens with a digit and about others, and the least lengths of both."""

    def __init__(self, digits: int, letters: int | None):
        self.lengths = digits, letters
        self.formats: dict[bool, Formats] = {}

    def is_secret(self, token: str) -> bool:
        formats = self.formats.get(bool(_DIGIT.search(token)))
        return formats is not None and formats.is_secret(token)

    def secrets(self, tokens: Iterable[tuple[int, str]]) -> list[tuple[int, int]]:
        """Start and end of the secrets among the results of ``other_tokens``; parts of a secret don't count again."""
        found, done = [], 0
        for start, token in tokens:
            if start >= done and self.is_secret(token):
                done = start + len(token)
                found.append((start, done))
        return found


_FOUND = "spans array<struct<start: int, kind: int, end: int, value: string>>, tokens array<struct<start: int, value: string>>"


def _labels(documents: DataFrame) -> DataFrame:
    """Distinct values with a letter that the fixed patterns find, by kind, and how often each occurs."""

    def make():
        def step(part):
            spans = [span for text in texts(part) for span in base_spans(text)]
            return {"kind": [span[1] for span in spans], "value": [span[3] for span in spans]}

        return step

    found = map_slices(documents.select("text"), "text", "kind int, value string", make).where(F.col("value").rlike("[A-Za-z]"))
    return found.groupBy("kind", "value").agg(F.count("*").alias("labelled")).withColumn("digit", F.col("value").rlike("[0-9]"))


def _scan(documents: DataFrame, digits: int, letters: int | None) -> DataFrame:
    """Base spans and other tokens of every whole text."""

    def make():
        def step(part):
            spans, tokens = [], []
            for text in texts(part):
                spans.append(found := base_spans(text))
                tokens.append(other_tokens(text, found, digits, letters))
            names = ("start", "kind", "end", "value")
            return {"row": part.column("row"), "spans": [[dict(zip(names, span)) for span in some] for some in spans],
                    "tokens": [[{"start": start, "value": value} for start, value in some] for some in tokens]}

        return step

    ids = documents.select("doc_id")
    return map_slices(documents.select(F.struct("doc_id").alias("row"), "text"), "text", rows_schema(ids, _FOUND), make)


def _sample(values: DataFrame) -> list[str]:
    """At most ``SAMPLE`` distinct values: the first in the order of their hash, so that all rows count and a repeated run learns the same."""
    return [row.value for row in values.select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()]


def _without_format(tokens: DataFrame, formats: Formats) -> DataFrame:
    """The distinct tokens that don't look like a labelled credential, so that many leaked keys can't pass for ordinary."""

    def make():
        return lambda part: {"value": [value for value in part.column("value").to_pylist() if not formats.has_format(value)]}

    return map_slices(tokens.select("value").distinct(), None, "value string", make)


def learn_formats(documents: DataFrame, folder: str) -> tuple[Detector, DataFrame]:
    """Learn formats from all documents; also returns their spans and tokens, which are kept in ``folder``."""
    spark = documents.sparkSession
    _labels(documents).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    shortest = {row.digit: row.least for row in labels.groupBy("digit").agg(F.min(F.length("value")).alias("least")).collect()}
    detector = Detector(min(LONG, shortest.get(True, LONG)), shortest.get(False))
    _scan(documents, *detector.lengths).write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")
    tokens = scanned.select(F.explode("tokens").alias("token")).select("token.value")

    for digit in shortest:
        known, others = labels.where(F.col("digit") == digit), tokens.where(F.col("value").rlike("[0-9]") == digit)
        odds = LEAST_ODDS
        if not digit:
            # What stands more often without a label than with one is a word.
            bare = others.join(known.select("value").distinct(), "value", "left_semi").groupBy("value").agg(F.count("*").alias("bare"))
            known = known.join(bare, "value", "left").where("bare IS NULL OR bare <= labelled")
            # Words are so many that few of them may pass for secrets.
            odds += math.log(max(others.count() / max(known.count(), 1), 1))
        labelled = {name: _sample(known.where(F.col("kind") == kind)) for kind, name in enumerate(KINDS[:3])}
        formats = Formats({kind: values for kind, values in labelled.items() if values}, odds=odds)
        if formats.kinds:
            ordinary = _without_format(others, formats)
            if not digit:
                # Words may look like passwords, but most of them recur.
                ordinary = ordinary.union(others.groupBy("value").count().where("count > 1").select("value"))
            formats.learn_ordinary(_sample(ordinary))
            detector.formats[digit] = formats
    return detector, scanned


def _joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in whole texts.

    Returns per row doc_id, n_assign, n_access, n_hex, base (the spans of the
    fixed patterns), base_sha256 and spans (also with the learned ones).  Spans
    are written kind:start:end in code points, the end exclusive, by start and
    joined by commas.  Null and empty texts have none; without any labelled
    value nothing is learned and the fixed patterns stand alone.
    """
    formats, scanned = learn_formats(documents, run_dir(documents.sparkSession, "secrets"))

    def make():
        def step(part):
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base", "spans")}
            for spans, tokens in zip(part.column("spans").to_pylist(), part.column("tokens").to_pylist()):
                base = [(span["start"], span["kind"], span["end"]) for span in spans]
                kinds = [kind for _, kind, _ in base]
                more = [(start, 3, end) for start, end in formats.secrets((token["start"], token["value"]) for token in tokens)]
                for name, value in zip(out, (kinds.count(0), kinds.count(1), kinds.count(2), _joined(base), _joined(base + more))):
                    out[name].append(value)
            return {"doc_id": part.column("doc_id"), **out}

        return step

    rows = scanned.select("row.doc_id", "spans", "tokens")
    found = map_slices(rows, None, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string", make)
    return found.withColumn("base_sha256", F.sha2("base", 256))


def redact(text: str, formats: Detector) -> str:
    """The text with every secret value replaced by a mark of its kind."""
    spans = base_spans(text)
    # Of an assignment, only the value goes.
    cuts = [(end - len(value) if kind == 0 else start, end, KINDS[kind]) for start, kind, end, value in spans]
    cuts += [(start, end, "format") for start, end in formats.secrets(other_tokens(text, spans, *formats.lengths))]
    parts, done = [], 0
    for start, end, kind in sorted(cuts):
        if start >= done:
            parts += [text[done:start], f"[{kind} removed]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets replaced in ``text``, and n_chars brought up to date if there is such a column."""
    formats, _ = learn_formats(documents, run_dir(documents.sparkSession, "secrets"))

    def make():
        def step(part):
            return {"row": part.column("row"),
                    "clean": [None if text is None else redact(text, formats) for text in part.column("text").to_pylist()]}

        return step

    clean = map_slices(with_rows(documents, "text"), "text", rows_schema(documents, "clean string"), make)
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    return clean.select(*(new.get(name, F.col("row")[name]).alias(name) for name in documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents of ``folder``."""
    return (find_secrets(read_table(spark, folder, "documents"))
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"))
