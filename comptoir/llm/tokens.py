"""Tokenizers applied to whole texts by way of their space-separated pieces.

The tokenizers used here never merge across a space, so the tokens of a text
are those of its pieces, and a corpus repeats most of its pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

#: Entries a cache of pieces holds before it starts anew.
CACHED_PIECES = 500_000
#: A Latin word and the ASCII punctuation after it, which are always split from each other.
#: Not with a dotted capital I, whose dot becomes a mark of its own in lower case.
_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
_WORD_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\\[-`{-~]+)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def lower_case_ids(encoder) -> Callable[[str], list[int]]:
    """Ids of a piece, for a byte-level tokenizer that lower-cases.

    A Latin word is one unit to such a tokenizer, so its merges are applied at
    once, without the steps that look for units; other pieces take all steps.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
    tokenize = encoder.model.tokenize
    shown = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x250)}

    def ids(piece: str) -> list[int]:
        word = piece.lower()
        if _WORD.fullmatch(word):
            return [token.id for token in tokenize(word if word.isascii() else word.translate(shown))]
        return encoder.encode(piece, add_special_tokens=False).ids

    return ids


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class Pieces(dict):
    """What ``value_of`` gives for a piece (with ``lead`` before it), kept for the next time.

    Values are added up: the value of a word with punctuation after it is that
    of the word plus that of the punctuation.  The size is bounded; results
    don't depend on it.
    """

    def __init__(self, value_of, lead: str = ""):
        self.value_of, self.lead = value_of, lead
        self.marks = Pieces(value_of) if lead else self

    def __missing__(self, piece: str):
        if not piece.isalpha() and (split := _WORD_AND_MARKS.fullmatch(piece)):
            value = self[split[1]] + self.marks[split[2]]
        else:
            value = self.value_of(self.lead + piece)
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = value
        return value
