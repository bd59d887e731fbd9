"""Encoding whole texts to packed token ids, one distinct word at a time.

A corpus repeats its words, so the ids of each run of text between spaces
are kept in a table per Python worker. The table is emptied when it is full,
so its memory is bounded; what it forgets is simply encoded again.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable

import regex

#: Unicode White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level BPE splits text into words before merging.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
TABLE_ENTRIES = 750_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text; tasks get it with their code, as executors may not see the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Irregular(Exception):
    """A run between spaces that can't be encoded apart from its neighbours."""


class _Table(dict):
    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, key: str) -> bytes:
        ids = self.encode(key)
        if len(self) >= TABLE_ENTRIES:
            self.clear()
        self[key] = ids
        return ids


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE vocabulary.

    ``encode_word`` gives the ids of one pre-split word. Texts are cut at
    single spaces and line ends, which are always word boundaries; a text with
    other runs of white space is split by the full pattern.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], special: dict[str, int]):
        self.special = special
        self.stops = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words = _Table(lambda w: pack(encode_word(w)))
        self.runs = _Table(self._run)

    def _run(self, run: str) -> bytes:
        body = run[1:] if run[:1] == "\n" else run
        if not body or body[0].isspace() or body[-1].isspace():
            raise _Irregular
        if run.isalpha():
            return self.words[" " + run]
        return self._split(run if run[0] == "\n" else " " + run)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def _plain(self, text: str) -> bytes:
        first, *runs = text.replace("\n", " \n").split(" ")
        if first and first[-1].isspace():
            return self._split(text)
        try:
            return self._split(first) + b"".join(map(self.runs.__getitem__, runs))
        except _Irregular:
            return self._split(text)

    def __call__(self, text: str | None) -> bytes:
        """Packed ids of a whole text; null is empty. Special tokens in the text keep their ids."""
        text = text or ""
        if self.stops is None or not (stop := self.stops.search(text)):
            return self._plain(text)
        out, at = [], 0
        while stop:
            out += [self._plain(text[at:stop.start()]), pack([self.special[stop[0]]])]
            at = stop.end()
            stop = self.stops.search(text, at)
        return b"".join([*out, self._plain(text[at:])])


def special_tokens(spec: str) -> dict[str, int]:
    """The tokenizer's special tokens and their ids."""
    return {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}


def library_encoder(spec: str) -> ByteLevelEncoder:
    """Encoder of a byte-level BPE tokenizer whose words the tokenizers library encodes."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(spec).model, byte_alphabet()
    return ByteLevelEncoder(lambda w: [t.id for t in model.tokenize(w.encode().decode("latin-1").translate(letters))],
                            special_tokens(spec))


class SpacelessEncoder:
    """Encodes texts with a tokenizer that drops white space and case, so that runs between spaces are independent.

    Runs of printable ASCII are split here and only their words go to the
    tokenizer's model; all others take its whole way. A word is a run of its own,
    so one table holds both and no word is kept twice.
    """

    WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.runs = _Table(self._run)

    def _run(self, run: str) -> bytes:
        if run.isascii() and run.isprintable() and "<|" not in run:
            words = self.WORDS.findall(run.lower())
            if words == [run]:
                return pack([t.id for t in self.model.tokenize(run)])
            return b"".join(map(self.runs.__getitem__, words))
        return pack(self.tokenizer.encode(run, add_special_tokens=False).ids)

    def __call__(self, text: str | None) -> bytes:
        return b"".join(map(self.runs.__getitem__, (text or "").replace("\n", " ").split(" ")))
