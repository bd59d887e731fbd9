"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens, not characters. It starts as one state in which
any byte may follow any byte. Each merge ``u v -> uv``, in the order of the
merges, adds a gadget: wherever ``u`` could be read, ``uv`` can be read too and
leads where ``v`` led, and ``v`` can no longer be read right after ``u``. What is
left are exactly the token sequences that byte-pair merging makes, so a word
has one path, and following arcs whose labels spell the word finds it.

All arcs of one token lead to the same state, so a state is named by the last
token read. A new state is a copy of another one at that time, less the arcs
removed since. Once all gadgets are in place, the arcs are compiled into a table
of states and tokens, and encoding only looks them up there.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.subwords import (ByteLevelEncoder, byte_alphabet, read_tokenizer, special_tokens,
                                    tokenizer_path)
from tracklake.llm.tasks import map_batches, once

_BITS = 32


class Automaton:
    """Deterministic automaton over the tokens of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        byte_of = {c: b for b, c in byte_alphabet().items()}
        self.labels = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made: dict[int, int] = {vocabulary[c]: -1 for c in byte_of if c in vocabulary}
        self.removed: dict[int, int] = {}
        #: Every label and every start of a label; the token of the label, or -1.
        self.spelled: dict[bytes, int] = {}
        for i in self.made:
            self._spell(i)
        for step, (u, v) in enumerate(merges):
            self._add_gadget(step, vocabulary[u], vocabulary[v], vocabulary[u + v])
        self._compile()

    def _spell(self, token: int) -> None:
        label = self.labels[token]
        for end in range(len(label) - 1, 0, -1):
            if self.spelled.setdefault(label[:end], -1) != -1:
                break
        self.spelled[label] = token

    def _add_gadget(self, step: int, u: int, v: int, uv: int) -> None:
        if uv in self.made:
            raise ValueError(f"two merges make token {uv}")
        reached = self._had_arc(u, v, step)
        self.left[uv], self.right[uv], self.made[uv] = u, v, step
        self.removed[u << _BITS | v] = step
        if reached:  # else no text leads to this token
            self._spell(uv)

    def _had_arc(self, state: int, token: int, before: int) -> bool:
        """Whether ``token`` could be read after ``state`` when the merges before ``before`` had their gadgets."""
        made = self.made
        while True:
            if self.removed.get(state << _BITS | token, before) < before:
                return False
            if made[token] < 0 and made[state] < 0:
                return True
            if made[token] >= made[state]:  # the arc came with the merge, wherever its left part could be read
                before, token = made[token] + 1, self.left[token]
            else:  # the state came with the merge, as a copy of the right part's
                before, state = made[state], self.right[state]

    def _compile(self) -> None:
        """The table of arcs: a column for each token, in which runs of states with and without its arc take turns.

        A merge ``u v`` took the arc of ``v`` from ``u`` and so from all later copies of that state, and with it the arcs
        made from it later. Rows are ordered so that a state is followed by its copies, the latest first, and
        columns likewise by what was made from a token's arcs. So each merge empties one block of the table.
        """
        row, column = dict.fromkeys(self.made, 0), dict.fromkeys(self.made, 0)
        rows, columns = dict.fromkeys(self.made, 1), dict.fromkeys(self.made, 1)
        blocks = []
        for uv in reversed(self.left):  # rows and columns count what was made after this merge
            u, v = self.left[uv], self.right[uv]
            height = rows[u]
            column[uv], columns[u] = columns[u], columns[u] + columns[uv]
            blocks.append((u, height, v, columns[v]))
            row[uv], rows[v] = rows[v], rows[v] + rows[uv]
        top = side = 0
        for token, step in self.made.items():
            if step < 0:
                row[token], column[token] = top, side
                top, side = top + rows[token], side + columns[token]
            else:
                row[token] += row[self.right[token]]
                column[token] += column[self.left[token]]
        length = top + 1  # a row more than there are states keeps runs of neighbouring columns apart
        first, height, left, width = np.array([(row[u], h, column[v], w) for u, h, v, w in blocks], np.int64).reshape(-1, 4).T
        nth = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        starts = (np.repeat(left, width) + nth) * length + np.repeat(first, width)
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate((starts + np.repeat(height, width))[order])
        apart = starts[1:] > ends[:-1]
        runs = np.stack([starts[np.append(True, apart)], ends[np.append(apart, True)]], 1) if len(starts) else starts
        turns = runs.reshape(-1).astype(np.int64)
        at = np.searchsorted(turns, np.arange(side + 1) * length).tolist()
        places = (turns % length).astype(np.int32)
        self.row = row
        #: Each token's column: the rows at which runs of missing arcs start and end.
        self.turns = {token: array("i", places[at[c]:at[c + 1]].tobytes()) for token, c in column.items()}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` can be read after ``state``."""
        return not bisect_right(self.turns[token], self.row[state]) & 1

    def encode(self, word: bytes) -> list[int]:
        """The tokens on the path that spells ``word``."""
        if (whole := self.spelled.get(word, -1)) >= 0:
            return [whole]
        spelled, turns, end = self.spelled, self.turns, len(word)
        last = [-1] * (end + 1)  # the state after so many bytes
        for at in range(end):
            row = self.row[last[at]] if at else 0
            for to in range(at + 1, end + 1):
                token = spelled.get(word[at:to])
                if token is None:
                    break
                if token < 0 or last[to] >= 0:
                    continue
                if at and bisect_right(turns[token], row) & 1:
                    continue
                last[to] = token
        out = []
        while end:
            out.append(last[end])
            end -= len(self.labels[last[end]])
        return out[::-1]


class Codec:
    """Encodes whole texts to packed ids and decodes them again."""

    def __init__(self, spec: str):
        model, special = json.loads(spec)["model"], special_tokens(spec)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges)
        self.encode = ByteLevelEncoder(lambda w: self.automaton.encode(w.encode()), special)
        self.emitted = self.automaton.labels | {i: t.encode() for t, i in special.items()}

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: the labels of the arcs taken, in order."""
        labels = b"".join(map(self.emitted.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return labels.decode("utf-8", "replace")


def encode_texts(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit integers) of every row; null text is empty."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        codec = once(("codec", hash(spec)), lambda: Codec(spec))
        for b in batches:
            yield {key: b["key"], "ids": [codec.encode(t) for t in b["text"]]}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, ids binary")


def digest_round_trips(df: DataFrame, spec: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; digests of both sides show what was stored and what came back.

    Returns ``key``, n_tokens, ids_sha256 (of the packed ids) and decoded_sha256
    (of the decoded text in UTF-8), one row for each input row, whatever repeats.
    A null or empty text has no ids.
    """
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        codec = once(("codec", hash(spec)), lambda: Codec(spec))
        for b in batches:
            out: dict[str, list] = {key: b["key"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for t in b["text"]:
                ids = codec.encode(t)
                out["n_tokens"].append(len(ids) // 4)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield out

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"`{key}` {dict(rows.dtypes)['key']}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    spec = read_tokenizer(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return digest_round_trips(spark.read.parquet(f"{root}/documents.parquet"), spec)
