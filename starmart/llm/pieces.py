"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut where no piece of the vocabulary can reach across.  In each cut
string, all adjacent symbol pairs that form a piece stand on an agenda ordered
by score, then from the left; the first is merged until none is left.  Short
strings share the agenda: each step merges the first pair of thousands of them
at once.  In each Arrow batch, strings seen for the first time are checked
against the sentencepiece library.

Defined cases: a null or empty text has no ids and decodes to an empty text;
characters outside the vocabulary become byte pieces; repeated rows are encoded
alike; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

SPACE = "▁"
NEVER = np.iinfo(np.int32).max

#: Longer strings are merged one by one with a heap, whose cost is n log n.
SHARED_LENGTH = 48

#: Distinct strings remembered in a task, and characters encoded at a time.
REMEMBERED = 300_000
BLOCK = 1_000_000


class PieceModel:
    """A merge-type vocabulary with byte pieces, read from a sentencepiece model file."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        sp = self.library
        if sp.normalize(" áﬁ  b ") != f"{SPACE}{SPACE}áﬁ{SPACE}{SPACE}b{SPACE}":
            raise ValueError("only models that leave the text as it is and add a leading space are supported")
        ids = range(sp.get_piece_size())
        self.piece = [sp.id_to_piece(i) for i in ids]
        special = {i for i in ids if sp.is_control(i) or sp.is_unknown(i)}
        self.bytes = {i: int(self.piece[i][1:-1], 16) for i in ids if sp.is_byte(i)}
        self.byte_id = {b: i for i, b in self.bytes.items()}
        if len(self.byte_id) != 256:
            raise ValueError("the vocabulary has no byte pieces")
        self.text = ["" if i in special else p.replace(SPACE, " ") for i, p in enumerate(self.piece)]
        self.text[sp.unk_id()] = " ⁇ "
        for i, b in self.bytes.items():
            self.text[i] = bytes((b,)).decode("utf-8", "surrogateescape")
        normal = {p: i for i, p in enumerate(self.piece) if i not in special and i not in self.bytes}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces that reach across a space are not supported")
        self.symbol = dict(normal)
        for char in sorted({c for p in normal for c in p}):
            self.symbol.setdefault(char, len(self.piece) + len(self.symbol))
        self.other = max(self.symbol.values()) + 1
        self._of_char = np.full(sys.maxunicode + 1, self.other, dtype=np.int32)
        for char, symbol in self.symbol.items():
            if len(char) == 1:
                self._of_char[ord(char)] = symbol
        scores = {i: sp.get_score(i) for i in normal.values()}
        place = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.pairs = {
            (self.symbol[p[:k]], self.symbol[p[k:]]): (place[scores[i]], i)
            for p, i in normal.items()
            for k in range(1, len(p))
            if p[:k] in self.symbol and p[k:] in self.symbol
        }
        keys = np.array([a * (self.other + 1) + b for a, b in self.pairs], dtype=np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(np.array(list(self.pairs.values()), dtype=np.int32)[order], [[NEVER, 0]], axis=0)
        stop = "" if any("\n" in p for p in normal) else "\n"
        self.cut = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + "|\n" * bool(stop)).findall
        # ids as the bytes of 32-bit numbers: small, and joined fast
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda place and piece of symbol pairs; ``NEVER`` if they form no piece."""
        key = left.astype(np.int64) * (self.other + 1) + right
        at = np.searchsorted(self._keys, key)
        found = self._keys[at] == key
        return np.where(found, self._values[at, 0], NEVER), self._values[at, 1]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one string, with its agenda in a heap."""
        n, symbols = len(symbols), [*symbols, -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            if i >= 0 and j < n and (hit := self.pairs.get((symbols[i], symbols[j]))):
                heapq.heappush(agenda, (hit[0], i, symbols[i], symbols[j], hit[1]))

        for i in range(n - 1):
            add(i, i + 1)
        while agenda:
            _, i, left, right, piece = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            add(before[i], i)
            add(i, after[i])
        return symbols[:-1]

    def _merge_shared(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the rows of a matrix together; merged-away places hold -1."""
        n, length = symbols.shape
        symbols = np.pad(symbols, ((0, 0), (1, 1)), constant_values=self.other)
        after = np.tile(np.arange(1, length + 3, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, length + 1, dtype=np.int16), (n, 1))
        agenda, piece = self._look_up(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(n)
        while len(rows):
            i = agenda[rows].argmin(axis=1)
            live = agenda[rows, i] != NEVER
            rows, i = rows[live], i[live]
            j = after[rows, i]
            symbols[rows, i] = piece[rows, i]
            symbols[rows, j] = -1
            agenda[rows, np.minimum(j, length)] = NEVER
            k, h = after[rows, j], before[rows, i]
            after[rows, i], before[rows, k] = k, i
            agenda[rows, i], piece[rows, i] = self._look_up(symbols[rows, i], symbols[rows, k])
            agenda[rows, h], piece[rows, h] = self._look_up(symbols[rows, h], symbols[rows, i])
        return symbols[:, 1:-1]

    def _ids(self, string: str, symbols: list[int]) -> list[int]:
        """Piece ids of merged symbols; a character without a piece becomes its bytes."""
        ids = []
        for char, symbol in zip(string, symbols):
            if 0 <= symbol < len(self.piece):
                ids.append(symbol)
            elif symbol >= 0:
                ids.extend(self.byte_id[b] for b in char.encode("utf-8"))
        return ids

    def learn(self, strings: set[str]) -> None:
        """Encode cut strings, check them against the library and remember them."""
        by_length: dict[int, list[str]] = {}
        for s in strings:
            by_length.setdefault(len(s), []).append(s)
        for length, group in by_length.items():
            points = np.frombuffer("".join(group).encode("utf-32-le"), dtype=np.uint32)
            symbols = self._of_char[points].reshape(-1, length)
            if length > SHARED_LENGTH:
                merged = np.array([self._merge_long(row) for row in symbols.tolist()])
            else:
                merged = self._merge_shared(symbols)
            end = (4 * np.cumsum((merged >= 0).sum(axis=1))).tolist()
            ids = merged[merged >= 0].astype(np.int32).tobytes()
            self.known.update(zip(group, [ids[i:j] for i, j in zip([0, *end], end)]))
            for row in np.flatnonzero((merged >= len(self.piece)).any(axis=1)).tolist():
                self.known[group[row]] = np.array(self._ids(group[row], merged[row].tolist()), dtype=np.int32).tobytes()
        spaced = [s for s in strings if s[0] == SPACE and len(s) > 1]
        told, ours = self.library.encode([s[1:] for s in spaced], num_threads=1), [self.known[s] for s in spaced]
        sizes = [4 * len(ids) for ids in told]
        if sizes != list(map(len, ours)) or np.fromiter(chain.from_iterable(told), np.int32).tobytes() != b"".join(ours):
            for s, ids, own in zip(spaced, told, ours):
                if ids != (own := np.frombuffer(own, dtype=np.int32).tolist()):
                    raise ValueError(f"the library encodes {s!r} as {ids}, the agenda as {own}")

    def encode_arrays(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text."""
        cut = [self.cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set(chain.from_iterable(cut)) - self.known.keys())
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, strings)), dtype=np.int32) for strings in cut]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each whole text, as lists."""
        return [ids.tolist() for ids in self.encode_arrays(texts)]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: pieces joined, byte pieces read as UTF-8, the added space removed."""
        joined = "".join(map(self.text.__getitem__, ids))
        try:
            joined.encode("utf-8")
        except UnicodeEncodeError:
            joined = joined.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return joined[1:] if ids and self.piece[ids[0]].startswith(SPACE) else joined


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at a path, read once in each Python process."""
    return PieceModel(path)


def encoded(spark: SparkSession, text: Column, model: str) -> Column:
    """``struct<ids, decoded>`` of every whole text with the model file ``model``.

    Spark sends the model file to each executor.
    """
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = load_model(SparkFiles.get(name))
        for batch in batches:
            texts, at = batch.tolist(), 0
            while at < len(texts):
                end, held = at, 0
                while end < len(texts) and (end == at or held + len(texts[end] or "") <= BLOCK):
                    held += len(texts[end] or "")
                    end += 1
                ids = pieces.encode_arrays(texts[at:end])
                yield pd.DataFrame({"ids": ids, "decoded": [pieces.decode(i.tolist()) for i in ids]})
                at = end
        # the worker process lives on, and other stages need its memory
        pieces.known.clear()

    return encode(text)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoding_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, of every document."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", encoded(spark, F.col("text"), model or default_model()).alias("p"))
    return rows.select(
        "doc_id",
        F.size("p.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("p.ids", ","), 256).alias("ids_sha256"),
        F.sha2("p.decoded", 256).alias("decoded_sha256"),
    )


def with_pieces(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """Add the ids (``piece_ids``) and their number (``n_pieces``) to every document."""
    coded = docs.withColumn("_p", encoded(docs.sparkSession, F.col(text), model or default_model()))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("piece_ids", "n_pieces")]
    return coded.select(*kept, F.col("_p.ids").alias("piece_ids"), F.size("_p.ids").alias("n_pieces"))
