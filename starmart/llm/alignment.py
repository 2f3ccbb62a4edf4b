"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often.

Every text is encoded by a byte-level vocabulary (A) and by a SentencePiece vocabulary
(B).  Two tokens are linked where their bytes overlap.  Each pair of token ids has a
compressed bitmap of the documents that hold it linked, one for each block of documents;
further bitmaps, the multiplicity planes, hold the binary digits of how many more links
than one each document has.  Bitmaps of different blocks cover different documents, so
their OR only puts them side by side and a pair's document count is the sum of set bits.
The counts then travel back along the bitmaps to the documents.

Texts are cut before spaces where neither vocabulary can reach across, and each distinct
string in a block is encoded and aligned once.

Defined cases: a text that is null or empty, or that the tokens don't spell byte by byte,
has no tokens; repeated rows count as documents of their own; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE = "▁"

#: Strings that start with their spaces; after white space of another kind they go on.
cut = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]+)*| +").findall

#: Distinct strings remembered in a task, and characters aligned at a time.
REMEMBERED, BLOCK = 300_000, 1_000_000

#: A block of documents ends at this many, or with this many bits set.
BLOCK_DOCUMENTS, BLOCK_BITS = 1 << 16, 3_000_000

#: Plane of the bitmaps that tell which documents hold a pair at all.
HELD = -1

ROWS = (
    "block long, doc int, key string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pair long, plane int, packed boolean, n_docs long, docs binary"
)


def byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Both vocabularies, and the alignment of strings met before."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as file:
            stored_a = json.load(file)
        special, letters = {t["id"] for t in stored_a.get("added_tokens", [])}, byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in stored_a["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_size[list(ranks.values())] = list(map(len, ranks))
        self.b = sp = sentencepiece.SentencePieceProcessor(model_file=b_file)
        pieces = [(i, sp.id_to_piece(i)) for i in range(sp.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.a_name, self.b_name = list(map(str, range(len(self.a_size)))), list(map(str, range(len(pieces))))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.links = np.empty(0, dtype=np.int64)
        # per string: tokens of A, of B, groups, links, first link, and whether it is misspelled
        self.facts = np.empty((6, 0), dtype=np.int64)

    def learn(self, strings: list[str]) -> None:
        """Encode and align strings met for the first time."""
        of_a = [self.a.encode_ordinary(s) for s in strings]
        # the library adds the first space itself, but not to an empty text
        of_b = self.b.encode([s[1:] for s in strings], num_threads=1)
        of_b = [ids or [self.b.piece_to_id(SPACE)] for ids in of_b]
        spelled = lambda ids: b"".join(map(self.b_bytes.__getitem__, ids))
        wrong = np.zeros(len(strings), dtype=np.int64)
        if spelled(chain.from_iterable(of_b)) != "".join(strings).encode():
            for i, (string, ids) in enumerate(zip(strings, of_b)):
                if spelled(ids) != string.encode():
                    wrong[i], of_a[i], of_b[i] = 1, [], []

        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(strings)) for ids in (of_a, of_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in ((of_a, n_a), (of_b, n_b)))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        first = np.searchsorted(b_end, a_end - self.a_size[a], side="right")
        n_links = np.searchsorted(b_end, a_end) - first + 1
        place = np.repeat(first - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        links = np.repeat(a, n_links) * len(self.b_size) + b[place]

        ends = a_end[np.isin(a_end, b_end, assume_unique=True)]
        a_cut, b_cut = ([0, *(np.searchsorted(end, ends) + 1).tolist()] for end in (a_end, b_end))
        a_name, b_name = (list(map(name.__getitem__, ids.tolist())) for name, ids in ((self.a_name, a), (self.b_name, b)))
        group = [
            f"{','.join(a_name[i:j])}|{','.join(b_name[k:m])}" for i, j, k, m in zip(a_cut, a_cut[1:], b_cut, b_cut[1:])
        ]
        last = np.cumsum(n_a)
        of_strings = lambda values: np.diff(np.r_[0, np.cumsum(values)][np.r_[0, last]])
        n_groups, n_links = of_strings(np.isin(a_end, ends, assume_unique=True)), of_strings(n_links)
        upto = np.cumsum(n_groups)
        self.groups += [";".join(group[i:j]) for i, j in zip((upto - n_groups).tolist(), upto.tolist())]
        self.known.update(zip(strings, range(len(self.known), len(self.known) + len(strings))))
        start = len(self.links) + np.cumsum(n_links) - n_links
        self.links = np.concatenate([self.links, links])
        self.facts = np.hstack([self.facts, np.stack([n_a, n_b, n_groups, n_links, start, wrong])])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts and digest of each text; text and pair of all links."""
        strings = [cut(" " + t) if t else [] for t in texts]
        needed = set(chain.from_iterable(strings))
        new = needed - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = needed
        if new:
            self.learn(sorted(new))
        size = np.fromiter(map(len, strings), np.int64, len(texts))
        owner = np.repeat(np.arange(len(texts)), size)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(strings)), np.int64, len(owner))
        wrong = np.bincount(owner, self.facts[5, at], len(texts)) > 0
        at, owner, size = at[~wrong[owner]], owner[~wrong[owner]], np.where(wrong, 0, size)
        counts = np.stack([np.bincount(owner, self.facts[i, at], len(texts)) for i in range(4)]).astype(np.int64)
        end, places = np.cumsum(size).tolist(), at.tolist()
        digest = [
            hashlib.sha256(";".join(map(self.groups.__getitem__, places[i:j])).encode()).hexdigest() if j > i else ""
            for i, j in zip([0, *end], end)
        ]
        n = self.facts[3, at]
        place = np.repeat(self.facts[4, at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return counts, digest, np.repeat(owner, n), self.links[place]


@lru_cache(maxsize=1)
def load_aligner(a_file: str, b_file: str) -> Aligner:
    """The vocabularies, read once in each Python process."""
    return Aligner(a_file, b_file)


def postings(pair: np.ndarray, doc: np.ndarray, times: np.ndarray, n_docs: int) -> pd.DataFrame:
    """Compressed bitmaps of a block, whose rows are sorted by pair and document.

    Many set bits are packed, few are listed by number, whichever is shorter.
    """
    parts = []
    for plane in range(HELD, int(times.max(initial=1) - 1).bit_length()):
        rows = slice(None) if plane == HELD else ((times - 1) >> plane & 1) == 1
        pairs, docs = pair[rows], doc[rows].astype(np.uint16)
        start = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)])
        size = np.diff(np.r_[start, len(pairs)])
        listed, held = docs.tobytes(), [b""] * len(start)
        packed = size * 16 > n_docs
        for i, (at, n, dense) in enumerate(zip(start.tolist(), size.tolist(), packed.tolist())):
            if dense:
                bits = np.zeros(n_docs, dtype=bool)
                bits[docs[at : at + n]] = True
                held[i] = np.packbits(bits).tobytes()
            else:
                held[i] = listed[2 * at : 2 * (at + n)]
        parts.append(pd.DataFrame({"pair": pairs[start], "plane": plane, "packed": packed, "n_docs": size, "docs": held}))
    return pd.concat(parts)


def aligned_rows(docs: DataFrame, key: str, text: str, a_file: str, b_file: str) -> DataFrame:
    """One row for each document, and one for each bitmap of a block, with ``ROWS`` as columns."""
    for path in (a_file, b_file):
        docs.sparkSession.sparkContext.addFile(path)
    a_name, b_name = os.path.basename(a_file), os.path.basename(b_file)
    order = [c.split()[0] for c in ROWS.split(", ")]

    def whole(rows: pd.DataFrame, block: int) -> pd.DataFrame:
        missing = {c: None for c in order if c not in rows and c != "block"}
        return rows.assign(block=block, **missing)[order]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = load_aligner(SparkFiles.get(a_name), SparkFiles.get(b_name))
        block, n_docs, n_bits, links, times = None, 0, 0, [], []

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal block, n_docs, n_bits, links, times
            if n_bits:
                link = np.concatenate(links)
                by_pair = np.argsort(link)
                link, n = link[by_pair], np.concatenate(times)[by_pair]
                yield whole(postings(link >> 16, link & 0xFFFF, n, n_docs), block)
            block, n_docs, n_bits, links, times = None if block is None else block + 1, 0, 0, [], []

        for batch in batches:
            keys, texts, at = batch["key"].tolist(), batch["text"].tolist(), 0
            block = (int(batch["part"].iloc[0]) << 32) if block is None and len(batch) else block
            while at < len(texts):
                end, held = at, 0
                while end < len(texts) and n_docs + end - at < BLOCK_DOCUMENTS and (end == at or held + len(texts[end] or "") <= BLOCK):
                    held += len(texts[end] or "")
                    end += 1
                (n_a, n_b, n_groups, n_links), digest, owner, pair = aligner.align(texts[at:end])
                link, n = np.unique(pair << 16 | (owner + n_docs), return_counts=True)
                links.append(link)
                times.append(n)
                yield whole(pd.DataFrame({
                    "doc": np.arange(n_docs, n_docs + end - at), "key": keys[at:end], "n_a": n_a, "n_b": n_b,
                    "n_groups": n_groups, "n_links": n_links, "groups_sha256": digest,
                }), block)
                n_docs, n_bits, at = n_docs + end - at, n_bits + len(link), end
                if n_docs == BLOCK_DOCUMENTS or n_bits >= BLOCK_BITS:
                    yield from flush()
        yield from flush()
        aligner.forget()

    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInPandas(align, ROWS)


def returned_scores(bitmaps: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
    """Carry the scores of pairs along the bitmaps of a block to its documents."""
    scores = scores.sort_values("pair")
    at = np.searchsorted(scores["pair"].to_numpy(), bitmaps["pair"].to_numpy())
    times = np.where(bitmaps["plane"] == HELD, 1, 1 << np.maximum(bitmaps["plane"].to_numpy(dtype=np.int64), 0))
    gains = np.stack([times * scores["count"].to_numpy()[at], times * scores["best"].to_numpy(dtype=np.int64)[at]])
    total, packed = np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64), bitmaps["packed"].to_numpy(dtype=bool)
    docs = np.frombuffer(b"".join(bitmaps["docs"][~packed]), dtype=np.uint16)
    for row, gain in zip(total, gains):
        np.add.at(row, docs, np.repeat(gain[~packed], bitmaps["n_docs"].to_numpy()[~packed]))
    for i in np.flatnonzero(packed):
        held = np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps["docs"].iloc[i], dtype=np.uint8)))
        total[:, held] += gains[:, i, None]
    reached = np.flatnonzero(total[0])
    return pd.DataFrame({"block": bitmaps["block"].iloc[:1].repeat(len(reached)).to_numpy(), "doc": reached, "count_sum": total[0, reached], "n_best": total[1, reached]})


def pair_counts(bitmaps: DataFrame, n_pieces: int) -> DataFrame:
    """``(pair, count, best)``: documents that hold a pair, and whether its A token has no more frequent one."""
    counts = bitmaps.where(F.col("plane") == HELD).groupBy("pair").agg(F.sum("n_docs").alias("count"))
    token = F.floor(F.col("pair") / n_pieces)
    # at most one row for each token of the vocabulary, so it can be broadcast
    top = counts.groupBy(token.alias("token")).agg(F.max("count").alias("top"))
    return counts.join(F.broadcast(top), token == F.col("token")).select("pair", "count", (F.col("count") == F.col("top")).alias("best"))


def aligned(docs: DataFrame, key: str, a_file: str, b_file: str, text: str = "text") -> DataFrame:
    """``(key, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum)`` for every document; keys become text."""
    rows = stored(aligned_rows(docs, key, text, a_file, b_file), "aligned-tokens")
    bitmaps = rows.where(F.col("pair").isNotNull()).select("block", "pair", "plane", "packed", "n_docs", "docs")
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=b_file).get_piece_size()
    scores = stored(pair_counts(bitmaps, n_pieces), "pair-counts")
    wanted = bitmaps.where(F.col("plane") == HELD).select(F.col("block").alias("in_block"), F.col("pair").alias("of_pair"))
    wanted = wanted.join(scores, F.col("of_pair") == F.col("pair")).select("in_block", "pair", "count", "best")
    back = bitmaps.groupBy("block").cogroup(wanted.groupBy("in_block"))
    back = back.applyInPandas(returned_scores, "block long, doc int, count_sum long, n_best long")
    found = rows.where(F.col("doc").isNotNull()).join(back, ["block", "doc"], "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.select("key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", zero("n_best"), zero("count_sum"))


def default_files() -> tuple[str, str]:
    """The two vocabularies in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    rows = aligned(read_table(spark, folder, "documents"), "doc_id", *default_files())
    return rows.select(
        F.col("key").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
