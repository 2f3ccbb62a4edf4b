"""Removal of long byte strings that an earlier document already has.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed.  Texts are judged as they came in, in whole.

Each 50-byte window is filed under its anchor, the smallest hash of the short
grams in it.  Equal windows have equal anchors, so windows around one anchor meet
in one shard, as one string.  Anchors of a single document are dropped first.  A
shard sorts the suffixes of its distinct strings by induced sorting: classify
them, sort the leftmost-smaller ones, and induce the rest in linear passes.
Common prefixes of neighbours then tell which windows are equal.  Equal texts are
merged before that: only their first document is cut into strings.

Defined cases: a null text is empty; a null id comes after all others; rows that
repeat an id never remove each other's bytes; texts below 50 bytes stay whole; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

LENGTH = 50
GRAM = 16

#: Bits kept of an anchor's hash; the zero byte makes shuffled rows smaller.
ANCHOR = np.uint64(0xFFFFFFFFFFFFFF00)

#: Bytes hashed at a time, and rows after which a shard is sorted.
BLOCK = 1 << 20
SHARD_ROWS = 100_000

LAST = np.iinfo(np.int64).max

#: Documents without an id are numbered from here by their text, and count as one.
NO_ID = LAST - (1 << 40) + 1


def words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like the bytes."""
    every = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    return np.ascontiguousarray(every[at]).view(">u8").ravel().astype(np.uint64)


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor, first window, last window."""
    if len(data) < LENGTH:
        none = np.empty(0, dtype=np.int64)
        return none, none, none
    every = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    w = np.ascontiguousarray(every).view(np.uint64).ravel()
    n = len(data) - GRAM + 1
    h = w[:n] * np.uint64(0x9E3779B97F4A7C15) + w[8 : n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    h += w[GRAM - 8 : n + GRAM - 8] * np.uint64(0x165667B19E3779F9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    span, wide = 1, LENGTH - GRAM + 1
    while 2 * span <= wide:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    h = np.minimum(h[: len(h) - (wide - span)], h[wide - span :])
    first = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    return (h[first] & ANCHOR).view(np.int64), first, np.r_[first[1:], len(h)] - 1


def blocks_of(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in blocks that share 49 bytes, so no window is cut."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    for at in range(0, max(1, len(data) - LENGTH + 1), BLOCK):
        yield at, data[at : at + BLOCK + LENGTH - 1]


def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct anchors of every document."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.iloc[at : at + 500]
            found = [np.unique(np.concatenate([anchor_runs(b)[0] for _, b in blocks_of(t)])) for t in part["text"]]
            docs = np.repeat(part["doc"].to_numpy(), [len(f) for f in found])
            yield pd.DataFrame({"anchor": np.concatenate(found), "doc": docs})


def keep_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by anchor and document, those whose anchor has several documents."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        same = (rows["anchor"].to_numpy()[1:] == rows["anchor"].to_numpy()[:-1]) if len(rows) else np.empty(0, dtype=bool)
        keep = np.r_[False, same] | np.r_[same, False]
        if held is not None and len(rows):
            keep[0] = len(same) > 0 and same[0] and not held["sent"].iloc[0]
        if len(rows):
            yield rows.loc[keep, ["anchor", "doc"]]
            held = rows.iloc[-1:].assign(sent=bool(keep[-1]) or (held is not None and len(rows) == 1 and held["sent"].iloc[0]))


def string_rows(parts: list[tuple], data: list[bytes]) -> pd.DataFrame:
    """Strings with their anchors, documents, rows and positions."""
    return pd.DataFrame(dict(zip(("anchor", "doc", "row", "at"), map(np.concatenate, zip(*parts))))).assign(data=data)


def cut_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The string around every shared anchor of a document."""
    for batch in batches:
        parts, data = [], []
        for text, doc, row, anchors in zip(batch["text"], batch["doc"], batch["row"], batch["anchors"]):
            wanted = np.sort(anchors)
            for at, block in blocks_of(text):
                anchor, first, last = anchor_runs(block)
                place = np.minimum(np.searchsorted(wanted, anchor), len(wanted) - 1)
                hits = np.flatnonzero(wanted[place] == anchor)
                begin, end, raw = first[hits], last[hits] + LENGTH, block.tobytes()
                parts.append((anchor[hits], np.full(len(hits), doc), np.full(len(hits), row), at + begin))
                data.extend(raw[i:j] for i, j in zip(begin.tolist(), end.tolist()))
            if len(data) >= 50_000:
                yield string_rows(parts, data)
                parts, data = [], []
        if data:
            yield string_rows(parts, data)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes of a byte array in order of their first 56 bytes, by induced sorting.

    The array must end with 64 zero bytes.
    """
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    turn = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    # a seed's rank is the place of the first seed equal to it so far; only tied seeds are compared further
    rank, tied = np.zeros(len(seeds), dtype=np.int64), np.arange(len(seeds))
    for depth in range(0, 56, 8):
        if len(tied) == 0:
            break
        word = words_at(text, np.minimum(seeds[tied] + depth, n - 8))
        order = np.argsort(word)
        within = np.empty(len(tied), dtype=np.int64)
        within[order] = np.cumsum(np.r_[False, word[order][1:] != word[order][:-1]])
        both = rank[tied] << 32 | within
        order = np.argsort(both)
        both, place = both[order], np.arange(len(tied))
        group, head = both >> 32, np.r_[True, both[1:] != both[:-1]]
        group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], place, 0))
        rank[tied[order]] = group + np.maximum.accumulate(np.where(head, place, 0)) - group_start
        tied = tied[order[~(head & np.r_[head[1:], True])]]
    seeds = seeds[np.argsort(rank, kind="stable")]
    end = np.cumsum(np.bincount(text, minlength=256))
    start = end - np.bincount(text, minlength=256)
    array = np.full(n, -1, dtype=np.int64)

    def induce(found: np.ndarray, here: int, free: np.ndarray, kind: bool) -> np.ndarray:
        """Place the predecessors of sorted suffixes; return those in the same bucket."""
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        char = text[before]
        order = np.argsort(char, kind="stable")
        before, char = before[order], char[order]
        n_of = np.bincount(char, minlength=256)
        nth = np.arange(len(char)) - (np.cumsum(n_of) - n_of)[char]
        array[free[char] - 1 - nth if kind else free[char] + nth] = before
        free += -n_of if kind else n_of
        return before[char == here]

    by_char = np.split(seeds[np.argsort(text[seeds], kind="stable")], np.cumsum(np.bincount(text[seeds], minlength=256))[:-1])
    free = start.copy()
    array[free[0] if text[-1] == 0 else free[text[-1]]] = n - 1
    free[text[-1]] += 1
    present = np.flatnonzero(end > start).tolist()
    for c in present:
        wave = array[start[c] : free[c]].copy()
        while len(wave):
            wave = induce(wave, c, free, False)
        induce(by_char[c], c, free, False)
    larger_end, free = free, end.copy()
    for c in reversed(present):
        wave = array[free[c] : end[c]][::-1].copy()
        while len(wave):
            wave = induce(wave, c, free, True)
        induce(array[start[c] : larger_end[c]][::-1], c, free, True)
    return array


def first_documents(strings: list[bytes], first: np.ndarray) -> np.ndarray:
    """For each window, string after string, the smallest document with an equal window.

    ``first`` has the smallest document of each string.
    """
    sizes = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\0".join(strings) + bytes(64), dtype=np.uint8)
    begin = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - LENGTH + 1
    valid = np.zeros(len(text), dtype=bool)
    place = np.repeat(begin - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    valid[place] = True
    order = suffix_array(text)
    order = order[valid[order]]
    prefix = np.ones(len(order), dtype=bool)
    for depth in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        word = words_at(text, order + depth)
        prefix[1:] &= word[1:] == word[:-1]
    prefix[:1] = False
    doc = np.zeros(len(text), dtype=np.int64)
    doc[place] = np.repeat(first, windows)
    heads = np.flatnonzero(~prefix)
    least = np.minimum.reduceat(doc[order], heads)
    doc[order] = np.repeat(least, np.diff(np.r_[heads, len(order)]))
    return doc[place]


def shard_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Removed byte ranges of the strings of whole anchors."""
    string, distinct = pd.factorize(rows["data"])
    doc, row, at = (rows[c].to_numpy() for c in ("doc", "row", "at"))
    rank = np.minimum(doc, NO_ID)
    first = np.full(len(distinct), LAST)
    np.minimum.at(first, string, rank)
    anchor = np.empty(len(distinct), dtype=np.int64)
    anchor[string] = rows["anchor"].to_numpy()
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    alone = size[group] == 1
    length = np.array([len(d) for d in distinct])
    whole = alone[string] & (rank > first[string])
    out = [(doc[whole], row[whole], at[whole], at[whole] + length[string[whole]])]
    mixed = np.flatnonzero(~alone)
    if len(mixed):
        windows = length - LENGTH + 1
        offset = np.zeros(len(distinct), dtype=np.int64)
        offset[mixed] = np.cumsum(windows[mixed]) - windows[mixed]
        firsts = first_documents([distinct[i] for i in mixed], first[mixed])
        rest = np.flatnonzero(~alone[string])
        for part in np.array_split(rest, len(rest) // SHARD_ROWS + 1):
            n = windows[string[part]]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            gone = firsts[np.repeat(offset[string[part]], n) + nth] < np.repeat(rank[part], n)
            joined = gone[1:] & gone[:-1] & (nth[1:] > 0)
            begin, last = np.flatnonzero(gone & ~np.r_[False, joined]), np.flatnonzero(gone & ~np.r_[joined, False])
            of = np.repeat(part, n)[begin]
            out.append((doc[of], row[of], at[of] + nth[begin], at[of] + nth[last] + LENGTH))
    return pd.DataFrame(dict(zip(("doc", "row", "start", "end"), map(np.concatenate, zip(*out)))))


def find_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Removed ranges of a partition sorted by anchor, shard by shard."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= SHARD_ROWS:
            rows = pd.concat(waiting)
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), rows["anchor"].iloc[-1]))
            if cut:
                yield shard_spans(rows.iloc[:cut])
            waiting, held = [rows.iloc[cut:]], 0
    if waiting and len(rows := pd.concat(waiting)):
        yield shard_spans(rows)


def without_spans(text: Column, spans: Column) -> Column:
    """``struct<kept, n_removed, n_spans>``: the bytes left, those removed, and their maximal runs."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            out = []
            for body, start, end in zip(texts, starts, ends):
                raw = (body or "").encode("utf-8", "surrogatepass")
                if start is None or not len(start):
                    out.append((raw, 0, 0))
                    continue
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                begin, stop = start[new].tolist(), reach[np.r_[new[1:] - 1, len(reach) - 1]].tolist()
                kept = b"".join(raw[i:j] for i, j in zip([0, *stop], [*begin, len(raw)]))
                out.append((kept, len(raw) - len(kept), len(new)))
            yield pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return cut(text, spans["start"], spans["end"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``(key, n_bytes, kept, n_removed, n_spans)`` after removing repeats.

    All joins match the same rows by document, so Spark shuffles the texts once.
    """
    body = F.coalesce(text, F.lit(""))
    unnamed = F.xxhash64(body).bitwiseAND(F.lit(LAST - NO_ID)) + F.lit(NO_ID)
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), unnamed).alias("doc"),
        F.xxhash64(body).alias("row"), body.alias("text"),
    )
    firsts = rows.groupBy(F.sha2("text", 256), "row").agg(F.min("doc").alias("doc"))
    firsts = firsts.groupBy("doc").agg(F.sort_array(F.collect_set("row")).alias("new"))
    number = F.array_position("new", F.col("row"))
    fresh = rows.join(firsts, "doc").where(number > 0).withColumn("row", number).drop("new")
    anchors = fresh.mapInPandas(find_anchors, "anchor long, doc long")
    dealt = anchors.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInPandas(keep_shared, "anchor long, doc long")
    shared = dealt.groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    strings = fresh.join(shared, "doc").mapInPandas(cut_strings, "anchor long, doc long, row long, at long, data binary")
    spans = strings.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(find_spans, "doc long, row long, start long, end long")
    found = spans.groupBy("doc").agg(F.collect_set(F.struct("row", "start", "end")).alias("spans"))
    size = F.octet_length("text").cast("long")
    copied = (F.coalesce(number, F.lit(0)) == 0) & (size >= LENGTH)
    every = F.array(F.struct(F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("start"), size.alias("end")))
    own = F.when(copied, every).otherwise(F.filter("spans", lambda s: s["row"] == number))
    joined = rows.join(firsts, "doc", "left").join(found, "doc", "left").withColumn("spans", own)
    cut = joined.select("key", F.octet_length("text").cast("long").alias("n_bytes"), without_spans(F.col("text"), F.col("spans")).alias("c"))
    return cut.select(F.col("key").alias(key), "n_bytes", "c.kept", "c.n_removed", "c.n_spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    rows = without_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
