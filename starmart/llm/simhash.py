"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has one bit for each bit position of its shingle
hashes: 1 if more than half of them have it.  Documents whose fingerprints
differ in few bits are linked, and linked documents form a group.

Two fingerprints within ``DISTANCE`` bits must nearly agree in one of a few
segments.  So each fingerprint is filed under its segments, looks up the small
Hamming ball around each of them, and every match is verified on all 64 bits.
Equal fingerprints are merged before that, and a bucket reports links that span
its members rather than all pairs, so large groups of copies stay linear.

Defined cases: a text without words, null included, has fingerprint zero and is
linked like any other; a text of fewer words than a shingle is one shingle;
repeated rows share a group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.llm.graph import components
from starmart.llm.tables import possibly_in, read_table, stored

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4

#: Segment widths in bits, from the highest bit, and the ball searched in each.
#: If all three are exceeded, the distance is at least 2 + 2 + 1 = 5.
SEGMENTS = ((21, 1), (21, 1), (22, 0))

#: Buckets with more filed fingerprints than this are spanned one by one.
SMALL_BUCKET = 8


def fingerprint(text: str | None) -> int:
    """The signed 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints of a column of texts."""
    for batch in texts:
        yield pd.Series([fingerprint(t) for t in batch], dtype="int64")


def probes(value: Column) -> Column:
    """Where a fingerprint is filed and looks: ``array<struct<bucket, visits>>``.

    Of two segments that differ in one bit, only the one with the bit set looks
    for the other, with that bit cleared.
    """

    def places(segment: Column, number: int, width: int, radius: int) -> Column:
        place = lambda s, visits: F.struct(
            s.bitwiseOR(F.lit(number << 32)).alias("bucket"), F.lit(visits).alias("visits")
        )
        own = F.array(place(segment, False))
        if not radius:
            return own
        bits = F.filter(F.array(*(F.lit(1 << b) for b in range(width))), lambda b: segment.bitwiseAND(b) != 0)
        return F.concat(own, F.transform(bits, lambda b: place(segment.bitwiseXOR(b), True)))

    every, below = [], 64
    for number, (width, radius) in enumerate(SEGMENTS):
        below -= width
        segment = F.shiftrightunsigned(value, below).bitwiseAND(F.lit((1 << width) - 1))
        every.append(places(segment, number, width, radius))
    return F.concat(*every)


def spanning_links(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``DISTANCE`` that join all values such links can join."""
    left, new, old = np.unique(values), [], []
    todo: list[int] = []
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
        value = todo.pop()
        near = np.bitwise_count((left ^ value).view(np.uint64)) <= DISTANCE
        if near.any():
            found, left = left[near], left[~near]
            new.append(found)
            old.append(np.full(len(found), value))
            todo.extend(found)
    none = np.empty(0, dtype=np.int64)
    return (np.concatenate(new), np.concatenate(old)) if new else (none, none)


def bucket_links(bucket: np.ndarray, visits: np.ndarray, value: np.ndarray) -> pd.DataFrame:
    """Verified links within whole buckets, whose rows are sorted by bucket, filed ones first."""
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, dtype=np.int64)
    size = np.diff(np.r_[start, len(bucket)])
    filed = np.add.reduceat((~visits).astype(np.int64), start) if len(start) else size
    a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    small = (filed <= SMALL_BUCKET) & (filed > 0) & (size > 1)
    for k in range(SMALL_BUCKET):
        at, n = start[small & (filed > k)] + k, size[small & (filed > k)] - k - 1
        host = np.repeat(at, n)
        guest = host + 1 + np.arange(len(host)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count((value[host] ^ value[guest]).view(np.uint64)) <= DISTANCE
        a.append(value[host[near]])
        b.append(value[guest[near]])
    for i in np.flatnonzero(filed > SMALL_BUCKET):
        x, y = spanning_links(value[start[i] : start[i] + size[i]])
        a.append(x)
        b.append(y)
    a, b = np.concatenate(a), np.concatenate(b)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def links_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of a sorted partition; a bucket cut by a batch waits for its rest."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch) and batch["bucket"].iloc[-1] != (waiting or [batch])[0]["bucket"].iloc[0]:
            rows = pd.concat([*waiting, batch])
            cut = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iloc[-1]))
            waiting, rows = [rows.iloc[cut:]], rows.iloc[:cut]
            yield bucket_links(*(rows[c].to_numpy() for c in ("bucket", "visits", "value")))
        elif len(batch):
            waiting.append(batch)
    if waiting:
        rows = pd.concat(waiting)
        yield bucket_links(*(rows[c].to_numpy() for c in ("bucket", "visits", "value")))


def linked(values: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``value`` within ``DISTANCE`` bits."""
    filed = values.select("value", F.explode(probes(F.col("value"))).alias("p")).select("p.bucket", "p.visits", "value")
    dealt = filed.repartition("bucket").sortWithinPartitions("bucket", "visits")
    return dealt.mapInPandas(links_of, "a long, b long")


def groups(marks: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``member`` of the group, to ``(member, value)`` rows.

    Members may be of any type with an order; ``value`` is a fingerprint.
    """
    marks = stored(marks.select("member", "value"), "fingerprints")
    firsts = stored(marks.groupBy("value").agg(F.min("member").alias("first")), "distinct-fingerprints")
    roots = components(linked(firsts)).select(F.col("node").alias("value"), F.col("component").alias("root"))
    rooted = firsts.join(roots, "value", "left").withColumn("root", F.coalesce("root", "value"))
    rooted = stored(rooted, "rooted-fingerprints")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component")), "groups")
    named = stored(rooted.join(smallest, "root").select("value", "component"), "named-fingerprints")
    return marks.join(named, "value").select("member", "value", "component")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    rows = groups(docs.select(F.col("doc_id").alias("member"), fingerprints("text").alias("value")))
    return rows.select(
        F.col("member").alias("doc_id"),
        F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest key of each group, once.

    Rows are matched by key and text hash, so keys may repeat or be null.  Only
    rows that may have to go are shuffled with their texts.
    """
    mark = F.struct(F.col(key).alias("k"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("h"))
    marked = groups(docs.select(mark.alias("member"), fingerprints(text).alias("value")))
    marked = stored(marked.groupBy("member", "component").agg(F.count("*").alias("_copies")), "marked-documents")
    is_first = F.col("member") == F.col("component")
    troubled = marked.where(~is_first | (F.col("_copies") > 1)).select(F.xxhash64("member"))
    rows = docs.withColumn("_member", mark)
    suspect = possibly_in(F.xxhash64("_member"), troubled)
    kept = marked.where(is_first).select(F.col("member").alias("_member"), "_copies")
    checked = rows.where(suspect).join(kept, "_member")
    again = checked.where("_copies > 1").dropDuplicates(["_member"])
    once = checked.where("_copies = 1").unionByName(again).select(*docs.columns)
    return rows.where(~suspect).select(*docs.columns).unionByName(once)
