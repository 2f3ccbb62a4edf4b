"""Importance resampling of documents towards a target distribution.

Runs of one and two words are counted in hashed buckets, once over the corpus and
once over the target texts.  A document's weight is the mean gain of its runs, where
a bucket gains with its share of the target and loses with its share of the corpus.
Adding Gumbel noise and keeping the highest scores draws documents in proportion to
their weights, without replacement.

The hash of a run is the CRC of its bytes.  A text is scanned once: only the running
CRC after each word is kept.  The CRC of any run then follows from the two prefixes
that it lies between, since the earlier one, shifted over the run, cancels out.

Defined cases: a text that is null or has no word has no run and weight 0; it is
scored but never drawn; equal scores go to the smaller key; repeated rows are
scored alike and each can be drawn; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, stored
from starmart.operators.keys import global_positions

BUCKETS = 10_000
SEED = 7

#: Documents drawn, in percent of those with enough words.
PERCENT = 25
LEAST_WORDS = 20

#: Bytes that belong to words, in lower case; all others become a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Bytes of text whose words are held at a time, except for longer single texts.
BLOCK = 2_000_000

#: Runs up to this many bytes are shifted over with one table.
SHORT = 128


def one_byte_on(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A CRC register after one more zero byte."""
    return table[crc & 255] ^ (crc >> 8)


@lru_cache(maxsize=1)
def shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Contribution of each register byte after 0 to 127 zero bytes, and after 128, 256, 512, ...

    Shifting is linear over GF(2), so a register's four bytes can be looked up apart.
    """
    byte = np.arange(256, dtype=np.uint32)
    table = byte.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    steps = [np.stack([byte << np.uint32(8 * i) for i in range(4)])]
    for _ in range(SHORT):
        steps.append(one_byte_on(steps[-1], table))
    powers = [steps.pop()]
    while len(powers) < 24:
        powers.append(look_up(powers[-1], powers[-1]))
    return np.stack(steps), powers


def look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Shift registers by the distance that ``table`` stands for."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def shifted(crc: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """CRC values shifted over as many zero bytes as ``distance`` tells."""
    steps, powers = shift_tables()
    flat, at = steps.reshape(-1), (distance % SHORT) * 1024
    out = flat[at + (crc & 255)]
    for i in range(1, 4):
        out ^= flat[at + (256 * i) + (crc >> (8 * i) & 255)]
    far = distance // SHORT
    for power in powers:
        if not far.any():
            break
        odd = np.flatnonzero(far & 1)
        out[odd] = look_up(power, out[odd])
        far = far >> 1
    return out


def run_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and text and bucket of every run of one or two words."""
    ends, lengths, counts = [], [], []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        counts.append(len(words))
        if words:
            ends.append(np.fromiter(accumulate(words, lambda crc, w: crc32(w, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1))
            lengths.append(np.fromiter(map(len, words), np.int64, len(words)))
    n_words = np.array(counts, dtype=np.int64)
    if not ends:
        return n_words, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    owner, length = np.repeat(np.arange(len(texts)), n_words), np.concatenate(lengths)
    before, end = np.concatenate([e[:-1] for e in ends]), np.concatenate([e[1:] for e in ends])
    # the prefix before a word also holds the space in front of it
    start = before ^ np.uint32(0xFFFFFFFF)
    start = one_byte_on(start ^ np.uint32(32), shift_tables()[0][1][0]) ^ np.uint32(0xFFFFFFFF)
    single = end ^ shifted(start, length)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    double = end[pair + 1] ^ shifted(start[pair], length[pair] + 1 + length[pair + 1])
    return n_words, np.concatenate([owner, owner[pair]]), np.concatenate([single, double]).astype(np.int64) % BUCKETS


def blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in parts of limited size."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= BLOCK:
            yield part
            part, held = [], 0
    if part:
        yield part


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Runs in each bucket over all texts; tasks add up first, so one small row set each is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in blocks(batch["text"].tolist()):
                total += np.bincount(run_buckets(part)[2], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[found["bucket"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of a bucket's smoothed shares of target and corpus, in whole thousandths."""
    ratio = (target + 1) * float(corpus.sum() + BUCKETS) / ((corpus + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gains: np.ndarray) -> Column:
    """``struct<n_words, n_features, weight>`` of every whole text."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for part in blocks(batch.tolist()):
                n_words, owner, bucket = run_buckets(part)
                n = np.bincount(owner, minlength=len(part))
                # sums of whole numbers far below 2**53 are exact as doubles
                total = np.bincount(owner, weights=gains[bucket], minlength=len(part)).astype(np.int64)
                parts.append(pd.DataFrame({"n_words": n_words, "n_features": n, "weight": total // np.maximum(n, 1)}))
            yield pd.concat(parts) if parts else pd.DataFrame({"n_words": [], "n_features": [], "weight": []}, dtype="int64")

    return weigh(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, fixed by key and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def resampled(docs: DataFrame, target: DataFrame, key: str, text: str = "text", target_text: str = "text",
              percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every document.

    ``rank`` numbers the drawn documents from the highest score; others have none.
    Only keys and scores are sorted, in parallel ranges, never the texts.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    rows = docs.select(F.col(key).alias("key"), weighed(F.col(text), gains).alias("w")).select("key", "w.*")
    rows = stored(rows.withColumn("score", F.col("weight") + noise(F.col("key"), seed)), "resampling-scores")
    enough = F.col("n_words") >= LEAST_WORDS
    n_drawn = rows.where(enough).count() * percent // 100
    placed = global_positions(rows.where(enough), [F.col("score").desc(), F.col("key").asc()])
    ranked = placed.withColumn("rank", F.when(F.col("_before") < n_drawn, F.col("_before") + 1)).drop("_before")
    return ranked.unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents that resemble the benchmark texts; every document with its score."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    drawn = resampled(docs, benchmark, "doc_id")
    return drawn.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
