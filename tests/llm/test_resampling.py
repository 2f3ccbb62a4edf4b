import hashlib
import math
import re
import zlib

import numpy as np

from starmart.llm import resampling as R

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def brute(docs, target):
    """The same result by hashing every run on its own."""
    bucket = lambda f: zlib.crc32(f.encode()) % R.BUCKETS
    s, t = ([0] * R.BUCKETS for _ in range(2))
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            for f in runs(text)[1]:
                counts[bucket(f)] += 1
    n_s, n_t = sum(s) + R.BUCKETS, sum(t) + R.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    rows = []
    for key, text in docs:
        words, found = runs(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None, len(words)])
    enough = sorted((r for r in rows if r[5] >= R.LEAST_WORDS), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[: len(enough) * R.PERCENT // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


def texts():
    rng = np.random.default_rng(3)
    vocabulary = ["Alpha", "beta2", "É", "naïve", "x" * 300, "don't", "a-b", " ", "K", "ß", "7", "_", "日本語"]
    made = [" ".join(rng.choice(vocabulary, rng.integers(0, 60))) for _ in range(40)]
    return [None, "", " \n", "A", "--", "y" * 70_000 + " z", "one\x00two", *made, made[0], made[0]]


def test_equals_hashing_every_run(spark):
    docs = list(enumerate(texts()))
    target = ["alpha beta2", None, "É naïve É", "日本語 7"]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in docs], "doc_id long, text string, weight string").repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    out = R.resampled(frame, wanted, "doc_id").select("key", "n_features", "weight", "score", "rank", "n_words")
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == brute(docs, target)


def test_shifting_equals_appending_zero_bytes():
    lengths = np.array([0, 1, 5, 127, 128, 129, 1000, 70_000])
    crc = np.array([zlib.crc32(b"prefix")] * len(lengths), dtype=np.uint32)
    rest = [b"q" * n for n in lengths]
    whole = np.array([zlib.crc32(b"prefix" + r) for r in rest], dtype=np.uint32)
    assert (whole ^ R.shifted(crc, lengths)).tolist() == [zlib.crc32(r) for r in rest]


def test_repeated_keys_and_empty_tables(spark):
    long = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(1, long)] * 8 + [(None, long)], "doc_id long, text string")
    none = docs.limit(0)
    ranks = [r["rank"] for r in R.resampled(docs, none, "doc_id").collect() if r["rank"]]
    assert sorted(ranks) == [1, 2]
    assert R.resampled(none, docs, "doc_id").count() == 0
