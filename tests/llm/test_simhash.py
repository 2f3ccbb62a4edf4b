import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash
from starmart.llm.graph import components


def brute_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values):
    """The smallest position reachable over links of at most four bits."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if ((x ^ y) % 2**64).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def signed(x):
    return x - 2**64 if x >= 2**63 else x


def test_fingerprints_match_brute_force(spark):
    texts = [None, "", " \n", "One", "a b c", "A b c d", "É é b c d e", "a\x0bb\x0cc\td e", "x " * 300, "a b c d e f"]
    texts.append(" ".join(f"w{i * i % 991}" for i in range(70_000)))
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").withColumn("f", simhash.fingerprints("t"))
    for r in df.collect():
        assert r.f % 2**64 == brute_fingerprint(texts[r.i]), texts[r.i][:50]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    values = [0, 0, 15, 2**63, 2**64 - 1]
    for _ in range(30):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 3, 40])):
            x = seed
            for b in rng.sample(range(64), rng.randint(0, 6)):
                x ^= 1 << b
            values.append(x)
    df = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "member long, value long")
    got = {r.member: r.component for r in simhash.groups(df).collect()}
    assert [got[i] for i in range(len(values))] == brute_groups([signed(v) for v in values])
    assert simhash.groups(df.limit(0)).count() == 0


def test_links_survive_batches_that_cut_a_bucket():
    rng = np.random.default_rng(1)
    import pandas as pd

    rows = pd.DataFrame({"bucket": np.sort(rng.integers(0, 9, 400)), "value": rng.integers(0, 2**9, 400)})
    rows["visits"] = rng.random(400) < 0.3
    rows = rows.sort_values(["bucket", "visits"])
    whole = pd.concat(simhash.links_of(iter([rows])))
    cut = pd.concat(simhash.links_of(iter([rows.iloc[i : i + 7] for i in range(0, 400, 7)])))
    pairs = lambda x: sorted(set(zip(x["a"], x["b"])))
    assert pairs(whole) == pairs(cut) and pairs(whole)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(200, 260)}, 7: 7}


def test_one_document_of_each_group_stays(spark):
    body = " ".join(f"word{i}" for i in range(400))
    rows = [(3, body, "x"), (1, body, "y"), (1, body, "y"), (2, body + " end", "z"), (4, "other text of a few words", None), (None, None, None), (None, "", None), (5, "", "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, value string")
    out = simhash.one_of_each_group(table)
    assert out.columns == table.columns
    kept = sorted((r.doc_id or 0, r.text or "") for r in out.collect())
    assert kept == [(0, ""), (1, body), (4, rows[4][1])]
