import re
from collections import Counter

from starmart.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    """The measurements, computed word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


# Made-up texts: blank, short, repeated, symbols, non-ASCII white space.
TEXTS = [
    None, "", " \t\n", "one", "a b c", "a b c a b c", "a a a a a", "a a a a",
    "x y z\nx y z\n\n \nx y z", "né à ### *** ünï w", "a b c d a b c e b c d",
    " ".join(f"word{i}" for i in range(60)), " ".join(f"w{i} $$$" for i in range(60)),
    " ".join(f"w{i % 700}" for i in range(5000)), "\x0b\x0ca\x85b\x1cc",
]


def test_measurements_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, n_words string")
    got = quality.ledger(docs).collect()
    assert len(got) == 2 * len(TEXTS)
    for row in got:
        assert tuple(row[m] for m in quality.MEASURES) == brute_force(TEXTS[row.doc_id]), row


def test_policies_and_ablations(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = quality.ledger(docs).cache()
    kept = {r.doc_id for r in rows.where(quality.passes("v1")).collect()}
    assert kept == {11}
    report = {r.rule: r for r in quality.ablations(rows, "v1").collect()}
    assert report["symbols"].n_removed_by_it_alone == 1
    assert {r.n_kept for r in report.values()} == {1}
    without = quality.mask_of(quality.POLICIES["v1"]) & ~quality.mask_of(("symbols",))
    assert rows.where(f"failed_bits & {without} = 0").count() == 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.ledger(docs).count() == 0
    assert quality.ablations(quality.ledger(docs), "v1").count() == 0
