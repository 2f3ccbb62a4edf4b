import random

import numpy as np

from starmart.llm import repeats


def brute_force(rows):
    """Kept bytes, removed bytes and runs of each row, window by window."""
    first, out = {}, []
    data = [(repeats.LAST if d is None else d, (t or "").encode()) for d, t in rows]
    for doc, raw in data:
        for i in range(len(raw) - 49):
            first[raw[i : i + 50]] = min(first.get(raw[i : i + 50], doc), doc)
    for (doc, raw), (key, _) in zip(data, rows):
        gone = [False] * len(raw)
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < doc:
                gone[i : i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(raw), kept, sum(gone), runs))
    return out


def made_up_rows(seed, n=60):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the ", "ing", "é", "er ", "a", "\n", "\0", "xyz "])
    passages = ["".join(word() for _ in range(rng.randint(20, 60))) for _ in range(8)] + ["ab" * 60, "-" * 130]
    rows = []
    for i in range(n):
        parts = ["".join(word() for _ in range(rng.randint(0, 80))) if rng.random() < 0.6 else rng.choice(passages)[rng.randint(0, 5) :] for _ in range(rng.randint(0, 6))]
        rows.append((rng.choice([i, i, i, 3, None]), "".join(parts) if rng.random() < 0.95 else None))
    return rows + [rows[5], rows[6], (100, rows[7][1])]


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(4)
    for alphabet in (2, 3, 250):
        text = np.r_[rng.integers(0, alphabet, 400), np.zeros(64, dtype=int)].astype(np.uint8)
        order = repeats.suffix_array(text)
        raw = text.tobytes()
        assert sorted(order.tolist()) == list(range(len(text)))
        prefixes = [raw[i : i + 50].ljust(50, b"\0") for i in order.tolist()]
        assert prefixes == sorted(prefixes)


def test_removal_matches_brute_force(spark, monkeypatch):
    for seed in range(3):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_bytes int")
        got = [(r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()]
        order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
        assert sorted(got, key=order) == sorted(brute_force(rows), key=order)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_long_texts_in_blocks(monkeypatch):
    import pandas as pd

    rng = random.Random(8)
    text = "".join(rng.choice("abcd ") for _ in range(3000))
    whole = set(np.concatenate([repeats.anchor_runs(b)[0] for _, b in repeats.blocks_of(text)]).tolist())
    monkeypatch.setattr(repeats, "BLOCK", 77)
    assert {a for part in repeats.find_anchors([pd.DataFrame({"doc": [1], "text": [text]})]) for a in part["anchor"]} == whole


def test_rows_of_a_shard_in_parts(monkeypatch):
    import pandas as pd

    rows = [(i, t or "") for i, (_, t) in enumerate(made_up_rows(5))]
    anchors = [np.unique(np.concatenate([repeats.anchor_runs(b)[0] for _, b in repeats.blocks_of(t)])) for _, t in rows]
    docs = pd.DataFrame({"text": [t for _, t in rows], "doc": [i for i, _ in rows], "row": 1, "anchors": anchors})
    strings = pd.concat(repeats.cut_strings([docs[docs["anchors"].map(len) > 0]])).sort_values("anchor", kind="stable")
    whole = repeats.shard_spans(strings)
    monkeypatch.setattr(repeats, "SHARD_ROWS", 7)
    parts = repeats.shard_spans(strings)
    assert len(whole) > 50
    pd.testing.assert_frame_equal(whole, parts)


def test_suffix_sorting_compares_only_tied_seeds_further(monkeypatch):
    rng = np.random.default_rng(5)
    body = rng.integers(1, 255, 20_000).astype(np.uint8)
    text = np.concatenate([body, body[:300], np.zeros(64, dtype=np.uint8)])
    compared, words_at = [], repeats.words_at
    monkeypatch.setattr(repeats, "words_at", lambda data, at: compared.append(len(at)) or words_at(data, at))
    order = repeats.suffix_array(text)
    assert sum(compared) < 2 * compared[0]
    raw = text.tobytes()
    starts = [raw[i : i + 56] for i in order.tolist() if i < len(raw) - 64]
    assert starts == sorted(starts)
