import numpy as np
from pyspark.sql import functions as F

from starmart.llm import toxicity as T

# The labels and insults in these texts are made up for the test.
LABELLED = [(["a", "nasty", "word"], 1), (["a", "kind", "word", "é"] * 8, 0), (["nasty"], 1), (["日本"] * 5, 0)]


def test_slopes_equal_finite_differences():
    network = T.Network(["nasty", "word"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    distinct, toxic = sorted({w for words, _ in LABELLED for w in words}), np.array([t for _, t in LABELLED])
    at = np.full((len(LABELLED), T.LENGTH), -1)
    for row, (words, _) in zip(at, LABELLED):
        row[: len(words)] = [distinct.index(w) for w in words]
    _, slope = network.gradients(at, toxic, network.spell(distinct))
    rng = np.random.default_rng(0)
    for name, value in network.weights.items():
        for _ in range(4):
            spot = tuple(rng.integers(0, n) for n in value.shape)
            kept, losses = value[spot], []
            for step in (1e-2, -1e-2):
                value[spot] = kept + step
                losses.append(network.gradients(at, toxic, network.spell(distinct))[0])
            value[spot] = kept
            assert abs((losses[0] - losses[1]) / 2e-2 - slope[name][spot]) < 2e-4, name


def one_by_one(network, text):
    """The score of a text, window by window, without any shortcut."""
    w, found = network.weights, T.words(text)
    sig = lambda x: 1 / (1 + np.exp(-x))
    scores = []
    for start in T.window_starts(len(found)):
        part = found[start : start + T.LENGTH]
        states = np.zeros((len(part), 2 * T.STATE))
        for side in (0, 1):
            h = np.zeros(T.STATE)
            for t in range(len(part)) if side == 0 else reversed(range(len(part))):
                x = network.vectors(network.spell([part[t]]))[0] @ w["enter"] + w["bias"]
                z, r, n = np.split(x[3 * T.STATE * side :][: 3 * T.STATE], 3)
                hz, hr, hn = np.split(h @ w["recur"][side], 3)
                z, r = sig(z + hz), sig(r + hr)
                h = (1 - z) * np.tanh(n + r * hn) + z * h
                states[t, T.STATE * side : T.STATE * (side + 1)] = h
        weight = np.exp(states @ w["attend"])
        scores.append(sig((weight @ states / max(weight.sum(), 1e-9)) @ w["judge"] + w["prior"][0]))
    return max(scores)


def test_scoring_equals_reading_windows_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(T, "REMEMBERED", 40)
    network = T.Network(["nasty", "w3"])
    texts = [None, "", "...", "Nasty", " ".join(f"w{i}" for i in range(32)), " ".join(f"w{i % 50}" for i in range(301)), "é_è " * 40]
    got = np.concatenate([T.Scorer(network).score([T.words(t)]) for t in texts])
    assert np.allclose(got, [one_by_one(network, t) for t in texts], atol=1e-4)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = docs.withColumn("score", T.toxicity(F.col("text"), network)).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in rows], got, atol=1e-4)


def test_held_out_documents_are_judged_right(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = T.toxic_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = rows.where("held_out").select("score", "predicted", "toxic").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    # a twentieth of the toxic labels sit on texts without any insult
    assert toxic["predicted"].mean() > 0.85 and clean["predicted"].mean() < 0.02
    assert rows["score"].between(0, 1).all()


def test_odd_and_unlabelled_tables(spark):
    docs = spark.createDataFrame([(1, "you nasty thing", 5), (1, None, 5), (None, "x", 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 1), (2, 0)], "doc_id long, toxic int")
    assert T.learn_toxicity(docs, labels.limit(0)) is None
    assert docs.select(T.toxicity(F.col("text"), None).alias("s")).agg(F.sum("s")).first()[0] == 0
    network = T.learn_toxicity(docs, labels)
    assert docs.select(T.toxicity(F.col("text"), network).alias("s")).count() == 3
    assert docs.limit(0).select(T.toxicity(F.col("text"), network).alias("s")).count() == 0
