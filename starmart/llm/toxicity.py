"""Toxicity scores from a small bidirectional recurrent network with attention.

A text is read in overlapping windows of words.  Each word enters as its own vector,
if it was common enough in training, beside the mean vector of the letter runs it holds.
Gated recurrent units run over a window in both directions; attention weighs their
states, and a logistic unit scores the window.  A text scores as its worst window.

Training runs in numpy, in one task, on a bounded sample of labelled documents, ``SAMPLE`` at most,
drawn by hash.  Scoring covers every window of every text.

Defined cases: a text that is null or has no word is one empty window, so it gets
the score of no evidence; a short text is one short window; repeated rows score
alike; without any label all scores are 0; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

#: Words of a window, and from one window to the next.
LENGTH, STRIDE = 32, 16

#: Size of word and letter vectors, and of the state in each direction.
VECTOR, STATE = 8, 8

#: Labelled documents and windows of each that training uses at most.
SAMPLE, WINDOWS_EACH = 12_000, 6

#: Words with a vector of their own, and how many training windows must hold them.
VOCABULARY, LEAST_WINDOWS = 20_000, 20

#: Letters read together within a word, and the vectors that all such runs share.
RUNS, RUN_VECTORS = (3, 5), 1 << 14

STEPS, BATCH, RATE = 240, 512, 0.01

#: Share of the steps before toxic windows are chosen, and steps between choices.
FIRST_PART, CHOOSE_EVERY = 0.3, 20

#: Words whose inputs a task remembers, and words that it scores at a time.
REMEMBERED, BLOCK = 200_000, 150_000

#: Windows that go through the network together.
AT_ONCE = 8192

words_of = re.compile(r"[^\W_]+").findall


def words(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case."""
    return words_of((text or "").lower())


def window_starts(n: int) -> range | list[int]:
    """Where the windows of ``n`` words start; the last one ends with the text."""
    return [*range(0, n - LENGTH, STRIDE), n - LENGTH] if n > LENGTH else [0]


def letter_runs(distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the letter runs of all words, and how many each word has."""
    width = max(RUNS)
    points = np.frombuffer("".join(f"^{w}$".ljust(width) for w in distinct).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    size = np.fromiter((max(len(w) + 2, width) for w in distinct), np.int64, len(distinct))
    owner = np.repeat(np.arange(len(distinct)), size)
    numbers, owners = [], []
    for n in RUNS:
        inside = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
        mixed = np.full(len(inside), n, dtype=np.uint32)
        for i in range(n):
            mixed = (mixed ^ points[inside + i]) * np.uint32(2654435761)
            mixed ^= mixed >> np.uint32(15)
        numbers.append(mixed % np.uint32(RUN_VECTORS))
        owners.append(owner[inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(numbers)[order].astype(np.int64), np.bincount(np.concatenate(owners), minlength=len(distinct))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights by name, with the number of each word that has its own vector."""

    def __init__(self, vocabulary: list[str], seed: int = 5):
        self.number = {w: i for i, w in enumerate(vocabulary, 1)}
        draw = lambda *shape, by=0.3: np.random.default_rng([seed, len(shape), *shape]).normal(0, by, shape).astype(np.float32)
        self.weights = {
            "word": draw(len(vocabulary) + 1, VECTOR, by=0.1), "letters": draw(RUN_VECTORS, VECTOR, by=0.1),
            "enter": draw(2 * VECTOR, 6 * STATE), "bias": np.zeros(6 * STATE, dtype=np.float32),
            "recur": draw(2, STATE, 3 * STATE), "attend": draw(2 * STATE), "judge": draw(2 * STATE, by=0.2),
            "prior": np.zeros(1, dtype=np.float32),
        }

    def vectors(self, spelling: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Input vectors of words, given as ``spell`` returns them."""
        numbers, runs, size = spelling
        spelled = np.add.reduceat(self.weights["letters"][runs], np.cumsum(size) - size) / size[:, None]
        return np.hstack([self.weights["word"][numbers], spelled]).astype(self.weights["word"].dtype)

    def spell(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word its own number or 0; all their letter runs, and how many each has."""
        return np.fromiter((self.number.get(w, 0) for w in distinct), np.int64, len(distinct)), *letter_runs(distinct)

    def gradients(self, at: np.ndarray, toxic: np.ndarray, spelling: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss of labelled windows, and its slope for every weight.

        Windows are rows of places in ``spelling``, filled up with -1.
        """
        w, n, held = self.weights, len(at), at >= 0
        present, at = np.unique(np.maximum(at, 0), return_inverse=True)
        numbers, runs, size = spelling
        first, size = (np.cumsum(size) - size)[present], size[present]
        runs = runs[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
        numbers, at = numbers[present], at.reshape(n, LENGTH)
        inputs = self.vectors((numbers, runs, size))
        entered = (inputs @ w["enter"] + w["bias"])[at]

        states, saved = np.zeros((n, LENGTH, 2 * STATE), dtype=np.float32), []
        for side, order in enumerate((range(LENGTH), range(LENGTH - 1, -1, -1))):
            h = np.zeros((n, STATE), dtype=np.float32)
            for t in order:
                update, reset, new = np.split(entered[:, t, 3 * STATE * side : 3 * STATE * (side + 1)], 3, axis=1)
                from_update, from_reset, from_new = np.split(h @ w["recur"][side], 3, axis=1)
                update, reset = sigmoid(update + from_update), sigmoid(reset + from_reset)
                new = np.tanh(new + reset * from_new)
                saved.append((side, t, h, update, reset, new, from_new))
                h = np.where(held[:, t, None], new + update * (h - new), h)
                states[:, t, STATE * side : STATE * (side + 1)] = h
        weight = np.where(held, np.exp(states @ w["attend"]), 0)
        weight = weight / np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nts->ns", weight, states)
        score = sigmoid(pooled @ w["judge"] + w["prior"])
        loss = -np.mean(np.log(np.clip(np.where(toxic == 1, score, 1 - score), 1e-7, 1)))

        slope = {name: np.zeros_like(value) for name, value in w.items()}
        error = ((score - toxic) / n).astype(np.float32)
        slope["judge"], slope["prior"] = error @ pooled, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["judge"]
        gain = np.einsum("ns,nts->nt", to_pooled, states)
        to_attention = weight * (gain - (weight * gain).sum(axis=1, keepdims=True))
        slope["attend"] = np.einsum("nt,nts->s", to_attention, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + to_attention[:, :, None] * w["attend"]
        to_entered = np.zeros_like(entered)
        carried, last_side = 0, None
        for side, t, h, update, reset, new, from_new in reversed(saved):
            carried = carried if side == last_side else 0
            last_side = side
            total = to_states[:, t, STATE * side : STATE * (side + 1)] + carried
            live = np.where(held[:, t, None], total, 0)
            to_new = live * (1 - update) * (1 - new**2)
            to_update = live * (h - new) * update * (1 - update)
            to_reset = to_new * from_new * reset * (1 - reset)
            to_entered[:, t, 3 * STATE * side : 3 * STATE * (side + 1)] = np.hstack([to_update, to_reset, to_new])
            back = np.hstack([to_update, to_reset, to_new * reset])
            slope["recur"][side] += h.T @ back
            carried = total - live + live * update + back @ w["recur"][side].T

        to_entered[~held] = 0
        order = np.argsort(at, axis=None, kind="stable")
        begin = np.searchsorted(at.reshape(-1)[order], np.arange(len(present)))
        per_word = np.add.reduceat(to_entered.reshape(-1, 6 * STATE)[order], begin)
        slope["enter"], slope["bias"] = inputs.T @ per_word, per_word.sum(axis=0)
        to_inputs = per_word @ w["enter"].T
        to_runs = np.repeat(to_inputs[:, VECTOR:] / size[:, None], size, axis=0)
        for i in range(VECTOR):
            slope["word"][:, i] = np.bincount(numbers, to_inputs[:, i], len(w["word"]))
            slope["letters"][:, i] = np.bincount(runs, to_runs[:, i], RUN_VECTORS)
        return float(loss), slope


def train(windows: list[list[str]], toxic: np.ndarray, text: np.ndarray, steps: int | None = None) -> Network:
    """Fit a network to the windows of labelled texts with Adam.

    A toxic text may be so in one place only.  After a first part of the steps, only
    the window of it that scores highest still counts as toxic; its others are left out.
    """
    steps = STEPS if steps is None else steps
    seen = Counter(chain.from_iterable(map(set, windows)))
    network = Network(sorted(w for w, n in seen.most_common(VOCABULARY) if n >= LEAST_WINDOWS))
    share = np.clip(toxic.mean(), 0.001, 0.999)
    network.weights["prior"][:] = np.log(share / (1 - share))
    distinct = sorted(seen)
    place, spelling = {w: i for i, w in enumerate(distinct)}, network.spell(distinct) if distinct else None
    at = np.full((len(windows), LENGTH), -1)
    for row, found in zip(at, windows):
        row[: len(found)] = [place[w] for w in found]
    usable = np.flatnonzero(at[:, 0] >= 0)
    picked_from = usable
    mean, spread = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    rng = np.random.default_rng(11)
    for step in range(1, steps + 1 if len(usable) else 1):
        if step > steps * FIRST_PART and step % CHOOSE_EVERY == 0:
            suspect = usable[toxic[usable] == 1]
            scores = Scorer(network).score([windows[i] for i in suspect])
            suspect = suspect[np.lexsort((-scores, text[suspect]))]
            best = suspect[np.r_[True, np.diff(text[suspect]) != 0][: len(suspect)]]
            picked_from = np.concatenate([best, usable[toxic[usable] != 1]])
        rows = rng.choice(picked_from, min(BATCH, len(picked_from)), replace=False)
        _, slope = network.gradients(at[rows], toxic[rows], spelling)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, value in network.weights.items():
            mean[name] += 0.1 * (slope[name] - mean[name])
            spread[name] += 0.01 * (slope[name] ** 2 - spread[name])
            value -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
    return network


class Scorer:
    """Scores whole texts, remembering what common words put into the network."""

    def __init__(self, network: Network):
        self.network, w = network, network.weights
        # halved inputs of both gates turn their sigmoid into a plain tanh
        half = np.repeat(np.array([0.5, 0.5, 1.0], dtype=np.float32), STATE)
        self.enter, self.bias = w["enter"] * np.tile(half, 2), w["bias"] * np.tile(half, 2)
        self.recur = [np.split(w["recur"][side] * 0.5, 3, axis=1) for side in (0, 1)]
        self.heads = [np.stack([w["attend"], w["judge"]], axis=1)[STATE * side : STATE * (side + 1)] for side in (0, 1)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.inputs = [np.empty((0, STATE), dtype=np.float32)] * 6

    def learn(self, needed: set[str]) -> None:
        """Work out the inputs of words met for the first time."""
        if len(self.known.keys() | needed) > REMEMBERED:
            self.forget()
        new = sorted(needed - self.known.keys())
        if not new:
            return
        entered = self.network.vectors(self.network.spell(new)) @ self.enter + self.bias
        self.inputs = [np.vstack(both) for both in zip(self.inputs, np.split(entered, 6, axis=1))]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def window_scores(self, at: np.ndarray) -> np.ndarray:
        """Scores of windows, given as one row of word numbers for each place in them."""
        n = at.shape[1]
        heads = np.zeros((len(at), n, 2), dtype=np.float32)
        for side in (0, 1):
            update_in, reset_in, new_in = self.inputs[3 * side : 3 * side + 3]
            to_update, to_reset, to_new = self.recur[side]
            h = np.zeros((n, STATE), dtype=np.float32)
            for t in range(len(at)) if side == 0 else range(len(at) - 1, -1, -1):
                update = np.tanh(update_in[at[t]] + h @ to_update)
                reset = np.tanh(reset_in[at[t]] + h @ to_reset)
                reset += 1
                reset *= h @ to_new
                reset += new_in[at[t]]
                new = np.tanh(reset, out=reset)
                h -= new
                update += 1
                update *= 0.5
                h *= update
                h += new
                heads[t] += h @ self.heads[side]
        weight = np.exp(heads[:, :, 0])
        pooled = (weight * heads[:, :, 1]).sum(axis=0) / np.maximum(weight.sum(axis=0), 1e-9)
        return sigmoid(pooled + self.network.weights["prior"])

    def score(self, texts: list[list[str]]) -> np.ndarray:
        """The highest window score of each text, given as words."""
        self.learn(set(chain.from_iterable(texts)))
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64, int(size.sum()))
        first, out = np.cumsum(size) - size, np.zeros(len(texts))
        long = np.flatnonzero(size >= LENGTH)
        if len(long):
            starts = [window_starts(n) for n in size[long].tolist()]
            count = np.fromiter(map(len, starts), np.int64, len(starts))
            begin = np.repeat(first[long], count) + np.fromiter(chain.from_iterable(starts), np.int64, int(count.sum()))
            scores = [self.window_scores(numbers[begin[i : i + AT_ONCE] + np.arange(LENGTH)[:, None]]) for i in range(0, len(begin), AT_ONCE)]
            out[long] = np.maximum.reduceat(np.concatenate(scores), np.cumsum(count) - count)
        for length in np.unique(size[size < LENGTH]).tolist():
            rows = np.flatnonzero(size == length)
            out[rows] = self.window_scores(numbers[first[rows] + np.arange(length)[:, None]])
        return out


def labelled_windows(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``(text, window, toxic)`` of at most ``SAMPLE`` documents, spread over each text.

    The keys drawn have a fixed bound, so they are broadcast and no text is shuffled.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, body, toxic in zip(batch["row"], batch["text"], batch["toxic"]):
                found = words(body)
                starts = window_starts(len(found))
                for i in range(min(len(starts), WINDOWS_EACH)):
                    start = starts[i * len(starts) // min(len(starts), WINDOWS_EACH)]
                    out.append((row, " ".join(found[start : start + LENGTH]), toxic))
            if out:
                yield pd.DataFrame(out, columns=["text", "window", "toxic"])

    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.max(label).alias("toxic"))
    drawn = known.orderBy(F.xxhash64("_k"), "_k").limit(SAMPLE)
    rows = docs.select(F.col(key).alias("_k"), F.col(text).alias("text")).join(F.broadcast(drawn), "_k")
    rows = rows.select(F.xxhash64("_k").alias("row"), "text", F.col("toxic").cast("int").alias("toxic"))
    return rows.mapInPandas(cut, "text long, window string, toxic int")


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Network | None:
    """A network trained on labelled documents; nothing if there are none.

    One task trains on the sample, whose size is bounded, with the single thread that
    Spark allots it.
    """

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := list(batches):
            sample = pd.concat(parts).sort_values(["text", "window", "toxic"], ignore_index=True)
            network = train([w.split() for w in sample["window"]], sample["toxic"].to_numpy(), sample["text"].to_numpy())
            yield pd.DataFrame({"network": [pickle.dumps(network)]})

    trained = labelled_windows(docs, labels, key, text, label).repartition(1).mapInPandas(fit, "network binary").collect()
    return pickle.loads(trained[0]["network"]) if trained else None


def toxicity(text: Column, network: Network | None) -> Column:
    """The score of every whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network) if network else None
        for batch in batches:
            scores, part, held = [np.empty(0)], [], 0
            for body in batch if scorer else ():
                part.append(words(body))
                held += len(part[-1])
                if held >= BLOCK:
                    scores.append(scorer.score(part))
                    part, held = [], 0
            if part:
                scores.append(scorer.score(part))
            yield pd.Series(np.concatenate(scores) if scorer else np.zeros(len(batch)))

    return judge(text)


def held_out(key: Column) -> Column:
    """A fifth of all rows, by key, that training leaves for measuring."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    network = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), network).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
