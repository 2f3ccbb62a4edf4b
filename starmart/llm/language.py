"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A three-letter window is the
product of its letters' vectors, each rotated by its place; a text is the sum of
its windows; a language is the sum of its training texts at unit length.  A text
gets the language whose profile has the largest cosine with it.

Texts are summed over all their windows.  Profiles are summed in each task
first, so training moves one vector for each language and task.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as
is every text if nothing was learned; equal cosines go to the language first in
alphabetical order; repeated rows are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table

UNKNOWN = "und"

#: Length of every vector.
DIMENSIONS = 512

#: Letters are told apart by code point modulo this prime.
LETTERS = 251

#: Characters summed at a time, which bounds memory for any length of text.
BLOCK = 500_000


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every code point, 0 if it isn't a letter, else its letter number from 1."""
    points = np.arange(sys.maxunicode + 1)
    is_letter = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
    return np.where(is_letter, 1 + points % LETTERS, 0).astype(np.uint8)


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Three tables of letter vectors, rotated for the first, second and third place."""
    base = np.random.default_rng(20).choice(np.array([-1, 1], dtype=np.int8), (LETTERS + 1, DIMENSIONS))
    return np.stack([np.roll(base, 2 - place, axis=1) for place in range(3)])


def _add_windows(out: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> None:
    """Add the window vectors of a run of letters to the rows of their owners."""
    if len(codes) < 3:
        return
    present = np.flatnonzero(np.bincount(codes, minlength=LETTERS + 1))
    short = np.zeros(LETTERS + 1, dtype=np.int64)
    short[present] = np.arange(len(present))
    n, c = len(present), short[codes]
    window = (c[:-2] * n + c[1:-1]) * n + c[2:]
    window, owner = window[owner[:-2] == owner[2:]], owner[2:][owner[:-2] == owner[2:]]
    seen = np.zeros(n**3, dtype=np.int32)
    seen[window] = 1
    distinct = np.flatnonzero(seen)
    seen[distinct] = np.arange(len(distinct))
    first, last = (int(owner[0]), int(owner[-1])) if len(owner) else (0, -1)
    counts = np.bincount((owner - first) * len(distinct) + seen[window], minlength=(last - first + 1) * len(distinct))
    places = (distinct // n**2, distinct // n % n, distinct % n)
    bound = np.prod([letter_vectors()[i][present[p]] for i, p in enumerate(places)], axis=0, dtype=np.int8)
    out[first : last + 1] += counts.reshape(last - first + 1, -1).astype(np.float32) @ bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector at unit length for each text; zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float64)
    codes, owner, held = [], [], 0

    def flush() -> None:
        nonlocal codes, owner, held
        if held:
            _add_windows(out, np.concatenate(codes), np.concatenate(owner))
        codes, owner, held = [], [], 0

    for i, text in enumerate(texts):
        if not text:
            continue
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = letter_codes()[points]
        letters = letters[np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]]
        for at in range(0, max(1, len(letters) - 2), BLOCK):
            part = letters[at : at + BLOCK + 2]
            if held + len(part) > BLOCK:
                flush()
            codes.append(part)
            owner.append(np.full(len(part), i))
            held += len(part)
            if len(letters) > BLOCK:
                flush()
    flush()
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A profile for each value of ``lang`` in the labelled rows.

    What reaches the driver is one vector for each language.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = text_vectors(batch["text"].tolist())
            for name, rows in batch.groupby("lang").indices.items():
                total[name] = total.get(name, 0) + vectors[rows].sum(axis=0)
        for name, vector in total.items():
            yield pd.DataFrame({"lang": name, "place": np.arange(DIMENSIONS), "value": vector})

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    added = labelled.mapInPandas(sums, "lang string, place int, value double").groupBy("lang", "place")
    rows = added.agg(F.sum("value").alias("value")).toPandas().sort_values(["lang", "place"])
    return {name: part["value"].to_numpy() for name, part in rows.groupby("lang")}


def predicted(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` for every whole text."""
    names = sorted(profiles)
    unit = [profiles[n] / (np.linalg.norm(profiles[n]) or 1) for n in names]

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = text_vectors(batch.tolist())
            if not names:
                yield pd.DataFrame({"lang": [UNKNOWN] * len(batch), "score": 0.0})
                continue
            cosines = vectors @ np.array(unit).T
            known = vectors.any(axis=1)
            best = np.array(names, dtype=object)[cosines.argmax(axis=1)]
            score = np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)
            yield pd.DataFrame({"lang": np.where(known, best, UNKNOWN), "score": score})

    return predict(text)


def held_out(key: Column) -> Column:
    """A third of all rows, by key, that training leaves for measuring accuracy."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the rows not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), profiles).alias("p"))
    return rows.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


#: Share of the labelled texts of a length that may score lower than the bar is set
#: from, and the part of their score that still counts as recognised.
LOWEST, LEEWAY = 0.001, 0.5


def size_class(text: Column) -> Column:
    """Texts by length, in doublings; a short text scores lower than a long one."""
    return F.floor(F.log2(F.length(text) + 1)).cast("int")


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep documents with a recognised language.

    Texts without letters go, and those that score clearly below all but the oddest
    labelled texts of their length.  If no row is labelled, no language can be
    recognised, and all other texts stay.
    """
    profiles = learn_profiles(docs, text, lang)
    if not profiles:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    scores = labelled.select(size_class(F.col(text)).alias("size"), predicted(F.col(text), profiles)["score"].alias("score"))
    # one row for each doubling of the length
    bars = {r["size"]: r["bar"] * LEEWAY for r in scores.groupBy("size").agg(F.percentile_approx("score", LOWEST).alias("bar")).collect()}
    bar = F.create_map(*(F.lit(x) for pair in sorted(bars.items()) for x in pair))[size_class(F.col(text))]
    scored = docs.withColumn("_p", predicted(F.col(text), profiles))
    return scored.where((F.col("_p.lang") != UNKNOWN) & (F.col("_p.score") >= F.coalesce(bar, F.lit(min(bars.values()))))).select(*docs.columns)
