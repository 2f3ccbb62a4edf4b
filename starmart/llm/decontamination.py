"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names (capitalised words within a
sentence) and units after a number become typed placeholders.  Windows of
template words are joined by hash with those of the benchmark.  A document
leaks an item if it holds most of the item's windows, or a long run of them.

Windows with the item's own words always count.  Windows with other values count
if they hold plain words too and fill the placeholders consistently: one value in the item stands for the
same value in the document.  Where a few slots differ from that, only their
windows are left out.  A line break may start a sentence, as after a heading, or
wrap one, so both readings are tried.

Defined cases: a null text has no window; an item of fewer words than a window is one
window of its own words, found anywhere in a text from three words on, and only as a
whole text below that; repeated documents and items are each reported; empty tables give an
empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from starmart.llm.tables import possibly_in, read_table, stored

WINDOW = 5

#: Plain words that a window needs to match with other values, and words that an item
#: needs to be found within a longer text.
LEAST_PLAIN, LEAST_WORDS = 2, 3

#: Share of an item's windows, or windows in a row, that make a leak.
LEAST_SHARE = 0.8
LEAST_RUN = 9

#: Words that count as units after a number.
UNITS = frozenset(
    "% percent cm dollars euros feet ft g grams h hours inches kg km km/h l lb lbs liters litres m meters metres "
    "miles min minutes ml mm mph ounces oz pounds s seconds days weeks months years".split()
)
MARKS = ".,;:!?\"'()[]{}<>|*#$%&~`_-–—…«»¿¡“”‘’/\\=+"

TITLE, ENDS, NUMBER, UNIT = 1, 2, 4, 8
PLACEHOLDERS = {kind: np.uint64(xxhash.xxh64_intdigest(f"<{kind}>") & ~15) for kind in ("name", "number", "unit")}
FACTORS = np.array([xxhash.xxh64_intdigest(str(i)) | 1 for i in range(WINDOW)], dtype=np.uint64)

#: Bits of the map that tells tasks which windows a benchmark may hold.
FILTER_BITS = 1 << 22


class WordCodes(dict):
    """Code of each word: a hash, with its kind in the lowest bits; 0 for a word of marks only."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        bare = word.strip(MARKS)
        unit = word.strip(MARKS.replace("%", "")).lower() in UNITS
        if not bare and not unit:
            code = ENDS if word[-1] in ".!?" else 0
        else:
            code = xxhash.xxh64_intdigest((bare or word).lower()) & ~15 | UNIT * unit
            code |= TITLE * (bare[:1].isupper() and not bare[1:2].isupper()) | NUMBER * any(map(str.isdigit, bare))
            code |= ENDS * (word.rstrip("\"')*#$%&”’")[-1:] in (".", "!", "?", ":"))
        self[word] = code
        return code


CODES = WordCodes()


#: Windows, first words, slots and codes.
Reading = tuple[list[np.ndarray], np.ndarray, list[np.ndarray], np.ndarray]


def template_windows(text: str | None) -> Iterator[tuple[list[np.ndarray], np.ndarray, list[np.ndarray], np.ndarray, list[str]]]:
    """For each reading of a text's line breaks: windows, first words, slots, codes and all words.

    Windows are hashes and slots tell which template words are filled in, both with
    capitalised words at the start of a sentence as plain words and as names.
    """
    words, lines = [], []
    for line in (text or "").splitlines():
        lines.append(len(words))
        words += line.split()
    codes = np.fromiter(map(CODES.__getitem__, words), dtype=np.uint64, count=len(words))
    wrapped = np.r_[True, (codes[:-1] & np.uint64(ENDS)) != 0][: len(codes)]
    broken = wrapped.copy()
    broken[[i for i in lines if i < len(words)]] = True
    first = read_windows(codes, broken)
    yield *first, words
    if (broken & ~wrapped).any():
        other = read_windows(codes, wrapped)
        if not np.array_equal(first[0][0], other[0][0]):
            yield *other, words


def read_windows(codes: np.ndarray, starts: np.ndarray) -> Reading:
    """Windows, first words, slots and own codes of template words, given the words that start a sentence."""
    flag = lambda kind: (codes & np.uint64(kind)) != 0
    real = codes > 15
    starts = np.diff(np.cumsum(starts)[real], prepend=0) > 0
    codes, at = codes[real], np.flatnonzero(real)
    number, after_number = flag(NUMBER), np.r_[False, flag(NUMBER)[:-1]][: len(codes)]
    title, unit = flag(TITLE) & ~number, flag(UNIT) & after_number
    name, opening = title & ~starts, title & starts & ~unit
    own = codes & ~np.uint64(15)
    codes = np.where(number, PLACEHOLDERS["number"], np.where(unit, PLACEHOLDERS["unit"], np.where(name, PLACEHOLDERS["name"], own)))
    slot = number | unit | name
    first = ~(name & np.r_[False, name[:-1]][: len(name)])
    codes, own, slot, opening, at = codes[first], own[first], slot[first], opening[first], at[first]
    named = np.where(opening, PLACEHOLDERS["name"], codes)
    slots = [slot, slot | opening]
    return [telling_windows(c, own, s) for c, s in zip((codes, named), slots)], at, slots, own


def telling_windows(codes: np.ndarray, own: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Hashes of template windows; those with hardly a plain word keep their own values."""
    hashes = window_hashes(codes)
    plain = np.r_[0, np.cumsum(~slot)]
    bare = np.flatnonzero(plain[WINDOW:] - plain[:-WINDOW] < LEAST_PLAIN) if len(codes) >= WINDOW else []
    if len(bare):
        mixed = own ^ (own >> np.uint64(29))
        hashes[bare] = sum(mixed[bare + i] * FACTORS[i] for i in range(WINDOW)).view(np.int64)
    return hashes


def window_hashes(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash for each window of ``size`` template words."""
    n = max(0, len(codes) - size + 1)
    mixed = codes ^ (codes >> np.uint64(29))
    hashes = np.full(n, 0 if size == WINDOW else size, dtype=np.uint64)
    for i in range(size):
        hashes += mixed[i : i + n] * FACTORS[i]
    return hashes.view(np.int64)


def windows(docs: DataFrame, key: str, text: str, wanted: np.ndarray | None = None, short: tuple[int, ...] = ()) -> DataFrame:
    """``(row, key, reading, at, size, window, slots)``: template windows, or those that ``wanted`` may hold.

    Texts below ``WINDOW`` words are one shorter window.  Longer ones have windows of the
    sizes in ``short`` too.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("row", "key", "reading", "at", "size", "window", "slots")}
            for row, key_value, body in zip(batch["row"], batch["key"], batch["text"]):
                for reading, ((plain, named), at, slots, own, words) in enumerate(template_windows(body)):
                    for hashes, slot, new in ((plain, slots[0], True), (named, slots[1], named != plain)):
                        hits = new if wanted is None else new & wanted[hashes & (FILTER_BITS - 1)]
                        for i in np.flatnonzero(np.broadcast_to(hits, len(hashes))).tolist():
                            filled = [words[at[j]].strip(MARKS).lower() if slot[j] else "" for j in range(i, i + WINDOW)]
                            for column, value in zip(out.values(), (row, key_value, reading, i, WINDOW, int(hashes[i]), filled)):
                                column.append(value)
                    for size in {*short, len(own)} if 0 < len(own) < WINDOW else short:
                        hashes = window_hashes(own, size)
                        hits = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes & (FILTER_BITS - 1)])
                        for i in hits.tolist():
                            for column, value in zip(out.values(), (row, key_value, reading, i, size, int(hashes[i]), [])):
                                column.append(value)
            if out["row"]:
                yield pd.DataFrame(out)
        # the worker process lives on after this task
        CODES.clear()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(find, "row long, key string, reading int, at int, size int, window long, slots array<string>")


def fitting(places: list[int], old: list[list[str]], new: list[list[str]]) -> list[bool]:
    """Which windows of an alignment count, where one value of the item stands for several.

    Each value keeps its most frequent counterpart, itself if equal.  Changed windows
    count only if repeated values agree at least as often as they differ.
    """
    slots = {(at + i, *pair) for at, a, b in zip(places, old, new) for i, pair in enumerate(zip(a, b)) if pair[0]}
    votes = Counter((a, b) for _, a, b in slots)
    best: dict[str, tuple[int, bool, str]] = {}
    for (a, b), n in votes.items():
        best[a] = max(best.get(a, (0, False, "")), (n, a == b, b))
    changed = {a: n for a, (n, same, _) in best.items() if not same}
    agree = sum(n - 1 for n in changed.values())
    differ = sum(n for (a, b), n in votes.items() if a in changed and b != best[a][2])
    fits = lambda a, b: all(not x or best[x][2] == y for x, y in zip(a, b))
    return [list(a) == list(b) or (differ <= agree and fits(a, b)) for a, b in zip(old, new)]


@F.pandas_udf(ArrayType(BooleanType()))
def fitting_windows(places: pd.Series, old: pd.Series, new: pd.Series) -> pd.Series:
    """``fitting`` for each row; null for a null row."""
    return pd.Series([None if p is None else fitting(list(p), list(a), list(b)) for p, a, b in zip(places, old, new)], dtype=object)


def leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str) -> DataFrame:
    """``(key, item, share, run, n_changed)`` for each document and item it leaks.

    Windows that no benchmark item can hold never leave their task.  The map that
    decides this has a fixed size; the join that follows is exact.
    """
    items = windows(benchmark, item, item_text).select(
        F.col("row").alias("item_row"), F.col("key").alias("item"), F.col("reading").alias("item_reading"),
        F.col("at").alias("item_at"), F.col("size").alias("item_size"), "window", F.col("slots").alias("old"),
    )
    items = stored(items, "benchmark-windows")
    wanted = np.zeros(FILTER_BITS, dtype=bool)
    marks = items.select(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")).distinct()
    wanted[marks.toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    sizes = items.groupBy("item_row", "item_reading").agg(F.countDistinct("item_at").alias("n_windows"))
    sizes_held = [r["item_size"] for r in items.select("item_size").distinct().collect()]
    short = tuple(n for n in sizes_held if LEAST_WORDS <= n < WINDOW)
    found = stored(windows(docs, key, text, wanted, short), "template-windows")
    pair = ("row", "key", "item_row", "item", "item_reading")
    placed = found.join(items, "window").where("size = item_size").groupBy(*pair, "reading", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "old", "slots")).alias("windows")
    )
    pairs = lambda found: F.array_distinct(
        F.flatten(F.transform(found, lambda w: F.filter(F.arrays_zip(w["old"].alias("old"), w["slots"].alias("new")), lambda p: p["old"] != "")))
    )
    mixed = F.size(pairs(F.col("windows"))) != F.size(F.array_distinct(pairs(F.col("windows"))["old"]))
    judged = placed.withColumn("mixed", F.when(mixed, F.col("windows")))
    judged = judged.withColumn("fits", fitting_windows("mixed.item_at", "mixed.old", "mixed.slots"))
    kept = judged.withColumn("windows", F.filter("windows", lambda w, i: F.coalesce(F.get("fits", i), F.lit(True))))
    kept = kept.select(
        *pair, F.array_distinct("windows.item_at").alias("places"),
        F.size(F.filter(pairs(F.col("windows")), lambda p: p["old"] != p["new"])).alias("changed"),
    )
    merged = kept.where(F.size("places") > 0).groupBy(*pair).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
        F.max(F.size("places")).cast("int").alias("run"),
        F.max_by("changed", F.struct(F.size("places"), -F.col("changed"))).alias("n_changed"),
    )
    scored = merged.join(sizes, ["item_row", "item_reading"]).withColumn("share", F.col("n") / F.col("n_windows"))
    leaked = scored.where((F.col("share") >= LEAST_SHARE) | (F.col("run") >= LEAST_RUN))
    best = F.max(F.struct("share", "run", -F.col("n_changed"), "n_changed")).alias("best")
    return leaked.groupBy("row", "key", "item_row", "item").agg(best).select("key", "item", "best.share", "best.run", "best.n_changed")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the item and how much of it was found."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = leaks(docs, benchmark, "doc_id", "text", "item_id", "text")
    return found.select(
        F.col("key").cast("long").alias("doc_id"), F.col("item").cast("long").alias("item_id"), "share", "run", "n_changed"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """Keep the documents that leak no benchmark item; texts are matched by their hash."""
    hashed = docs.withColumn("_key", F.sha2(text, 256))
    found = leaks(hashed, benchmark, "_key", text, item_text, item_text).select(F.col("key").alias("_key")).distinct()
    found = stored(found, "leaking-texts")
    suspect = possibly_in(F.xxhash64("_key"), found.select(F.xxhash64("_key")))
    checked = hashed.where(suspect).join(found, "_key", "left_anti")
    return hashed.where(~suspect).unionByName(checked.select(*hashed.columns)).select(*docs.columns)
