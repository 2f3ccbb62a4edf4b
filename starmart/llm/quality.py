"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a new policy (a named set of rules) or an
ablation (what a policy would keep without one of its rules) is a bitwise test
over the ledger and never reads a text again.

Defined cases: a null or blank text has no words and fails ``few_words``;
repeated rows are judged one by one; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, words_of

#: Measurements of a text, in the order they are stored.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Words in one window of the repetition measure.
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named rule; its position in ``RULES`` is its bit in the ledger."""

    name: str
    fails: Callable[[], Column]


#: Only append: stored ledgers refer to rules by position.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
    Rule("symbols", lambda: F.col("n_symbols") > F.col("n_words")),
    Rule("repeated_lines", lambda: 10 * F.col("n_dup_lines") > F.col("n_words")),
)

#: Versioned policies: a document is kept if it fails none of the rules.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "short_words", "long_words", "symbols"),
    "v2": ("few_words", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The ledger bits of the named rules."""
    position = {rule.name: i for i, rule in enumerate(RULES)}
    return sum(1 << position[name] for name in set(rules))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by the measurements of the whole text.

    ``n_repeat_words`` counts the words covered by three-word windows that occur
    twice or more in the text.  Windows are compared by 64-bit hash and sorted
    with their positions, so the cost is n log n in the length of one text.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *MEASURES)]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *kept,
        words_of(F.col(text)).alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    word = lambda i: F.get("_words", i)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.struct(F.xxhash64(*(word(i + k) for k in range(WINDOW))).alias("h"), i.alias("i")),
    )
    hashed = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, F.sort_array(windows)).alias("_windows"),
    )
    other = lambda i: F.get("_windows", i)["h"]
    repeated = F.filter("_windows", lambda w, i: (w["h"] == other(i - 1)) | (w["h"] == other(i + 1)))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n")
        ),
        lambda acc: acc["n"],
    )
    return hashed.select(*kept, *MEASURES[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and ``failed_bits`` (one bit per failed rule) of every document."""
    bits = sum((F.when(r.fails(), F.lit(1 << i)).otherwise(0) for i, r in enumerate(RULES)), F.lit(0))
    return measure(docs, text).withColumn("failed_bits", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it removes.

    Ledger rows are counted per bit pattern first, which leaves at most one row
    for each combination of rules.
    """
    mask = mask_of(POLICIES[policy])
    patterns = rows.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit")) for r in POLICIES[policy]))
    )
    docs_where = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    return (
        patterns.select("bits", "n", rules.alias("r"))
        .groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            docs_where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failing"),
            docs_where(F.col("bits") == F.col("r.bit")).alias("n_removed_by_it_alone"),
            docs_where(F.col("bits") == 0).alias("n_kept"),
        )
    )


def quality_verdicts(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Measurements, base verdict and policy verdict of every document."""
    rows = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", *MEASURES, (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "failed_bits"
    )


def rule_ablations(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """What each rule of the policy removes from the corpus, alone and in all."""
    return ablations(ledger(read_table(spark, folder, "documents").select("doc_id", "text")), policy)
