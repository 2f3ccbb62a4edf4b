"""Secret scan that weighs each candidate by who owns copies of it.

Patterns find candidates; the corpus tells what they are.  A value that several
owners carry is a copied example, such as a key from a manual.  A value that only
one or two owners carry looks live, however many repositories repeat it.  Patterns that name a secret
(``NAMED``) are always reported; other candidates are reported only when their ownership makes them look live.

Defined cases: a null text has no span; null owners count as
one unnamed owner; repeated rows are scanned one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import blank_spans, match_spans
from starmart.llm.tables import read_table, stored, with_row_key

#: What introduces an assigned secret, and the characters of its value.
LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]+"

#: Kinds whose pattern names a secret, in the order that breaks ties.
NAMED = {"assign": LABEL + VALUE, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}

#: Unlabelled strings of 32 or more characters with both cases and a digit.
OPAQUE = r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{32,}"

#: Further kinds, reported only if they look live: opaque strings with "/" or "+"
#: that don't hold a plain word as a folder name, labels that go on after the word
#: for a secret, such as secret_access_key, and whole private key blocks.
SUFFIXED = (
    r"(?i:(?:password|passwd|secret|token|api_?key)(?:[_-]?[a-z0-9]){1,40}|(?:private|access)_?key(?:[_-]?[a-z0-9]){0,40})"
    r"""["']?\x20*[:=]\x20*["']?"""
)
KEY_NAME = r" [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
UNNAMED = {
    "opaque": OPAQUE,
    "base64": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9]*[+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
    r"(?![A-Za-z0-9+/]*/[A-Z]?[a-z]{2,}/)[A-Za-z0-9+/]{32,}+={0,2}",
    "labelled": SUFFIXED + r"(?=[0-9+/_.=-]*[A-Za-z])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{8,}",
    "key_block": f"-----BEGIN{KEY_NAME}[^-]*+(?:-(?!----)[^-]*+)*+-----END{KEY_NAME}",
}

PATTERNS = NAMED | UNNAMED
KINDS = tuple(PATTERNS)

#: A value held by more owners than this is a copied example.
MAX_OWNERS = 2


def candidate_spans(text: Column) -> Column:
    """All candidates of a text, by start and then kind.

    Each has ``start``, ``rank`` (position in ``KINDS``), ``end`` and ``value``,
    the 128-bit hash of the secret itself, so the scan's tables hold no secret.
    """

    def spans(rank: int, pattern: str) -> Column:
        label = {"assign": LABEL, "labelled": SUFFIXED}.get(KINDS[rank])
        secret = lambda v: F.regexp_replace(v, "^" + label, "") if label else v
        found = F.transform(
            match_spans(text, pattern),
            lambda s: F.struct(
                s["start"], F.lit(rank).alias("rank"), s["end"], secret(s["value"]).alias("value")
            ),
        )
        return F.filter(found, lambda s: F.length(s["value"]) >= 6) if rank == 0 else found

    every = F.concat(*(spans(i, p) for i, p in enumerate(PATTERNS.values())))
    hashed = F.transform(
        every, lambda s: F.struct(s["start"], s["rank"], s["end"], F.md5(s["value"]).alias("value"))
    )
    return F.sort_array(hashed)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners of every candidate value.

    Each step combines before its shuffle, so a value held by a third of the
    corpus reaches the last step as a few partial counts.
    """
    held = found.select(F.explode("spans.value").alias("value"), "owner").distinct()
    return held.groupBy("value").agg(F.count("*").alias("n_owners"))


def scan(docs: DataFrame, text: str, owner: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: columns ``keep``, ``spans`` and ``live`` (one flag per span).

    The scan is written once, without texts, to the shared checkpoint folder.
    """
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    found = stored(
        with_row_key(
            docs.select(
                F.struct(*keep).alias("keep") if keep else F.lit(None).alias("keep"),
                named(owner).alias("owner"),
                candidate_spans(F.col(text)).alias("spans"),
            ),
            "row",
        ),
        "secret-candidates",
    )
    holders = stored(ownership(found), "secret-owners")
    looks_live = F.col("n_owners") <= MAX_OWNERS
    live = (
        found.select("row", F.explode("spans").alias("span"))
        .select("row", "span", F.col("span.value").alias("value"))
        .join(holders.select("value", looks_live.alias("live")), "value")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span", "live"))).alias("judged"))
    )
    none = F.array().cast("array<boolean>")
    return found.join(live, "row", "left").select(
        *(F.col("keep")[c].alias(c) for c in keep), "spans", F.coalesce("judged.live", none).alias("live")
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, their positions and how many look live.

    A document's source is its owner.
    """
    rows = scan(read_table(spark, folder, "documents"), "text", "source", ("doc_id",))
    named = F.filter("spans", lambda s: s["rank"] < len(NAMED))
    reported = F.filter("spans", lambda s, i: (s["rank"] < len(NAMED)) | F.get("live", i))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["rank"] == k)).cast("long")
    return rows.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{name}") for k, name in enumerate(NAMED)),
        F.sha2(listed(named), 256).alias("base_sha256"),
        listed(reported).alias("spans"),
        F.size(F.filter("live", lambda x: x)).cast("long").alias("n_live"),
    )


def redact_live(docs: DataFrame, text: str = "text", owner: str = "source") -> DataFrame:
    """Replace secrets that look live by ``<secret>``; every document stays.

    Only texts with a candidate are shuffled, to look up the hash of the text;
    all others pass through unchanged.
    """
    rows = scan(docs.withColumn("_key", F.sha2(text, 256)), text, owner, ("_key",))
    to_hide = F.filter("spans", lambda s, i: F.get("live", i))
    hidden = stored(rows.select("_key", to_hide.alias("_hide")).where(F.size("_hide") > 0).distinct(), "live-secrets")
    body = F.col(text)

    suspect = F.coalesce(F.greatest(*(body.rlike(p) for p in PATTERNS.values())), F.lit(False))
    cleaned = (
        docs.where(suspect)
        .withColumn("_key", F.sha2(text, 256))
        .join(hidden, "_key", "left")
        .withColumn(text, F.when(F.col("_hide").isNull(), body).otherwise(blank_spans(body, F.col("_hide"), "<secret>")))
    )
    return docs.where(~suspect).unionByName(cleaned.select(*docs.columns))
