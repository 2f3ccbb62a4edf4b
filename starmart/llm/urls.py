"""URL filter lists joined to captures as of their fetch time.

Lists change: hosts are added, removed and added again.  Dated entries become
validity intervals, and each capture is judged by the entries that were active
when it was fetched, not by today's list.  An entry covers its host and all
hosts below it.

Defined cases: a capture without a host or fetch time matches nothing; if one
list adds and removes a host at the same moment, the removal holds; repeated
captures are judged one by one; empty tables give results without matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored, with_row_key


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user, port and final dot; else empty."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.lower(host)


def covering_hosts(host: Column) -> Column:
    """A host and every host above it: ``a.b.c``, ``b.c``, ``c``."""
    parts = F.split(host, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``(list, host, since, until)`` in which a list holds a host.

    ``entries`` has ``list``, ``host``, ``at`` and ``listed`` (false: removed).
    Entries that repeat the state before them are merged into it.
    """
    dated = entries.where("at is not null").groupBy("list", F.lower("host").alias("host"), "at")
    states = dated.agg(F.min("listed").alias("listed"))
    in_order = Window.partitionBy("list", "host").orderBy("at")
    changes = states.withColumn("before", F.lag("listed", 1, False).over(in_order)).where("listed <> before")
    spans = changes.select("list", "host", F.col("at").alias("since"), F.lead("at").over(in_order).alias("until"), "listed")
    return spans.where("listed").drop("listed")


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """Add ``lists``, the sorted names of all lists that held a capture's host when it was fetched.

    A host with a third of all captures meets few intervals, and both inputs of
    the join are plain tables, so Spark can split it over tasks.
    """
    rows = stored(with_row_key(captures, "_row"), "captures")
    hosts = rows.select("_row", F.col(fetched).alias("_at"), F.explode(covering_hosts(host_of(F.col(url)))).alias("host"))
    active = stored(validity(entries), "list-intervals")
    matches = hosts.where("host <> ''").join(active, "host").where("since <= _at and (until is null or _at < until)")
    found = matches.groupBy("_row").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    kept = [F.col(f"`{c}`") for c in captures.columns if c != "lists"]
    none = F.array().cast("array<string>")
    return rows.drop("lists").join(found, "_row", "left").select(*kept, F.coalesce("lists", none).alias("lists"))
