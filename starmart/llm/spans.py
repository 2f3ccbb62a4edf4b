"""Positions and replacement of pattern matches, in built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Matches whose positions are added up together.  An array is copied for each element
#: appended, so a text with very many matches is worked through in short parts.
PART = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_parts(items: Column) -> Column:
    """A non-empty array cut into arrays of at most ``PART`` elements."""
    last = lambda every: F.floor((F.size(every) - 1) / PART).cast("int")
    return once(items, lambda every: F.transform(F.sequence(F.lit(0), last(every)), lambda i: F.slice(every, i * PART + 1, PART)))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, value>>``.

    Positions are code points, end exclusive.  The gaps between matches and the
    matches themselves alternate, so their lengths give every position.  The
    pattern must not match an empty string; a null text has no match.
    """
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern).alias("gap")
    )
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    def add_part(state: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("found")), add)
        return F.struct(done["at"].alias("at"), F.array_append(state["parts"], done["found"]).alias("parts"))

    no_parts = F.array().cast("array<array<struct<start:int,end:int,value:string>>>")
    spans = F.aggregate(in_parts(pairs), F.struct(F.lit(0).alias("at"), no_parts.alias("parts")), add_part, lambda state: F.flatten(state["parts"]))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column]) -> Column:
    """The text with ``new(value)`` in place of every match; other text is unchanged."""
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), new)
    parts = F.zip_with(F.split(text, pattern), values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(parts, "")).otherwise(text)


def blank_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` in place of every span; spans are sorted by start and may overlap."""

    def blank(part: Column, begin: Column, body: Column) -> Column:
        """One part of the spans, in the stretch of text that starts at ``begin``."""

        def cut(state: Column, span: Column) -> Column:
            gap = F.substring(body, state["at"] - begin + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark))).alias("out"),
            )

        return F.aggregate(part, F.struct(begin.alias("at"), F.lit("").alias("out")), cut)

    def add_part(state: Column, part: Column) -> Column:
        stretch = F.substring(text, state["at"] + 1, F.array_max(part["end"]) - state["at"])
        return once(
            once(stretch, lambda body: blank(part, state["at"], body)),
            lambda done: F.struct(done["at"].alias("at"), F.array_append(state["out"], done["out"]).alias("out")),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.substring(text, state["at"] + 1, F.length(text))
    return F.aggregate(in_parts(spans), start, add_part, lambda state: F.concat(F.array_join(state["out"], ""), rest(state)))
