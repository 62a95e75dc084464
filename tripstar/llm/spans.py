"""Spans of pattern matches in texts, with Spark's own functions only.

A span is (kind, start, end, value, before): code points counted from 0, the end exclusive,
and the last characters between the previous match and this one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
SPANS = f"array<{SPAN}>"
CONTEXT_CHARACTERS = 80


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, pattern: str, kind: str, possible: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches of a pattern that never matches empty text.

    `possible` is a cheap condition without which nothing can match.
    """
    gaps = F.split(text, pattern)  # one more than there are matches
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        before = F.right(part["gap"], F.lit(CONTEXT_CHARACTERS))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part["match"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    def located(matches: Column) -> Column:
        parts = F.slice(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), F.lit(1), F.size(matches))
        found = F.aggregate(parts, start, add, lambda state: state["found"])
        return F.when(F.size(matches) > 0, found).otherwise(no_spans())

    # transform() over an array of one evaluates the matches once
    matches = F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = F.get(F.transform(matches, located), F.lit(0))
    return found if possible is None else F.when(possible, found).otherwise(no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    overlaps = lambda s: F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    return F.filter(spans, lambda s: ~overlaps(s))


def listed(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """`kind:start:end` of all spans, joined by commas, by start or by the order of `kinds` first."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    first, second = (lambda s: s["start"].cast("long"), rank) if by_start else (rank, lambda s: s["start"].cast("long"))
    keyed = F.transform(spans, lambda s: F.struct(first(s).alias("a"), second(s).alias("b"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")


def replaced(text: Column, spans: Column, mark: str = "[{}]") -> Column:
    """The text with every span, overlapping ones as one, replaced by its first kind in brackets."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        label = F.when(s["start"] >= state["at"], F.concat(F.lit(mark.split("{}")[0]), s["kind"], F.lit(mark.split("{}")[1]))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["done"], between, label).alias("done"))

    end = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, cut, end)).otherwise(text)
