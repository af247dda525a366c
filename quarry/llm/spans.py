"""Where patterns match, with built-in functions only.

A span is a struct of ``kind``, ``start``, ``end`` (code points, the end
exclusive) and ``value``. Spans stay in an array beside their text, so no row
has to be found again by a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,before:string,after:string>"
#: Steps summed up at a time, so that long arrays are not copied per element.
CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _totals(steps: Column) -> Column:
    """0, the first step, the sum of two steps, and so on."""
    return F.aggregate(steps, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))


def running_totals(steps: Column) -> Column:
    """The sum of the steps before each element of an array of integers."""

    def chunked(steps: Column) -> Column:
        chunks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / CHUNK).cast("int")),
            lambda i: F.slice(steps, i * CHUNK + 1, CHUNK),
        )
        return let(chunks, lambda parts: let(
            _totals(F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, b: a + b))),
            lambda first: F.flatten(F.transform(parts, lambda p, i: F.transform(
                F.slice(_totals(p), 1, F.size(p)), lambda x: x + first[i]
            ))),
        ))

    return let(steps, chunked)


def find_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost matches of ``pattern`` that don't overlap, in order;
    of these, the ones whose value passes ``keep``.

    ``before`` and ``after`` hold up to 16 characters around the match, but
    none of a neighbouring match. The pattern may not match the empty text.
    NULL and empty texts give an empty array.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def located(v: Column) -> Column:
        steps = F.transform(v["found"], lambda m, i: F.length(v["parts"][i]) + F.length(m))
        spans = let(running_totals(steps), lambda at: F.transform(v["found"], lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            (at[i] + F.length(v["parts"][i])).cast("int").alias("start"),
            (at[i] + F.length(v["parts"][i]) + F.length(m)).cast("int").alias("end"),
            m.alias("value"),
            F.right(v["parts"][i], F.lit(16)).alias("before"),
            F.left(v["parts"][i + 1], F.lit(16)).alias("after"),
        )))
        return F.when(F.size(v["found"]) == 0, none).otherwise(spans)

    around = F.struct(
        F.split(text, pattern, -1).alias("parts"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    found = F.when(F.coalesce(text.rlike(pattern), F.lit(False)), let(around, located)).otherwise(none)
    return found if keep is None else F.filter(found, lambda s: keep(s["value"]))


def free_of(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans by start, those of equal start by the place of their kind in ``kinds``."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), place(s).alias("place"), s["end"].alias("to"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in capitals in square
    brackets; of spans that overlap, the first one names the whole stretch."""

    def joined(merged: Column, s: Column) -> Column:
        last = F.element_at(merged, -1)
        longer = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        own = F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        return F.when(
            (F.size(merged) > 0) & (F.try_element_at(merged, F.lit(-1))["end"] > s["start"]),
            F.array_append(F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), longer),
        ).otherwise(F.array_append(merged, own))

    def rebuilt(v: Column) -> Column:
        begin = lambda i: F.when(i == 0, F.lit(0)).otherwise(v["cut"][F.greatest(i - 1, F.lit(0))]["end"])
        parts = F.transform(v["cut"], lambda s, i: F.concat(
            F.substring(v["text"], begin(i) + 1, s["start"] - begin(i)), F.lit("["), F.upper(s["kind"]), F.lit("]")
        ))
        rest = F.substring(v["text"], F.element_at(v["cut"], -1)["end"] + 1, F.length(v["text"]))
        return F.concat(F.array_join(parts, ""), rest)

    start = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    cut = F.struct(text.alias("text"), F.aggregate(by_start, start, joined).alias("cut"))
    return F.when(F.size(spans) > 0, let(cut, rebuilt)).otherwise(text)
