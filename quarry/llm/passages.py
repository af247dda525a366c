"""Remove passages that occur twice or more in a corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
elsewhere. What matters is the longest previous factor of each position: how
much of the text from there on has occurred before. In suffix order, the
positions that share their first ``LENGTH`` bytes stand together, and the
nearest smaller position before or after one shows an earlier match.

No machine can sort all suffixes, and most have no match. So every string of
``LENGTH`` bytes is known by the smallest hash of the shorter strings within
it: equal strings have equal marks, and neighbouring strings mostly share
theirs, which leaves one row for about 75 bytes. Strings are put in suffix
order only within a mark that occurs again, and only where the stretches
around it differ. Suffix order here is that of the fingerprints of the first
``LENGTH`` bytes, which puts the same positions side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.keys import text_key
from quarry.llm.words import BASE_INVERSE, Block, blocks, mix, powers
from quarry.session import materialize

LENGTH = 200
#: Bytes of the strings whose smallest hash is the mark.
GRAM = 50
#: Stretches of one mark that are sorted in one task; the strings of more
#: frequent marks are counted one by one instead.
MAX_STRETCHES = 50_000
#: Bytes of stretches sorted at a time.
SORT_BYTES = 1 << 23


def _prints(block: Block, size: int) -> np.ndarray:
    """Fingerprints of the ``size`` bytes from each position."""
    count = len(block.data) - size + 1
    return mix((block.sums[size:] - block.sums[:-size]) * powers(BASE_INVERSE, count))


def _runs_of_block(block: Block) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with the same mark at the same place: their text, the mark, a
    fingerprint of all their bytes, where they start and how many they are."""
    if len(block.data) < LENGTH:
        return (np.empty(0, np.int64), *(np.empty(0, np.uint64),) * 2, *(np.empty(0, np.int64),) * 2)
    prints = _prints(block, GRAM)
    marks, width, span = prints, LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        marks = np.minimum(marks[:-span], marks[span:])
        span *= 2
    if width > span:
        marks = np.minimum(marks[: -(width - span)], marks[width - span :])
    owners = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[: len(marks)]
    whole = np.arange(len(marks)) + LENGTH <= block.offsets[owners + 1]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (whole[1:] != whole[:-1]) | (owners[1:] != owners[:-1])
    # Where the mark's own place is passed, an equal one takes over: so strings
    # of one run all differ.
    new[1:] |= prints[: len(marks) - 1] == marks[:-1]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(marks)))
    starts, counts = starts[whole[starts]], counts[whole[starts]]
    return owners[starts], marks[starts], block.fingerprints(starts, starts + counts - 1 + LENGTH), starts - block.offsets[owners[starts]], counts


RUN = T.StructType([
    T.StructField("mark", T.LongType()), T.StructField("whole", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("count", T.IntegerType()),
])


@F.arrow_udf(T.ArrayType(RUN))
def _runs(texts: pa.Array) -> pa.Array:
    ends, parts = [np.zeros(1, np.int64)], []
    for block in blocks(texts):
        owners, *columns = _runs_of_block(block)
        ends.append(ends[-1][-1] + np.searchsorted(owners, np.arange(1, len(block.offsets))))
        parts.append(columns)
    columns = [np.concatenate(c) for c in zip(*parts)] or [np.empty(0)] * 4
    fields = [
        pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int32())
    ]
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.StructArray.from_arrays(fields, names=RUN.names))


def _string_prints(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all strings of ``LENGTH`` bytes of each stretch, and
    the stretch that each is from."""
    prints, owners = [], []
    for block in blocks(stretches):
        sizes = np.diff(block.offsets) - LENGTH + 1
        whose = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(whose)) + whose * (LENGTH - 1)
        prints.append(_prints(block, LENGTH)[at])
        owners.append(whose + block.first)
    return np.concatenate(prints), np.concatenate(owners)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _strings(stretches: pa.Array) -> pa.Array:
    prints, owners = _string_prints(stretches)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(len(stretches) + 1)), pa.int32()), pa.array(prints.view(np.int64)))


def _matches(rows: pa.Table, keep_first: bool) -> pa.RecordBatch:
    """Runs of strings that match a string of another stretch (an earlier one,
    if ``keep_first``), from all stretches of some marks."""
    prints, owners = _string_prints(rows["stretch"].combine_chunks())
    places = np.empty(len(rows), np.int64)
    places[rows.sort_by([("text_key", "ascending"), ("start", "ascending")])["row"].to_numpy()] = np.arange(len(rows))
    # Suffix order; of equal strings, the one at the smaller position first.
    order = np.lexsort((np.arange(len(prints)), places[owners], prints))
    same = prints[order[1:]] == prints[order[:-1]]
    matched = np.zeros(len(prints), bool)
    matched[order[1:][same]] = True
    if not keep_first:
        matched[order[:-1][same]] = True
    edge = np.flatnonzero(np.diff(np.concatenate(([False], matched, [False])).astype(np.int8)) | np.concatenate(([False], owners[1:] != owners[:-1], [False])))
    edge = edge[: np.searchsorted(edge, len(prints))]
    begins = edge[matched[edge]]
    ends = np.append(edge, len(prints))[np.searchsorted(edge, begins) + 1]
    whose = owners[begins]
    first = begins - np.searchsorted(owners, whose)
    starts = rows["start"].to_numpy()[whose] + first
    return pa.RecordBatch.from_arrays(
        [rows["text_key"].combine_chunks().take(pa.array(whose)), pa.array(starts, pa.int32()), pa.array(ends - begins, pa.int32())], ["text_key", "start", "count"]
    )


def _match_marks(keep_first: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by mark; all of one mark are taken together."""
        held: list[pa.Table] = []

        def finish() -> Iterator[pa.RecordBatch]:
            if rows := sum(map(len, held)):
                yield _matches(pa.concat_tables(held).append_column("row", pa.array(np.arange(rows))), keep_first)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            marks = table["mark"].to_numpy()
            if len(marks) and held and sum(t.nbytes for t in held) > SORT_BYTES:
                cut = int(np.searchsorted(marks != held[-1]["mark"][-1].as_py(), True))
                if cut < len(marks):
                    held.append(table[:cut])
                    yield from finish()
                    held, table = [], table[cut:]
            if len(table):
                held.append(table)
        yield from finish()

    return match


def repeated_strings(docs: DataFrame, text: str = "text", keep_first: bool = False) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere.

    Rows of ``text_key``, first ``start`` and ``count`` of neighbouring ones;
    they may repeat. With ``keep_first``, strings without an earlier match are
    left out; texts are then in the order of their keys, and equal texts count
    as one.
    """
    texts = docs.select(text_key(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    runs = texts.select("text_key", F.explode(_runs(F.col("text"))).alias("run")).select("text_key", "run.*")
    marks = runs.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("_low"), F.max("whole").alias("_high"))
    again = marks.where("n > 1").select("mark", (F.col("_low") != F.col("_high")).alias("mixed"))
    runs = materialize(runs.join(again, "mark"), "runs")
    # Stretches of bytes that are equal throughout are compared as one.
    place = F.struct("text_key", "start")
    wholes = runs.groupBy("mark", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"), F.first("count").alias("count"), F.first("mixed").alias("mixed"))
    wholes = materialize(wholes, "wholes")
    common = wholes.where("n > 1").select("mark", "whole", "first")
    copies = runs.join(common, ["mark", "whole"])
    if keep_first:
        copies = copies.where(place != F.col("first"))
    copies = copies.select("text_key", "start", "count")

    sizes = wholes.where("mixed").groupBy("mark").agg((F.count(F.lit(1)) > MAX_STRETCHES).alias("frequent"))
    cuts = wholes.where("mixed").join(sizes, "mark").groupBy("first.text_key").agg(F.collect_list(F.struct("mark", "first.start", "count", "frequent")).alias("cuts"))
    found = texts.join(cuts, "text_key").dropDuplicates(["text_key"]).select("text_key", F.col("text").cast("binary").alias("text"), F.explode("cuts").alias("cut"))
    stretches = found.select(
        "cut.mark", "text_key", "cut.start", "cut.frequent",
        F.substring("text", F.col("cut.start") + 1, F.col("cut.count") + (LENGTH - 1)).alias("stretch"),
    )
    stretches = materialize(stretches, "stretches")
    sorted_ = stretches.where("not frequent").drop("frequent").repartition("mark").sortWithinPartitions("mark")
    matched = sorted_.mapInArrow(_match_marks(keep_first), "text_key binary, start int, count int")

    strings = stretches.where("frequent").select("text_key", F.col("start").alias("_from"), F.posexplode(_strings(F.col("stretch"))).alias("at", "string"))
    strings = strings.select("text_key", (F.col("_from") + F.col("at")).alias("start"), "string")
    counted = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    single = strings.join(counted, "string")
    if keep_first:
        single = single.where(place != F.col("first"))
    return copies.union(matched).union(single.select("text_key", "start", F.lit(1).alias("count")))


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _cut(texts: pa.Array, strings: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, strings):
        data = text.as_py() or b""
        if not found.is_valid or not len(found):
            out.append((data, 0, 0))
            continue
        starts = found.values.field("start").to_numpy()
        counts = found.values.field("count").to_numpy()
        change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + counts + LENGTH - 1, minlength=len(data) + 1)
        gone = np.cumsum(change)[: len(data)] > 0
        spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
        out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(spans)))
    kinds = (pa.binary(), pa.int64(), pa.int64())
    columns = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["kept", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame, text: str = "text", into: str = "cut", keep_first: bool = False) -> DataFrame:
    """Add a struct with the bytes that are ``kept`` of each whole text, how
    many are removed (``n_removed``) and in how many pieces (``n_spans``).

    A character may be cut in two, so ``kept`` is binary. NULL counts as
    empty. With ``keep_first`` the first of all equal passages stays.
    """
    strings = repeated_strings(docs, text, keep_first).groupBy("text_key").agg(F.collect_set(F.struct("start", "count")).alias("_strings"))
    strings = materialize(strings, "strings").withColumnRenamed("text_key", "_found")
    joined = docs.withColumn("_text_key", text_key(F.col(f"`{text}`"))).join(strings, F.col("_text_key") == F.col("_found"), "left")
    return joined.withColumn(into, _cut(F.col(f"`{text}`").cast("binary"), F.col("_strings"))).drop("_text_key", "_found", "_strings")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that it repeats
    or shares, the first of them included."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated(docs)
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"),
    )
