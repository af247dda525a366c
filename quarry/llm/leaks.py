"""Benchmark passages in training texts, with built-in functions only.

A window of a text has as many words as a benchmark item. Windows and items
get 64-bit SimHash fingerprints of their word 5-grams. Every item is indexed
under each block of its fingerprint and all blocks that differ from it in up
to two bits; so a window finds all items within the radius, and exact
similarity decides.

Only windows that can be similar at all get a fingerprint: those that line
up with an item on some 5-gram that both hold. Windows with the same words
are looked up once, however many texts hold them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.keys import text_key
from quarry.llm.spans import let
from quarry.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Bits of each block. With 17 different bits, one of six blocks has at most two.
BLOCKS = (11, 11, 11, 11, 10, 10)
FLIPS = 2
RADIUS = len(BLOCKS) * (FLIPS + 1) - 1


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def grams_of(words: Column) -> Column:
    """A hash of every five neighbouring words, in order."""
    none = F.array().cast("array<bigint>")
    last = F.size(words) - WORDS
    starts = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))
    return F.when(last >= 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, WORDS)))).otherwise(none)


def fingerprint(grams: Column) -> Column:
    """SimHash, as the values of its blocks."""

    def bit(place: int) -> Column:
        balance = F.aggregate(grams, F.lit(0), lambda total, g: total + 2 * F.getbit(g, F.lit(place)).cast("int") - 1)
        return F.when(balance > 0, 1).otherwise(0)

    firsts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    return F.array(*(sum((bit(first + b) * (1 << b) for b in range(size)), F.lit(0)) for first, size in zip(firsts, BLOCKS)))


def _block_flips(size: int) -> list[int]:
    """What changes up to ``FLIPS`` bits of a block."""
    return [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(size), n)]


def index_items(items: DataFrame, item: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The items with fingerprint and weighted 5-grams, and where each 5-gram
    stands in them.

    A 5-gram weighs the less the more items hold it. The mean weight in each
    item is 1, which is also what a 5-gram of no item weighs. Items without
    text or with fewer than five words can't be found.
    """
    grams = items.select(F.col(f"`{item}`").alias("item"), let(words_of(F.col(f"`{text}`")), lambda w: F.struct(F.size(w).alias("n"), grams_of(w).alias("grams"))).alias("x"))
    grams = materialize(
        grams.where("size(x.grams) > 0").select("item", "x.n", "x.grams").dropDuplicates().withColumn("entry", F.xxhash64("item", "grams")), "items"
    )
    places = grams.select("entry", "n", F.posexplode("grams").alias("at", "gram"))
    held = places.select("entry", "gram").distinct()
    weights = held.groupBy("gram").agg((1 / F.count(F.lit(1))).alias("weight"))
    weighted = held.join(weights, "gram").groupBy("entry").agg(
        F.collect_list("gram").alias("item_grams"), F.collect_list("weight").alias("weights"), F.avg("weight").alias("mean")
    )
    weighted = weighted.select("entry", "item_grams", F.transform("weights", lambda w: w / F.col("mean")).alias("weights"))
    known = grams.withColumn("item_print", fingerprint(F.col("grams"))).drop("grams").join(weighted, "entry")
    return materialize(known, "items"), places.select("gram", "at", "n").distinct()


def similarity(grams: Column, item_grams: Column, weights: Column) -> Column:
    """Weight of the common 5-grams in that of all; those of no item weigh 1."""
    add = lambda a, b: a + b
    common = F.aggregate(F.zip_with(item_grams, weights, lambda g, w: F.when(F.array_contains(grams, g), w).otherwise(0.0)), F.lit(0.0), add)
    foreign = F.size(F.array_except(grams, item_grams))
    return common / (F.aggregate(weights, F.lit(0.0), add) + foreign)


def find_leaks(docs: DataFrame, items: DataFrame, item: str, text: str = "text", item_text: str = "text") -> DataFrame:
    """Where texts hold a passage that is similar to an item.

    One row for each different text and item, with the highest
    ``similarity`` and the word it ``begins`` at; ``text_key`` is
    the digest by which equal texts are known.
    """
    known, places = index_items(items, item, item_text)
    texts = docs.select(text_key(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    grams = texts.select("text_key", let(words_of(F.col("text")), lambda w: grams_of(w)).alias("grams"))
    lined_up = (
        grams.select("text_key", F.posexplode("grams").alias("place", "gram")).join(places, "gram")
        .select("text_key", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("begins"), "n").distinct()
    )
    windows = lined_up.groupBy("text_key").agg(F.collect_set(F.struct("begins", "n")).alias("windows"))
    words = texts.join(windows, "text_key").dropDuplicates(["text_key"]).select("text_key", words_of(F.col("text")).alias("words"), "windows")
    cut = words.select("text_key", "words", F.explode("windows").alias("w")).select(
        "text_key", "w.begins", "w.n", grams_of(F.slice("words", F.col("w.begins") + 1, F.col("w.n"))).alias("grams")
    )
    cut = materialize(cut.withColumn("window", F.struct("n", F.xxhash64("grams"), F.xxhash64(F.lit(1), "grams"))), "windows")
    prints = cut.groupBy("window", "n").agg(F.first("grams").alias("grams")).withColumn("print", fingerprint(F.col("grams")))
    flips = F.array(*(F.array(*map(F.lit, _block_flips(size))) for size in BLOCKS))
    index = known.select("entry", "n", F.posexplode("item_print").alias("block", "value")).select(
        "entry", "n", "block", F.explode(F.transform(flips[F.col("block")], lambda m: m.bitwiseXOR(F.col("value")))).alias("value")
    )
    near = prints.select("window", "n", F.posexplode("print").alias("block", "value")).join(index, ["n", "block", "value"]).select("window", "entry").distinct()
    apart = F.aggregate(F.zip_with("print", "item_print", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    found = (
        near.join(prints.drop("n"), "window").join(known.drop("n"), "entry").where(apart <= RADIUS)
        .select("window", "item", similarity(F.col("grams"), F.col("item_grams"), F.col("weights")).alias("similarity"))
        .where(F.col("similarity") >= SIMILARITY)
    )
    best = F.max_by(F.struct("similarity", "begins"), F.struct("similarity", -F.col("begins"))).alias("best")
    return cut.join(found, "window").groupBy("text_key", "item").agg(best).select("text_key", F.col("item").alias(item), "best.*")


def drop_leaks(docs: DataFrame, items: DataFrame, item: str, text: str = "text") -> DataFrame:
    """The documents that hold no passage similar to an item, as they were."""
    leaks = find_leaks(docs, items, item, text).select(F.col("text_key").alias("_leak")).distinct()
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_key(F.col(f"`{text}`")).alias("_key"))
    clean = row.join(leaks, F.col("_key") == F.col("_leak"), "left_anti")
    return clean.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, the
    similarity of the passage and the word it begins at."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id")
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(leaks, "text_key").select("doc_id", "item_id", "similarity", "begins")
