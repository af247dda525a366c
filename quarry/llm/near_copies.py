"""Near copies: a similarity join on word 5-grams by a MinHash forest.

Each text gets a row of minimum hashes for every tree of the forest. Sorted,
they form a trie, in which similar texts share long prefixes. Prefixes are
shortened from full depth until a pair of the wanted similarity meets in some
tree with the wanted probability; texts that share a prefix of that length
are compared exactly, in the first tree where they meet.

Pairs never become rows. What is compared is a group of texts; of each group
only the number of links of each text and the text it hangs together with
are handed on. Large groups are cut into blocks, of which every two meet.
Equal texts are merged at the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.keys import text_key
from quarry.llm.words import blocks, mix, runs_of
from quarry.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Least probability that a pair of just this similarity is compared.
RECALL = 0.999
TREES, DEPTH = 20, 8
#: 5-grams and texts of one block; two blocks are compared at a time.
BLOCK_GRAMS = 1_000_000
BLOCK_TEXTS = 8_000
#: Texts that are held against all others of two blocks at once.
TILE = 256
#: Hash values that keys have before a join; each takes one bit.
SLOTS = 1 << 24
SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (TREES, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix that finds enough pairs."""
    for length in range(DEPTH, 0, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    raise ValueError("no prefix reaches this recall; more trees are needed")


def grams_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block by block, the fingerprints of all word 5-grams, and where those
    of each text begin. A shorter text with a word has one, of all its words."""
    for block in blocks(texts):
        starts, ends, owners = block.words()
        hashes, count = block.fingerprints(starts, ends), len(block.offsets) - 1
        found, at = runs_of(hashes, owners, WORDS)
        whose = owners[at]
        sizes = np.bincount(owners, minlength=count)
        short = np.flatnonzero((sizes > 0) & (sizes < WORDS))
        if len(short):
            first = np.searchsorted(owners, short)
            alone = np.array([mix(np.add.reduce(hashes[i : i + n] * np.arange(1, n + 1, dtype=np.uint64), keepdims=True))[0] for i, n in zip(first, sizes[short])], np.uint64)
            order = np.argsort(np.concatenate((whose, short)), kind="stable")
            found, whose = np.concatenate((found, alone))[order], np.concatenate((whose, short))[order]
        yield found, np.searchsorted(whose, np.arange(count + 1))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _prefixes(texts: pa.Array) -> pa.Array:
    """One value for each tree, equal where the prefixes are; none without words."""
    length = prefix_length()
    out = []
    for grams, bounds in grams_of(texts):
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        keys = np.zeros((TREES, len(filled)), np.uint64)
        if len(filled):
            for tree in range(TREES):
                for seed in SEEDS[tree, :length]:
                    keys[tree] = mix(keys[tree] + np.minimum.reduceat(grams * seed, bounds[filled]))
        rows: list = [None] * (len(bounds) - 1)
        for i, row in zip(filled, keys.T.view(np.int64) if len(filled) else ()):
            rows[i] = row
        out += rows
    return pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _gram_sets(texts: pa.Array) -> pa.Array:
    """The different 5-grams of each text, sorted, as bytes."""
    return pa.array([np.unique(g[a:b]).tobytes() for g, bounds in grams_of(texts) for a, b in zip(bounds, bounds[1:])], pa.binary())


class _GramTable:
    """Which sets hold which values, for those values that several hold."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner = np.repeat(np.arange(len(sets)), self.sizes)[shared]
        column = (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        self.owner, self.column = owner[order], column[order]

    def similar(self, rows: slice, others: slice) -> np.ndarray:
        """Which of the sets ``rows`` are similar enough to which ``others``."""
        both = np.zeros((rows.stop - rows.start, others.stop - others.start), np.float32)
        columns = int(self.column[-1]) + 1 if len(self.column) else 0
        width = min(columns, max(64, (1 << 22) // len(self.sizes)))
        for low in range(0, columns, width or 1):
            a, b = np.searchsorted(self.column, (low, low + width))
            part = np.zeros((len(self.sizes), width), np.float32)
            part[self.owner[a:b], self.column[a:b] - low] = 1
            both += part[rows] @ part[others].T
        return both >= SIMILARITY * (self.sizes[rows, None] + self.sizes[None, others] - both) - 1e-3


def _compare(rows: list[dict]) -> tuple[list[bytes], list[int], list[bytes]]:
    """Texts of a group that have links, how many, and the smallest text that
    each hangs together with."""
    tree, left, right = rows[0]["tree"], rows[0]["left"], rows[0]["right"]
    # Within one block, texts meet where it meets itself.
    rows.sort(key=lambda r: (r["block"] != left, r["text_key"]))
    border = sum(r["block"] == left for r in rows) if left != right else len(rows)
    table = _GramTable([np.frombuffer(r["grams"], np.uint64) for r in rows])
    keys = np.array([r["prefixes"][:tree] for r in rows], np.int64).reshape(len(rows), tree)
    names = sorted(range(len(rows)), key=lambda i: rows[i]["text_key"])
    low = np.empty(len(rows), np.int64)
    low[names] = np.arange(len(rows))
    count = np.zeros(len(rows), np.int64)
    for start in range(0, border, TILE):
        own = slice(start, min(start + TILE, border))
        others = slice(start if left == right else border, len(rows))
        links = table.similar(own, others)
        if left == right:  # each pair once
            links = np.triu(links, 1)
        for earlier in range(tree):
            links &= keys[own, earlier, None] != keys[None, others, earlier]
        count[own] += links.sum(1)
        count[others] += links.sum(0)
        for i in np.flatnonzero(links.any(1)):
            joined = np.append(low[others][links[i]], low[start + i])
            if joined.min() != joined.max():
                low[np.isin(low, joined)] = joined.min()
    found = np.flatnonzero(count)
    return [rows[i]["text_key"] for i in found], count[found].tolist(), [rows[names[low[i]]]["text_key"] for i in found]


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group; groups come one after the other."""
    group, rows = None, []
    found: tuple[list, list, list] = ([], [], [])

    def finish() -> None:
        if len(rows) > 1:
            for column, more in zip(found, _compare(rows)):
                column.extend(more)
        rows.clear()

    names = ["text_key", "links", "low"]
    for batch in batches:
        for row in batch.to_pylist():
            own = (row["tree"], row["prefix"], row["left"], row["right"])
            if own != group:
                finish()
                group = own
            rows.append(row)
        if len(found[0]) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.binary())], names)
            found = ([], [], [])
    finish()
    yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.binary())], names)


def connected(links: DataFrame, node: str, low: str) -> DataFrame:
    """The smallest node that each node hangs together with, as ``root``.

    ``links`` joins each ``node`` to a smaller or equal one. In each round
    every node takes the smallest root among its neighbours and their roots,
    so a chain is worked off in a few rounds.
    """
    edges = links.select(F.col(node).alias("a"), F.col(low).alias("b")).where("a != b").distinct()
    edges = materialize(edges.union(edges.select("b", "a")), "edges")
    roots = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = edges.join(roots.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        jump = roots.select(F.col("a").alias("_at"), F.col("root").alias("_far"))
        stepped = roots.join(near, "a").join(jump, F.col("root") == F.col("_at"), "left")
        new = materialize(stepped.select("a", F.least("root", "near", "_far").alias("root"), F.col("root").alias("was")), "roots")
        changed = new.where("root != was").limit(1).count()
        roots = new.select("a", "root")
        if not changed:
            return roots.withColumnRenamed("a", node)


def maybe_among(df: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """All rows whose ``keys`` are among those of ``wanted``, and few others.

    Every task gets one bit for each hash value of the wanted keys, which stay
    a few megabytes for tables of any size. So most rows without a partner are
    left out before they are sent to a join.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    word, place = F.shiftright("_slot", 6), F.pmod("_slot", F.lit(64)).cast("int")
    bits = wanted.select(slot.alias("_slot")).select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_bit"))
    bits = bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = df.withColumn("_slot", slot).join(F.broadcast(bits), word == F.col("_word"))
    return marked.where(F.getbit("_bits", place) == 1).select(*df.columns)


def similar_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The different texts that have near copies among the others.

    One row for each: ``text_key``, the number of its ``links``, and the
    ``root`` that all texts share which links lead to and from. Texts without
    a word have no links.
    """
    content = F.col(f"`{text}`")
    keyed = docs.select(text_key(content).alias("text_key"), content.alias("text"))
    size = F.octet_length("text")
    texts = keyed.select("text_key", size.alias("size"), _prefixes(F.col("text")).alias("prefixes"))
    texts = texts.groupBy("text_key").agg(F.first("size").alias("size"), F.first("prefixes").alias("prefixes"))
    # Asked any earlier, Spark would work out the prefixes twice, in twice as many Python workers.
    texts = materialize(texts.where("prefixes is not null"), "prefixes")
    placed = texts.select("text_key", "size", F.posexplode("prefixes").alias("tree", "prefix"))
    # A 5-gram begins at every sixth byte or so.
    parts = F.ceil(F.greatest(F.sum("size") / (6 * BLOCK_GRAMS), F.count(F.lit(1)) / BLOCK_TEXTS)).cast("int")
    # Near copies mostly meet again in many trees. The same texts need only the
    # first tree where they meet, and their 5-grams are sent there alone.
    same = [F.bit_xor(F.xxhash64("text_key", F.lit(i))).alias(f"same_{i}") for i in (0, 1)]
    groups = placed.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), parts.alias("parts"), *same).where("n > 1")
    shared = groups.groupBy("n", "same_0", "same_1").agg(F.min(F.struct("tree", "prefix", "parts")).alias("first")).select("first.*")
    shared = materialize(shared, "shared")
    members = materialize(
        maybe_among(placed, ["tree", "prefix"], shared).join(shared, ["tree", "prefix"]).select("tree", "prefix", "text_key", F.pmod(F.xxhash64("text_key"), "parts").cast("int").alias("block"), "parts"),
        "members",
    )
    needed = members.select("text_key").distinct()
    # Most texts have no near copy, and are not sent anywhere. Spark would put a
    # semi join before the one that leaves them out.
    sets = maybe_among(keyed, ["text_key"], needed).join(needed, "text_key").dropDuplicates(["text_key"]).select("text_key", _gram_sets(F.col("text")).alias("grams"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = members.withColumn("_other", other).select(
        "tree", "prefix", "text_key", "block", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right")
    )
    group = ["tree", "prefix", "left", "right"]
    rows = meetings.join(sets.join(texts.drop("size"), "text_key"), "text_key").repartition(*group).sortWithinPartitions(*group)
    links = materialize(rows.mapInArrow(_compare_groups, "text_key binary, links long, low binary"), "links")
    return links.groupBy("text_key").agg(F.sum("links").alias("links")).join(connected(links, "text_key", "low"), "text_key")


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """One document of each group of copies and near copies, as it was.

    A group is all that links lead to and from. Equal texts are copies, also
    those without a word.
    """
    others = similar_texts(docs, text).where("text_key != root").select("text_key")
    keyed = docs.select(text_key(F.col(f"`{text}`")).alias("_text_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    kept = keyed.join(others, F.col("_text_key") == F.col("text_key"), "left_anti").dropDuplicates(["_text_key"])
    return kept.select(*(F.col("_row")[c].alias(c) for c in docs.columns))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of copies and near copies.

    ``class_id`` is the smallest id in the class; ``n_links`` counts the
    different texts that the document's text is similar to, and ``n_copies``
    the other documents with the same text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = similar_texts(docs)
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    texts = keyed.groupBy("text_key").agg(F.min("doc_id").alias("first"), (F.count(F.lit(1)) - 1).alias("n_copies"))
    classed = materialize(texts.join(found, "text_key", "left").withColumn("root", F.coalesce("root", "text_key")), "classes")
    lowest = classed.where("links is not null").groupBy("root").agg(F.min("first").alias("lowest"))
    named = classed.join(lowest, "root", "left").select(
        "text_key", F.coalesce("lowest", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"), "n_copies"
    )
    return keyed.join(named, "text_key").select("doc_id", "class_id", "n_links", "n_copies")
