"""A hidden Markov language model: how probable is each text?

Each word is emitted by a latent state that depends on the one before. The
model is trained by Baum-Welch: every task adds up the expected counts of its
texts, and the sums over all tasks give the next round's probabilities.

Every word of the corpus is counted. A frequent word has a probability of its
own in each state; the rest appear there as one class, within which the counts
decide. That bounds the table that all tasks need. A state's words are mixed
with the overall frequencies, which also have a share for unseen words.

A score is the exact likelihood of the whole text, summed over all paths
through the states by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.dictionaries import DICTIONARY, corpus_counts, numbered, one_list, pack_numbers, text_blocks, unpack_numbers, with_counts
from quarry.llm.words import blocks, mix
from quarry.session import materialize

STATES = 8
ROUNDS = 5
#: At most so many words, the most frequent ones, are no part of the class of rare words.
FREQUENT = 100_000
#: The share of a state's words that follow the overall frequencies.
COMMON = 0.3
#: At the start, a state is left so seldom, and its words differ by this much.
STAY, CONTRAST = 0.95, 3.0
#: In training, longer texts count as several; scores are of whole texts.
STRETCH = 512
#: Words whose states are worked out at a time in training.
SLICE = 250_000
ADDED = 0.1
#: The key of the end of a text; words have fingerprints as keys.
END = 0
#: Words of the table of expected counts in one row.
PART = 4096


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers, with each word's count in training."""
    for number, batch in text_blocks(batches, "text"):
        hashes, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for block in blocks(pc.ascii_lower(batch["text"])):
            starts, ends, owners = block.words()
            counts = np.bincount(owners, minlength=len(block.offsets) - 1)
            hashes.append(np.insert(block.fingerprints(starts, ends).view(np.int64), np.cumsum(counts), END))
            sizes.append(counts + 1)
        sizes = np.concatenate(sizes)
        keys, numbers = numbered(np.concatenate(hashes))
        trains = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        times = np.bincount(numbers[np.repeat(trains, sizes)], minlength=len(keys))
        lists = map(one_list, (batch["row"], trains, sizes, keys, times))
        yield pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([pack_numbers(numbers)])], ["block", "rows", "trains", "sizes", *(f.name for f in DICTIONARY)])


@dataclass
class Model:
    """Probabilities of classes of words, of first states and of moves.

    Class 0 has the rare and the unseen words, and each frequent word is a
    class; ``keys`` has their keys in ascending order.
    """

    words: int
    different: int
    keys: np.ndarray
    #: The overall probability of each class.
    overall: np.ndarray
    #: The probability of each class as one of a state's own words.
    own: np.ndarray
    first: np.ndarray
    moves: np.ndarray

    def frequencies(self, times: np.ndarray) -> np.ndarray:
        """The overall probability of words that occur so many times."""
        return (times + ADDED) / (self.words + ADDED * (self.different + 1))

    def classes(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at + 1, 0) if len(self.keys) else np.zeros(len(keys), np.int64)

    def emissions(self) -> np.ndarray:
        return (1 - COMMON) * self.own + COMMON * self.overall[:, None]


def _first_model(counts: DataFrame) -> Model:
    """Overall frequencies, and states whose words differ a little: each word is
    dealt out unevenly by its key, which is alike at every size of the corpus."""
    words = counts.where("key is not null and times > 0").select("key", "times")
    # Counts in steps of about a twentieth: some hundred rows.
    steps = words.groupBy(F.floor(20 * F.log("times")).alias("step")).agg(F.min("times").alias("least"), F.count(F.lit(1)).alias("n"), F.sum("times").alias("times"))
    steps = steps.orderBy(F.desc("step")).collect()
    least, taken = None, 0
    for step in steps:
        taken += step.n
        if taken > FREQUENT:
            break
        least = step.least
    frequent = words.where(F.col("times") >= least if least else F.lit(False)).toArrow().sort_by("key")
    keys, times = frequent["key"].to_numpy(), frequent["times"].to_numpy()
    model = Model(sum(s.times for s in steps), sum(s.n for s in steps), keys, np.empty(0), np.empty(0), np.full(STATES, 1 / STATES), np.full((STATES, STATES), (1 - STAY) / (STATES - 1)))
    np.fill_diagonal(model.moves, STAY)
    own = model.frequencies(times)
    model.overall = np.concatenate(([1 - own.sum()], own))
    draws = [mix(keys.view(np.uint64) + np.uint64(s + 1)) / 2.0**64 for s in range(STATES)]
    model.own = np.vstack((np.ones(STATES), np.exp(CONTRAST * np.column_stack(draws)))) * model.overall[:, None]
    model.own /= model.own.sum(0)
    return model


def _stretches(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each text's stretches, the longest first."""
    parts = -(-sizes // limit)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + part * limit
    lengths = np.minimum(np.repeat(sizes, parts) - part * limit, limit)
    order = np.argsort(-lengths, kind="stable")
    return starts[order], lengths[order]


def _active(lengths: np.ndarray) -> np.ndarray:
    """How many sequences go on at each step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def expected_counts(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, emit: np.ndarray, first: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected words, first states and moves of stretches of ``words``, the
    longest first, by the forward-backward recursion."""
    active = _active(lengths)
    steps = np.concatenate(([0], np.cumsum(active)))
    # Step by step, the words of all sequences that are still going on.
    step = np.repeat(np.arange(len(active)), active)
    words = words[starts[np.arange(steps[-1]) - steps[step]] + step]
    seen = emit[words]
    ahead = np.empty_like(seen)
    scales = np.empty((len(words), 1))
    now = first * seen[: steps[1]]
    for i, (a, b) in enumerate(zip(steps, steps[1:])):
        if i:
            now = now[: b - a] @ moves
            now *= seen[a:b]
        scales[a:b] = now.sum(1, keepdims=True)
        now /= scales[a:b]
        ahead[a:b] = now
    moved = np.zeros_like(moves)
    seen /= scales
    back = np.ones((active[-1], emit.shape[1]))
    for i in range(len(active) - 1, -1, -1):
        a, b = steps[i], steps[i + 1]
        following = back * seen[a:b]
        # From here on, ``ahead`` has what each state is to be held for.
        before = ahead[steps[i - 1] : a] if i else None
        ahead[a:b] *= back
        if i:
            moved += before[: b - a].T @ following
            back = np.ones((a - steps[i - 1], emit.shape[1]))
            back[: b - a] = following @ moves.T
    by_word = np.column_stack([np.bincount(words, ahead[:, s], len(emit)) for s in range(emit.shape[1])])
    return by_word, ahead[: steps[1]].sum(0), moved * moves


def log10_likelihoods(words: np.ndarray, sizes: np.ndarray, emit: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The exact log10 likelihood of each whole text, by the forward recursion."""
    ends = np.cumsum(sizes)
    order = np.argsort(-sizes, kind="stable")
    starts = (ends - sizes)[order]
    found = np.zeros(len(sizes))
    now = np.tile(first, (len(sizes), 1))
    for i, count in enumerate(_active(sizes)):
        now = now[:count] @ moves if i else now
        now *= emit[words[starts[:count] + i]]
        scales = now.sum(1)
        now /= scales[:, None]
        found[:count] += np.log10(scales)
    return found[np.argsort(order)]


def _train(packs: DataFrame, model: Model) -> Model:
    """One round of Baum-Welch over all texts that are not held out."""
    shared = packs.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        emit = model.emissions()
        # After the classes: a row for the moves from each state, and one for first states.
        sums = np.zeros((len(emit) + STATES + 1, STATES))
        for batch in batches:
            for block in batch.to_struct_array():
                sizes, trains, keys = (block[c].values.to_numpy(zero_copy_only=False) for c in ("sizes", "trains", "keys"))
                words = model.classes(keys)[unpack_numbers(block["numbers"].as_py(), sizes.sum())][np.repeat(trains, sizes)]
                starts, lengths = _stretches(sizes[trains], STRETCH)
                parts = np.cumsum(lengths) // SLICE
                for part in np.unique(parts):
                    at = np.flatnonzero(parts == part)
                    for place, found in zip((slice(0, len(emit)), -1, slice(len(emit), -1)), expected_counts(words, starts[at], lengths[at], emit, model.first, model.moves)):
                        sums[place] += found
        parts = [sums[i : i + PART].astype(np.float32).ravel() for i in range(0, len(sums), PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.float32()))], ["part", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([row.values.to_numpy() for chunk in rows["sums"].chunks for row in chunk], 0, np.float64)
        return pa.table({"part": rows["part"][:1], "sums": pa.array([total.astype(np.float32)], pa.list_(pa.float32()))})

    schema = "part int, sums array<float>"
    found = packs.select("trains", "sizes", "keys", "numbers").mapInArrow(expect, schema).groupBy("part").applyInArrow(add, schema).toArrow().sort_by("part")
    sums = found["sums"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, STATES)
    emit = model.emissions()
    # What the overall frequencies explain teaches a state nothing about its own words.
    own = sums[: len(emit)] * (1 - COMMON) * model.own / emit + 1e-9 * model.overall[:, None]
    first, moves = sums[-1] + ADDED, sums[len(emit) : -1] + ADDED
    return Model(model.words, model.different, model.keys, model.overall, own / own.sum(0), first / first.sum(), moves / moves.sum(1, keepdims=True))


def score_texts(df: DataFrame, text: str, held_out: Column, keep: list[str]) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Returns the columns ``keep`` and ``held_out``, ``n_tokens`` (words and the
    end of the text), ``n_known`` (of these, those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word frequencies
    alone) and ``score`` (by the model). NULL texts count as empty: their only
    token is the end. A NULL in ``held_out`` counts as false.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in keep))
    texts = df.select(row.alias("row"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").alias("text"))
    row_type = texts.schema["row"].dataType
    packed = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(row_type)), T.StructField("trains", T.ArrayType(T.BooleanType())),
        T.StructField("sizes", T.ArrayType(T.LongType())), *DICTIONARY,
    ])
    packs = materialize(texts.mapInArrow(_pack, packed), "word-numbers")
    counts = corpus_counts(packs)
    model = _first_model(counts)
    for _ in range(ROUNDS if model.words else 0):
        model = _train(packs, model)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(block: dict[str, pa.Array], times: np.ndarray) -> pa.Table:
        model = shared.value
        sizes = block["sizes"].flatten().to_numpy()
        numbers = unpack_numbers(block["numbers"][0].as_py(), sizes.sum())
        classes = model.classes(block["keys"].flatten().to_numpy())
        single = np.log10(model.frequencies(times))
        within = np.where(classes == 0, single - np.log10(model.overall[0]), 0.0)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "row": block["rows"].flatten(),
            "held_out": pc.invert(block["trains"].flatten()),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((times > 0)[numbers].astype(np.int64), starts),
            "base_score": np.add.reduceat(single[numbers], starts),
            "score": np.add.reduceat(within[numbers], starts) + log10_likelihoods(classes[numbers], sizes, model.emissions(), model.first, model.moves),
        })

    scored = T.StructType([
        T.StructField("row", row_type), T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
    ])
    return with_counts(packs.drop("times"), counts, score, scored).select(
        *(F.col("row")[c].alias(c) for c in keep), "held_out", "n_tokens", "n_known", F.lit(model.words).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model of nine tenths of them.

    Held out are the documents whose id, as text, has a CRC-32 divisible by ten.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(docs, "text", held_out, ["doc_id"])
