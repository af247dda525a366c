"""Sequences of keys in blocks, each with a dictionary of its own.

What is known of a key in the whole corpus (a word's count, say) has to meet
every place where the key stands. Instead of joining these places, some
megabytes of text form a block, in which numbers stand for the keys. Only the
dictionaries are joined: however frequent a key is, it comes once for a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 16_000_000
#: The columns of a dictionary: the keys, how often each counts in the block,
#: and the sequence of the keys' numbers.
DICTIONARY = [T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType())), T.StructField("numbers", T.BinaryType())]


def text_blocks(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches into blocks, each with a number that no other block of the table has."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield number, batch.slice(first, last - first)
            number += 1
            first = last


def one_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """An array as the only item of an array of lists."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, the most frequent first, and each key's number among them."""
    found = pa.array(keys).dictionary_encode()
    own, numbers = found.dictionary.to_numpy(), found.indices.to_numpy()
    order = np.argsort(-np.bincount(numbers, minlength=len(own)), kind="stable")
    rank = np.empty(len(own), np.uint32)
    rank[order] = np.arange(len(own))
    return own[order], rank[numbers]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers compressed: their upper bytes, mostly zeros, come together."""
    return pa.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_numbers(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack_numbers` was given."""
    planes = np.frombuffer(pa.decompress(data, 4 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, count).T).view(np.uint32).ravel()


def corpus_counts(blocks: DataFrame) -> DataFrame:
    """How often each key counts in all blocks together.

    One row for the place ``at`` of every key in the dictionary of every
    ``block``. Of the rows for the same key, one alone has it as ``key``.
    """
    entries = blocks.select("block", F.posexplode(F.arrays_zip("keys", "times")).alias("at", "entry"))
    same = Window.partitionBy("entry.keys")
    return materialize(
        entries.select(
            "block", "at", F.sum("entry.times").over(same).alias("times"),
            F.when(F.col("block") == F.min("block").over(same), F.col("entry.keys")).alias("key"),
        ),
        "counts",
    )


def with_counts(
    blocks: DataFrame, counts: DataFrame, compute: Callable[[dict[str, pa.Array], np.ndarray], pa.Table], schema: T.StructType
) -> DataFrame:
    """Call ``compute`` with the columns of each block and the counts of its
    keys in the whole corpus, in the order of its dictionary."""

    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        times = np.empty(len(counts), np.int64)
        times[counts["at"].to_numpy()] = counts["times"].to_numpy()
        return compute({c: block[c].combine_chunks() for c in block.column_names}, times)

    entries = counts.select(F.col("block").alias("of_block"), "at", "times")
    return blocks.groupBy("block").cogroup(entries.groupBy("of_block")).applyInArrow(run, schema)
