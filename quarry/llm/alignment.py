"""How the tokens of two tokenizers correspond, over a whole corpus.

Whole texts are encoded by both. Groups end wherever tokens of both end at the
same byte, and tokens that overlap are linked. Both are worked out for some
megabytes of text at a time, with arrays over all their tokens, so nothing has
to be remembered from one text to the next.

A pair of ids counts once for every document in which it is linked; the pairs
of a document are then weighed by these counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from quarry.llm.bpe import SPLIT_PATTERN
from quarry.llm.dictionaries import DICTIONARY, corpus_counts, numbered, one_list, pack_numbers, text_blocks, unpack_numbers, with_counts
from quarry.session import materialize

#: Bytes of text that are held as token ids at a time.
BLOCK_BYTES = 4_000_000


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: itself,
    or for the others, in order, the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])


def byte_level_ranks(model: str) -> dict[bytes, int]:
    """The bytes and id of each token of a byte-level BPE tokenizer, given as JSON.

    Ids have to rise in the order of merges, as they do in vocabularies from
    training, so that they can stand for the ranks of merges. Special tokens
    are left out.
    """
    given = json.loads(model)
    vocabulary, symbols = given["model"]["vocab"], _byte_of_symbol()
    merges = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in given["model"]["merges"]]
    if given["pre_tokenizer"]["type"] != "ByteLevel" or given["normalizer"] or merges != sorted(merges):
        raise ValueError("not a byte-level tokenizer whose ids follow its merges")
    special = {t["content"] for t in given["added_tokens"]}
    return {bytes(map(symbols.get, token)): i for token, i in vocabulary.items() if token not in special}


def _decimals(count: int) -> np.ndarray:
    """A row for each number below ``count``: its digits after zero bytes, and a place for what follows it."""
    width = len(str(count - 1))
    places = np.arange(count)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    digits = np.where(places > 0, places % 10 + ord("0"), 0)
    digits[0, -1] = ord("0")
    return np.pad(digits.astype(np.uint8), ((0, 0), (0, 1)))


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(byte_level.decode())
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        names = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([names.get(i, b"") for i in range(max(names) + 1)])
        pieces_ = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.b = Vocabulary([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces_])
        self.decimals = _decimals(max(len(self.a.sizes), len(self.b.sizes)))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none if one of them changes the text."""
        if text:
            spelled = " " + text
            data = spelled.encode()
            a = self.first.encode_to_numpy(spelled, disallowed_special=())
            b = self.second.encode(text, num_threads=1)
            # The first one can only leave bytes out; the second one may also write others.
            if self.a.sizes[a].sum() == len(data) and b"".join(map(self.b.tokens.__getitem__, b)) == data:
                return a, np.array(b, np.uint32)
        return np.empty(0, np.uint32), np.empty(0, np.uint32)

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its groups as text, their number and that of its
        links; and the links of all texts."""
        a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
        if not len(a):
            none = np.zeros(len(encoded), np.int64)
            return [b""] * len(encoded), none, none, none[:0]
        # Texts stand one after the other, so each begins after a shared end.
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        in_a, in_b = np.zeros((2, a_ends[-1] + 1), bool)
        in_a[a_ends] = in_b[b_ends] = True
        a_last, b_last = in_b[a_ends], in_a[b_ends]
        # How many tokens there are up to the end of each group.
        a_at, b_at = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (a_last, b_last))
        # Of each group, the first tokenizer's tokens are written before the second one's.
        places = np.arange(len(a)) + np.repeat(b_at[:-1], np.diff(a_at)), np.arange(len(b)) + np.repeat(a_at[1:], np.diff(b_at))
        ids, after = np.empty(len(a) + len(b), np.uint32), np.empty(len(a) + len(b), np.uint8)
        for own, at, last, mark in zip((a, b), places, (a_last, b_last), b"|;"):
            ids[at], after[at] = own, np.where(last, np.uint8(mark), np.uint8(ord(",")))
        written = self.decimals[ids]
        written[:, -1] = after
        filled = written != 0
        text = written[filled].tobytes()
        # Between two neighbouring ends, whichever side they are of, one token of each side overlaps.
        ends = np.flatnonzero(in_a | in_b)
        links = a[np.cumsum(in_a)[ends - 1]].astype(np.int64) << 32 | b[np.cumsum(in_b)[ends - 1]]
        a_counts, b_counts = (np.concatenate(([0], np.cumsum([len(e[side]) for e in encoded]))) for side in (0, 1))
        n_links = np.diff(np.searchsorted(ends, np.concatenate(([0], a_ends))[a_counts], side="right"))
        n_groups = np.diff(np.searchsorted(a_at, a_counts))
        borders = np.concatenate(([0], np.cumsum(filled.sum(axis=1))))[a_counts + b_counts]
        return [text[i : max(i, j - 1)] for i, j in zip(borders, borders[1:])], n_groups, n_links, links


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


NUMBERS = ("n_a", "n_b", "n_groups")


def align_tokenizers(df: DataFrame, text: str, byte_level: str, pieces: str, keep: list[str], digest: bool = False) -> DataFrame:
    """Align two tokenizers on every text and weigh the links over all texts.

    ``byte_level`` is the JSON file of a byte-level BPE tokenizer and
    ``pieces`` a SentencePiece model; the driver reads both. The first one is
    given each text with a space before it, as the second one adds it. Texts
    that are NULL or empty, or that one of them does not give back byte by
    byte, have no tokens.

    Returns the columns ``keep``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links whose id pair is linked in as many
    documents as any pair of the first id; ``count_sum``, the documents of each
    link's pair added up; and ``groups``, as in ``a1,a2|b1;a3|b2,b3`` (or its
    SHA-256 if ``digest`` is set), which is empty without tokens.
    """
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = df.sparkSession.sparkContext.broadcast(tuple(files))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for number, batch in text_blocks(batches, "text", BLOCK_BYTES):
            encoded = [aligner.encode(t.as_py()) for t in batch["text"]]
            groups, n_groups, n_links, links = aligner.align(encoded)
            if digest:
                groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
            keys, numbers = numbered(links)
            # A document counts once for each pair, however often it links it.
            width = max(len(keys), 1)
            held = np.unique(np.repeat(np.arange(len(batch)), n_links) * width + numbers) % width
            counts = [np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1)]
            rows = pa.StructArray.from_arrays([batch["row"], *map(pa.array, (*counts, n_groups.astype(np.int64))), pa.array(groups).cast(pa.string())], ["row", *NUMBERS, "groups"])
            lists = [rows, n_links.astype(np.int64), keys, np.bincount(held, minlength=len(keys))]
            yield pa.RecordBatch.from_arrays([pa.array([number]), *map(one_list, lists), pa.array([pack_numbers(numbers)])], packed.names)

    texts = df.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{text}`").alias("text"))
    row = T.StructType([T.StructField("row", texts.schema["row"].dataType), *(T.StructField(c, T.LongType()) for c in NUMBERS), T.StructField("groups", T.StringType())])
    packed = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(row)), T.StructField("sizes", T.ArrayType(T.LongType())), *DICTIONARY
    ])
    packs = materialize(texts.mapInArrow(pack, packed), "aligned")
    counts = corpus_counts(packs)
    # One row for each id of the first vocabulary at most.
    most = counts.where("key is not null").groupBy(F.shiftright("key", 32).alias("a")).agg(F.max("times").alias("times")).toArrow()
    highest = np.zeros(max(most["a"].to_pylist(), default=0) + 1, np.int64)
    highest[most["a"].to_numpy()] = most["times"].to_numpy()

    def weigh(block: dict[str, pa.Array], documents: np.ndarray) -> pa.Table:
        sizes = block["sizes"].flatten().to_numpy()
        borders = np.concatenate(([0], np.cumsum(sizes)))
        numbers = unpack_numbers(block["numbers"][0].as_py(), borders[-1])
        best = documents == highest[block["keys"].flatten().to_numpy() >> 32]

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values[numbers], dtype=np.int64)))[borders])

        return pa.table({"row": block["rows"].flatten(), "n_links": sizes, "n_best": total(best), "count_sum": total(documents)})

    weighed = T.StructType([T.StructField("row", row), *(T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum"))])
    # Blocks without a link have an empty dictionary, but their rows count as well.
    return with_counts(packs.drop("times"), counts, weigh, weighed).select(
        *(F.col("row.row")[c].alias(c) for c in keep), *(F.col("row")[c].alias(c) for c in NUMBERS), "n_links", "n_best", "count_sum", F.col("row.groups").alias("groups")
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokenizers(docs, "text", *files, keep=["doc_id"], digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
