"""Byte-level BPE encoding and decoding with a lazily built transducer.

The merge ranks are compiled, state by state and only where texts lead, into
a finite-state transducer over bytes. Its states hold every token boundary
that can still be the last one, with the token before it. Each state gives
the token that ends there; the tokens since the last output are emitted once
a state with only one boundary has been passed. No token is longer than the longest
vocabulary entry, so that lookahead is bounded.

What makes this equal to merging by rank: a token sequence is the encoding
of its bytes exactly when each neighbouring pair of tokens is the encoding
of the pair's bytes, so at every byte at most one token can end.

Decoding joins the tokens' bytes; an incremental UTF-8 state machine cuts
the stream at character borders, however the tokens split a character.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Remembered pieces and transducer transitions of a worker; the tables start
#: anew beyond these sizes, which bounds memory and changes no result.
MAX_PIECES = 600_000
MAX_TRANSITIONS = 400_000
#: Bytes of a piece that are read before tokens are put out.
STRIDE = 64
#: Longer pieces are seldom seen again, and are not remembered.
LONGEST_REMEMBERED = 64
#: A rank above all others: this merge never happens.
NEVER = 1 << 60
#: Tokens joined at a time when a text is decoded.
DECODE_CHUNK = 65_536


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Ranks from lines of ``<base64 of the token's bytes> <rank>``."""
    pairs = (line.split() for line in lines)
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], down_to: int = 1) -> list[bytes]:
    """Merge the leftmost pair of lowest rank, again and again, until no pair
    is a token or ``down_to`` parts are left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > down_to:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
        if rank == NEVER:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class MergeTransducer:
    """Encodes pieces of bytes into token ids, building its states on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        #: A trie of the tokens: (node << 8 | byte) -> node, and node -> token.
        self.nodes: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.nodes.setdefault(node << 8 | byte, len(self.nodes) + 1)
            self.ends[node] = rank
        #: The nodes from which a longer token can be reached.
        self.inner = {key >> 8 for key in self.nodes}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs: dict[tuple[int, int], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A hypothesis: trie node of the bytes since its last boundary, and the token before it.
        start = ((0, -1),)
        self.states = [start]
        self.numbers = {start: 0}
        #: The token that ends where each state is reached, and its length.
        self.ended = [-1]
        self.sizes = [0]
        #: States with one hypothesis: no token up to there can change any more.
        self.settled: set[int] = set()
        self.moves: dict[int, int] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge gives ``token``; None if no merge does."""
        if token not in self.halves:
            found = None
            if len(token) > 1:
                parts = merge_by_rank(token, self.ranks, down_to=2)
                if len(parts) == 2 and b"".join(parts) in self.ranks:
                    found = tuple(parts)
            self.halves[token] = found
        return self.halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at the left (0) or right (1) edge while
        ``token`` is merged, from its single byte up, each with the rank of
        the merge that takes it up."""
        edge = self.edges[side].get(token)
        if edge is None:
            part, taken, edge = self.tokens[token], NEVER, []
            while part is not None:
                edge.append((part, taken))
                taken = self.ranks[part]
                halves = self._halves(part)
                part = halves[side] if halves else None
            edge = self.edges[side][token] = edge[::-1]
        return edge

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``: no merge across their
        border comes first while either of them is being put together."""
        ok = self.pairs.get((before, token))
        if ok is None:
            ok = len(self.tokens[token]) == 1 or self._halves(self.tokens[token]) is not None
            if ok and before >= 0:
                left, right = self._edge(before, 1), self._edge(token, 0)
                i = j = 0
            while ok and before >= 0:
                (a, a_taken), (b, b_taken) = left[i], right[j]
                across = self.ranks.get(a + b, NEVER)
                # Of equal ranks, the merge further left comes first.
                if across < a_taken and across <= b_taken and across != NEVER:
                    ok = False
                elif a_taken == b_taken == NEVER:
                    break
                elif a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
            self.pairs[before, token] = ok
        return ok

    def _move(self, state: int, byte: int) -> int:
        """The next state. One token alone can end at this byte."""
        grown = []
        ended = None
        for node, before in self.states[state]:
            node = self.nodes.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                grown.append((node, before))
            if ended is None:
                token = self.ends.get(node)
                if token is not None and self._fits(before, token):
                    ended = token
        if ended is None:
            raise ValueError("the vocabulary lacks a single byte")
        grown.append((0, ended))
        key = tuple(grown)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.ended.append(ended)
            self.sizes.append(len(self.tokens[ended]))
            if len(key) == 1:
                self.settled.add(number)
        self.moves[state << 8 | byte] = number
        return number

    def _trace(self, path: list[int]) -> list[int]:
        """The tokens that lead to the last byte, given the state after each."""
        out, at = [], len(path)
        while at:
            state = path[at - 1]
            out.append(self.ended[state])
            at -= self.sizes[state]
        out.reverse()
        return out

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.moves) > MAX_TRANSITIONS:
            self._restart()
        if len(self.pairs) > MAX_TRANSITIONS:
            self.pairs.clear()
        out: list[int] = []
        path: list[int] = []
        state = 0
        known = self.moves.get
        for start in range(0, len(piece), STRIDE):
            if start:
                # What comes before the last settled state cannot change any more.
                recent = range(len(path), max(len(path) - STRIDE, 0), -1)
                if cut := next((at for at in recent if path[at - 1] in self.settled), 0):
                    out += self._trace(path[:cut])
                    del path[:cut]
            for byte in piece[start : start + STRIDE]:
                state = known(state << 8 | byte) or self._move(state, byte)
                path.append(state)
        return out + self._trace(path)


class PieceIds(dict):
    """Token ids of pieces of text, as the bytes of 32-bit integers, worked out
    when first asked for."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > LONGEST_REMEMBERED:
            return array("i", self.transducer.encode(piece.encode())).tobytes()
        if 2 * len(self) >= MAX_PIECES:
            # What has not been asked for since the last time is forgotten.
            self.older = dict(self)
            self.clear()
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
        self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _splitters() -> tuple[re.Pattern, regex.Pattern]:
    """The split pattern for texts of the basic plane, with its classes
    written out so that the quicker standard module runs it, and for others."""
    plane = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    letters, numbers, spaces = (
        "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(kind, plane))
        for kind in (r"\p{L}+", r"\p{N}+", r"\s+")
    )
    quick = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    quick = quick.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    quick = quick.replace(r"\S", f"[^{spaces}]").replace(r"\s", f"[{spaces}]")
    return re.compile(quick), regex.compile(SPLIT_PATTERN)


def split_text(text: str) -> list[str]:
    """The pieces of ``text`` that are encoded separately."""
    quick, full = _splitters()
    return (quick if text.isascii() or max(text) < "\U00010000" else full).findall(text)


class StreamDecoder:
    """Turns a stream of token ids into text, holding back the bytes of a
    character until its last one has come."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.held = b""

    def feed(self, ids: Iterable[int]) -> bytes:
        """The whole characters that ``ids`` complete, as UTF-8."""
        data = self.held + b"".join(map(self.tokens.__getitem__, ids))
        cut = len(data)
        for back in range(1, min(4, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a leading byte: 2, 3 or 4 bytes are due
                due = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                cut -= back if due > back else 0
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut]

    def finish(self) -> bytes:
        """What is left when the stream ends within a character."""
        held, self.held = self.held, b""
        return held


@lru_cache(maxsize=2)
def _piece_ids(ranks: bytes) -> PieceIds:
    return PieceIds(MergeTransducer(parse_ranks(ranks.decode().splitlines())))


def _shared_ranks(df: DataFrame, ranks_path: str):
    """Send the vocabulary (about a megabyte, whatever the data) to all workers."""
    with open(ranks_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    NULL and empty texts get an empty array. Other columns pass through; a
    column already named ``into`` is replaced. ``ranks_path`` is a file of
    base64 tokens and ranks that the driver can open.
    """
    ranks = _shared_ranks(df, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = _piece_ids(ranks.value)
        ids = []
        ends = [0]
        for item in texts:
            ids.append(b"".join(map(pieces.__getitem__, split_text(item.as_py() or ""))))
            ends.append(ends[-1] + len(ids[-1]) // 4)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return df.withColumn(into, encode(F.col(f"`{text}`")))


def decode_tokens(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for (NULL: none).

    Ids outside the vocabulary raise an error. A column already named
    ``into`` is replaced.
    """
    ranks = _shared_ranks(df, ranks_path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = _piece_ids(ranks.value).transducer.tokens
        out = []
        for item in lists:
            decoder, text = StreamDecoder(tokens), []
            if item.is_valid:
                values = item.values.to_numpy(zero_copy_only=False)
                for at in range(0, len(values), DECODE_CHUNK):
                    text.append(decoder.feed(values[at : at + DECODE_CHUNK].tolist()))
            out.append(b"".join((*text, decoder.finish())))
        return pa.array(out, pa.binary())

    return df.withColumn(into, decode(F.col(f"`{ids}`")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again.

    One row per document: the number of tokens and the SHA-256 of the ids,
    written in decimal and joined by commas, and of the decoded bytes. The
    vocabulary is ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokens = decode_tokens(encode_texts(docs, ranks).drop("text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
