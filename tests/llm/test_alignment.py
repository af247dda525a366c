"""Aligned tokens against a plain comparison of all byte ranges."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from quarry.llm import alignment
from quarry.llm.bpe import parse_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """Spans of both tokenizers' tokens, by other ways than the library's."""
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")) as file:
        ranks = parse_ranks(file)
    token = {i: t for t, i in ranks.items()}
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def spans(text):
        a = [(i, token[i]) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return [], []
        out = []
        for side in (a, b):
            at, found = 0, []
            for i, t in side:
                found.append((i, at, at + len(t)))
                at += len(t)
            out.append(found)
        return out

    return spans


def expected(texts, spans):
    sides = [spans(t or "") for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in sides]
    documents = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for (a, b), own in zip(sides, links):
        groups, at = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(t[0]) for t in side if at < t[2] <= end) for side in (a, b)))
            at = end
        yield len(a), len(b), len(groups), len(own), sum(documents[p] == most[p[0]] for p in own), sum(documents[p] for p in own), ";".join(groups)


def made_up_texts():
    rng = random.Random(2)
    words = ["the", "Naïve", "tokenizer", "x", "2024", "日本語のテキスト", "👩‍🚀", "unbelievably", "don't", "<s>", "<|endoftext|>", "  ", "\n", "\t", "ẞ", "é", "--", "<0x41>"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return texts + texts[:5] + [None, "", " ", "▁", "a▁b", "\x00", "ab" * 400, " lead", "trail "]


@pytest.mark.parametrize("parts", [1, 6])
def test_whole_results(spark, plain, parts):
    texts = made_up_texts()
    rows = [(i, t, f"r{i}") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n_a int, text string, `b.c` string").repartition(parts)
    found = alignment.align_tokenizers(df, "text", *FILES, keep=["n_a", "b.c"])
    assert found.columns == ["n_a", "b.c", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = {r[0]: tuple(r) for r in found.collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(expected(texts, plain)):
        assert got[i][1:] == (f"r{i}", *want), texts[i]


def test_documents(spark, plain, tmp_path):
    texts = ["one text", None, "one text"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    want = [(*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "") for w in expected(texts, plain)]
    assert found == dict(enumerate(want)) and found[1] == (0, 0, 0, 0, 0, 0, "")


def test_only_texts_without_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id int, text string")
    found = alignment.align_tokenizers(df, "text", *FILES, keep=["id"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 0, 0, 0, 0, 0, ""), (2, 0, 0, 0, 0, 0, 0, "")]
    assert alignment.align_tokenizers(df.where("id > 2"), "text", *FILES, keep=["id"]).count() == 0


def test_no_memory_is_kept_for_words_seen_once():
    files = []
    for path in FILES:
        with open(path, "rb") as file:
            files.append(file.read())
    aligner = alignment.Aligner(*files)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("aeinrstlo") for _ in range(9)) for _ in range(1000)) for _ in range(30)]
    tracemalloc.start()
    for text in texts:
        aligner.align([aligner.encode(text)])
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 1e6
