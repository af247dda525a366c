"""Quality rules: fixed limits, then robust multivariate outliers.

Each document gets a few counts. Two limits reject the hopeless; the rest are
judged by their distance from what is usual for their language and source.
Centre and covariance come from the three quarters of a group's documents
that lie closest together (minimum covariance determinant), so that junk
does not widen the norm that it is held against. The search repeats one
step over all documents of all groups at once: estimate, measure distances,
keep the nearest share, estimate again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import Block, blocks, mix, runs_of
from quarry.session import materialize

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_stutters",
)
SYMBOLS = b"#*$%&|<>"
#: Marks that running text uses sparingly.
MARKS = b"!?=_~^{}[]/\\\\"
#: Words in a window that is looked for again in the same text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: The least standard deviation of each measure: differences well below it
#: are never odd, even in a group whose documents all have the same value.
MEASURES = {
    "word_length": 0.10,
    "symbols": 0.06,
    "capitals": 0.05,
    "marks": 0.06,
    "dup_lines": 0.08,
    "repeats": 0.10,
    "stutters": 0.06,
}
#: Share of a group that the estimates rest on.
CORE_SHARE = 0.75
STEPS = 3
#: Groups with fewer documents are held against the estimates over all.
MIN_GROUP = 200
#: Documents further than this from the centre are rejected.
MAX_DISTANCE = 3.5


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SYMBOL, IS_MARK = _flags(SYMBOLS), _flags(MARKS)
IS_CAPITAL = _flags(bytes(range(65, 91)))


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """Marks each value that has an equal one before it."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each value that occurs twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = True
    marked[order[:-1][same]] = True
    return marked


def _count_block(block: Block) -> list[np.ndarray]:
    data, texts = block.data, len(block.offsets) - 1
    starts, ends, owners = block.words()

    def per_text(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=texts)

    def own_key(owner: np.ndarray) -> np.ndarray:
        return mix(owner.astype(np.uint64) + np.uint64(1))

    characters = (data & 0xC0) != 0x80
    spaces = np.isin(data, (9, 10, 11, 12, 13, 32))

    breaks = np.unique(np.concatenate((block.offsets[:-1], np.flatnonzero(data == 10) + 1)))
    breaks = breaks[breaks < len(data)]
    line_ends = np.append(breaks[1:], len(data))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, breaks)
    breaks, line_ends = breaks[with_word], line_ends[with_word]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    line_owner = block.owners(breaks)
    copies = _later_copies(block.fingerprints(breaks, line_ends) ^ own_key(line_owner))

    words = block.fingerprints(starts, ends)
    stutters = owners[1:][(words[1:] == words[:-1]) & (owners[1:] == owners[:-1])]
    runs, at = runs_of(words, owners, WINDOW)
    again = at[_repeated(runs ^ own_key(owners[at]))]
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    covered = np.cumsum(change)[:-1] > 0

    # Capitals of Latin-1 follow the byte C3.
    capitals = IS_CAPITAL[data]
    capitals[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return [
        per_text(owners),
        block.count(characters & ~spaces),
        block.count(IS_SYMBOL[data]),
        per_text(line_owner[copies]),
        per_text(owners[covered]),
        per_text(line_owner),
        block.count(capitals),
        block.count(IS_MARK[data]),
        per_text(stutters),
    ]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def _count(texts: pa.Array) -> pa.Array:
    found = [_count_block(block) for block in blocks(texts)]
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)] or [pa.array([], pa.int64())] * len(COUNTS)
    return pa.StructArray.from_arrays(columns, names=list(COUNTS))


def text_counts(text: Column) -> Column:
    """The counts of each whole text, as a struct; NULL counts as empty.

    ``n_repeat_words`` counts the words inside 8-word windows that occur
    twice or more in the text, ``n_dup_lines`` the lines with a word that
    equal an earlier line.
    """
    return _count(text)


def fails_limits(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    words = counts["n_words"]
    return (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def measures(counts: Column) -> list[Column]:
    """The vector that distances are taken between: logarithms and shares,
    drawn towards zero for short texts, whose shares say little."""
    words = counts["n_words"] + 20.0
    letters = counts["word_chars"] + 100.0
    return [
        F.log((counts["word_chars"] + 100.0) / words),
        F.log1p(counts["n_symbols"] / words),
        counts["n_capitals"] / letters,
        F.log1p(counts["n_marks"] / words),
        counts["n_dup_lines"] / (counts["n_lines"] + 5.0),
        counts["n_repeat_words"] / words,
        F.log1p(counts["n_stutters"] / words),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _inverse(covariances: pa.Array) -> pa.Array:
    """Invert covariance matrices, given and returned row by row, after
    adding the least variance of each measure."""
    size = len(MEASURES)
    floor = np.diag(np.square(list(MEASURES.values())))
    flat = np.array(covariances.to_pylist(), float).reshape(-1, size, size)
    return pa.array(list(np.linalg.inv(np.nan_to_num(flat) + floor).reshape(-1, size * size)), pa.list_(pa.float64()))


def distance(vector: Column, centre: Column, inverse: Column) -> Column:
    """Mahalanobis distance."""
    size = len(MEASURES)
    off = [vector[i] - centre[i] for i in range(size)]
    terms = [off[i] * off[j] * inverse[i * size + j] for i in range(size) for j in range(size)]
    return F.sqrt(F.greatest(reduce(lambda a, b: a + b, terms), F.lit(0.0)))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group."""
    size, x = len(MEASURES), F.col("vector")
    sums = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*(F.avg(x[i]) for i in range(size))).alias("centre"),
        *(F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(size) for j in range(i, size)),
    )
    matrix = F.array(*(F.col(f"c{min(i, j)}_{max(i, j)}") for i in range(size) for j in range(size)))
    return sums.select("group", "rows", "centre", _inverse(matrix).alias("inverse"))


def fit_norms(vectors: DataFrame) -> DataFrame:
    """Robust centre and inverse covariance of the column ``vector`` for each
    value of the column ``group``.

    The first core is what lies nearest the medians; each step then keeps
    the nearest ``CORE_SHARE`` of the group by the distance so far. All rows
    of all groups take part in every step. The norms and limits of all groups
    are written before rows meet them, so that Spark knows their size and
    sends them to the rows, however many of these belong to one group.
    """
    size, x = len(MEASURES), F.col("vector")
    floors = [1 / s**2 for s in MEASURES.values()]
    norms = vectors.groupBy("group").agg(
        F.array(*(F.percentile_approx(x[i], 0.5) for i in range(size))).alias("centre"),
        F.array(*(F.lit(floors[i] if i == j else 0.0) for i in range(size) for j in range(size))).alias("inverse"),
    )
    for _ in range(STEPS):
        norms = materialize(norms, "norms")
        far = distance(x, F.col("centre"), F.col("inverse"))
        limits = vectors.join(norms, "group").groupBy("group").agg(F.percentile_approx(far, CORE_SHARE, 1000).alias("limit"))
        limited = materialize(norms.select("group", "centre", "inverse").join(limits, "group"), "limits")
        norms = _estimates(vectors.join(limited, "group").where(far <= F.col("limit")).select("group", "vector"))
    return materialize(norms, "norms")


def _group_key(by: list[str]) -> Column:
    """One text for the values of ``by``, in which NULL differs from any text."""
    return F.to_json(F.struct(*(F.col(f"`{c}`") for c in by)))


def judge(rows: DataFrame, counts: str, by: list[str], fitted_on: DataFrame | None = None) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows that have a
    struct of :func:`text_counts` in the column ``counts``.

    Norms are fitted for each combination of the columns ``by`` (NULL counts
    as a value), over the rows of ``fitted_on`` (``rows`` itself if not
    given) that pass the fixed limits. Groups with too few of these are held
    against the norm over all rows. Every row comes back, once.
    """
    source = rows if fitted_on is None else fitted_on
    vectors = source.where(~fails_limits(F.col(counts))).select(
        F.explode(F.array(_group_key(by), F.lit(""))).alias("group"),
        F.array(*measures(F.col(counts))).alias("vector"),
    )
    norms = fit_norms(vectors)
    # One row, whatever the input: the norm over all rows.
    overall = norms.where(F.col("group") == "").first()
    if overall is None:
        return rows.withColumns({"base_failed": fails_limits(F.col(counts)), "distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    own = norms.where(F.col("rows") >= CORE_SHARE * MIN_GROUP).select(
        F.col("group").alias("_group"), F.col("centre").alias("_centre"), F.col("inverse").alias("_inverse")
    )
    centre = F.coalesce("_centre", F.array(*map(F.lit, overall.centre)))
    inverse = F.coalesce("_inverse", F.array(*map(F.lit, overall.inverse)))
    return (
        rows.withColumn("_own", _group_key(by))
        .join(own, F.col("_own") == F.col("_group"), "left")
        .withColumns({"_centre": centre, "_inverse": inverse, "_vector": F.array(*measures(F.col(counts)))})
        .withColumns({
            "base_failed": fails_limits(F.col(counts)),
            "distance": distance(F.col("_vector"), F.col("_centre"), F.col("_inverse")),
        })
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
        .drop("_own", "_group", "_centre", "_inverse", "_vector")
    )


def keep_good(docs: DataFrame, text: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that pass the limits and are no outliers, with
    their columns as they were, whatever their names.

    NULL and empty texts have no words and go. Each text is counted once: the
    rows are written with their counts, and the norms are fitted on these.
    """
    groups = [f"by{i}" for i in range(len(by))]
    counted = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), text_counts(F.col(f"`{text}`")).alias("counts"), *(F.col(f"`{c}`").alias(g) for c, g in zip(by, groups))
    )
    kept = judge(materialize(counted, "counts"), "counts", groups).where("kept")
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with norms per language and source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = materialize(docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts")), "counts")
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(counted, "counts", ["lang", "source"]).select(
        "doc_id", *(F.col("counts")[c].alias(c) for c in shown), "base_failed", "kept", "distance"
    )
