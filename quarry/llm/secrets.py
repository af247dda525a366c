"""Secrets in texts, told from copied examples by who holds them.

Patterns propose candidates. Each value is then counted over the whole
corpus: a key that one owner holds looks live, one that many owners hold in
texts of their own was copied from a manual. A mirrored text says nothing
about its keys, so equal texts count once. Only digests of values and texts
are compared and moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.keys import text_key
from quarry.llm.spans import find_spans, free_of, in_order, of_kind, written
from quarry.session import materialize

#: A value held by more owners than this is taken for a copied example.
MAX_OWNERS = 1

NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAME + r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
FIXED = ("assign", "access", "hex")
#: What comes before a value that is assigned to a name.
SETTING = r"""^(?i:password|passwd|secret|token|api_?key|private_?key|auth|credential|access_?key)["']?\x20*+[:=]\x20*+["']?"""

#: Candidates that count only where their owner is the only one to hold them:
#: tokens with a vendor's prefix, signed web tokens, and values of settings
#: whose name speaks of a key.
CANDIDATES = {
    "prefixed": r"(?<![A-Za-z0-9])(?:gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[A-Za-z0-9_-]{16,}+",
    "signed": r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    "setting": r"""(?<![A-Za-z])(?i:private_?key|auth|credential|access_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{16,}+""",
}


def fixed_spans(text: Column) -> Column:
    """Assigned values, access keys and long hexadecimal runs, by start."""
    assigned = lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 6
    return in_order(
        F.concat(find_spans(text, "assign", ASSIGN, assigned), find_spans(text, "access", ACCESS), find_spans(text, "hex", HEX)),
        FIXED,
    )


def _secret(span: Column) -> Column:
    """The secret itself, without the name it is assigned to."""
    return F.regexp_replace(span["value"], SETTING, "")


def ownership(holdings: DataFrame) -> DataFrame:
    """How many different texts, repositories and owners hold each ``digest``.

    An owner who holds all texts with a value counts as its only one, since
    the others hold mirrors. Copies within a repository are merged before
    anything is moved, so a value that a third of all texts holds is no
    heavier than others.
    """
    once = holdings.groupBy("digest", "text_key", "repository", "owner").agg(F.count(F.lit(1)).alias("copies"))
    known = lambda c: F.struct(c)  # counts NULL as an owner of its own
    totals = once.groupBy("digest").agg(
        F.count_distinct("text_key").alias("texts"),
        F.count_distinct(known("repository")).alias("repositories"),
        F.count_distinct(known("owner")).alias("holders"),
        F.sum("copies").alias("copies"),
    )
    by_owner = once.groupBy("digest", "owner").agg(F.count_distinct("text_key").alias("own"))
    most = by_owner.groupBy("digest").agg(F.max("own").alias("most"))
    owners = F.when(F.col("most") == F.col("texts"), 1).otherwise(F.col("holders"))
    return totals.join(most, "digest").withColumn("owners", owners).drop("holders", "most")


def secret_spans(docs: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """The rows of ``docs``, without the text, with three arrays of spans.

    ``fixed_spans`` are the matches of the fixed patterns. ``added_spans``
    are further candidates that one owner alone holds and that overlap no
    fixed span. ``live_spans`` are those of both that look live. NULL and
    empty texts have none; columns of these names are replaced.
    """
    content = F.col(f"`{text}`")
    candidates = F.concat(*(find_spans(content, kind, pattern) for kind, pattern in CANDIDATES.items()))
    light = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.sha2(_secret(s), 256).alias("digest")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text), F.lit(0).alias("_"))
    found = (
        docs.select(
            row.alias("row"), F.col(f"`{repository}`").alias("repository"), F.col(f"`{owner}`").alias("owner"), text_key(content).alias("text_key"),
            fixed_spans(content).alias("fixed"), candidates.alias("more"),
        )
        .withColumn("more", free_of(F.col("more"), F.col("fixed")))
        .select("row", "repository", "owner", "text_key", light(F.col("fixed")).alias("fixed"), light(F.col("more")).alias("more"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    # Written once, so that the ids stay the same whatever is run again.
    found = materialize(found, "secrets")
    holder = ["id", "repository", "owner", "text_key"]
    held = found.select(*holder, F.explode(F.concat("fixed", "more")).alias("span")).select(*holder, "span.digest")
    live = (
        held.select("id", "digest").distinct()
        .join(ownership(held.drop("id")).where(F.col("owners") <= MAX_OWNERS), "digest")
        .groupBy("id").agg(F.collect_list("digest").alias("live"))
    )
    own = lambda spans: F.filter(spans, lambda s: F.coalesce(F.array_contains("live", s["digest"]), F.lit(False)))
    names = [c for c in docs.columns if c not in (text, "fixed_spans", "added_spans", "live_spans")]
    return found.join(live, "id", "left").select(
        *(F.col("row")[c].alias(c) for c in names),
        F.col("fixed").alias("fixed_spans"), own(F.col("more")).alias("added_spans"), own(F.concat("fixed", "more")).alias("live_spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets in the whole text of every document, and which of them
    look live; the documents' source stands for repository and owner."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    spans = secret_spans(docs, "source", "source")
    order = (*FIXED, *CANDIDATES)
    return spans.select(
        "doc_id",
        *(of_kind(F.col("fixed_spans"), kind).alias(f"n_{kind}") for kind in FIXED),
        F.sha2(written(F.col("fixed_spans")), 256).alias("base_sha256"),
        written(in_order(F.concat("fixed_spans", "added_spans"), order)).alias("spans"),
        written(in_order(F.col("live_spans"), order)).alias("live_spans"),
    )
