"""Shards by rendezvous hashing of record keys.

Every shard draws a number for every key, and the highest draw wins. A draw
depends on the key and the shard alone, so a further shard takes some keys
from the others, and no key moves between those. A shard of twice the weight
wins twice as many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Parts that the rows of one shard are numbered in, side by side.
RUNS = 1024
#: Equal rows dealt out at a time.
COPIES = 65_536


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that wins ``key``.

    All NULL keys go to one shard, and so do equal keys.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def draw(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weights[shard])) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*map(draw, range(len(weights)))))["shard"]


def number_within(df: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """Add a number from 0, without gaps, to the rows of each shard.

    Rows are numbered in many parts at once, and a part starts where the one
    before it ends. Equal rows are counted first and dealt out again at the
    end, so no value is too frequent for its part. The order depends on the
    rows' contents alone. Columns must be comparable; pass keys, not texts.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = materialize(counted.withColumn("_run", F.pmod(F.xxhash64(*columns), F.lit(RUNS))), "shards")
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy(F.col(f"`{shard}`").alias("_shard"), F.col("_run").alias("_part")).agg(F.sum("_copies").alias("_size"))
    # At most RUNS rows for each shard.
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before("_part").partitionBy("_shard")), F.lit(0))).drop("_size")
    own = F.coalesce(F.sum("_copies").over(before(*columns).partitionBy(f"`{shard}`", "_run")), F.lit(0))
    same = F.col(f"`{shard}`").eqNullSafe(F.col("_shard")) & (F.col("_run") == F.col("_part"))
    first = counted.withColumn("_own", own).join(F.broadcast(starts), same).withColumn("_first", F.col("_start") + F.col("_own"))
    blocks = first.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES))))
    last = F.least(F.col("_block") + COPIES, F.col("_copies")) - 1
    dealt = blocks.withColumn("_copy", F.explode(F.sequence(F.col("_block"), last)))
    return dealt.select(*columns, (F.col("_first") + F.col("_copy")).alias(into))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of equal weight by their id.

    ``grown_shard`` is where each would go if there were one shard more.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * 16).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * 17).alias("grown_shard"),
    )
    return number_within(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
