"""Sharding by extendible hashing.

Rows are addressed by the leading bits of a hash of their key. The directory
starts with one bucket; only a bucket whose bytes exceed the limit is split on
another bit, until every shard fits. Shards are named by their bits: ``s`` is
the whole table, ``s0`` and ``s1`` its halves, and so on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm.texts import quoted, without, written

LIMIT_BYTES = 32 << 20
SPARE_BITS = 3


def leading_bits(bits: int) -> Column:
    return F.shiftrightunsigned("__hash", 64 - bits)


def split_directory(cells: DataFrame, start: int, bits: int, limit: int) -> DataFrame:
    """Depth of the shard each cell belongs to; null where even the cell is too large.

    A cell is a bucket at ``bits`` hash bits. Its shard is the shortest prefix,
    of ``start`` bits or more, whose bytes fit or which holds a single key.
    """
    steps = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits))))
    steps = steps.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    fitting = (
        steps.groupBy("depth", "prefix")
        .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
        .select("depth", "prefix")
    )
    depth = steps.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return cells.select("cell").join(depth, "cell", "left")


def shard(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", limit_bytes: int = LIMIT_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (of the text) and ``shard`` to every row.

    Rows of one key share a shard, so only a shard of a single key may exceed
    the limit. A null text has no bytes; null keys count as one key. Existing
    columns named ``n_bytes`` or ``shard`` are replaced; an empty table stays
    empty.
    """
    docs = without(docs, "n_bytes", "shard")
    rows = docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(F.col(quoted(text)).cast("string")), F.lit(0)).cast("long"),
        "__hash": F.xxhash64(F.col(quoted(key))),
    })
    # Two numbers a row, so that splitting never reads the texts again.
    sizes = written(spark, rows.select("n_bytes", "__hash"), "shard-sizes")
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    start, bits = 0, min(24, max(1, math.ceil(math.log2(max(1, total / limit_bytes))) + SPARE_BITS))
    placed = rows.withColumn("shard", F.lit(None).cast("string"))
    while True:
        cells = sizes.groupBy(leading_bits(bits).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.min("__hash").alias("low"), F.max("__hash").alias("high")
        )
        directory = written(spark, split_directory(cells, start, bits, limit_bytes), "shard-directory")
        name = F.concat(F.lit("s"), F.when(F.col("depth") > 0, F.expr(
            f"lpad(bin(shiftrightunsigned(cell, {bits} - depth)), depth, '0')")).otherwise(F.lit("")))
        found = directory.select("cell", F.when(F.col("depth").isNotNull(), name).alias("__found"))
        placed = (
            placed.withColumn("cell", leading_bits(bits)).join(found, "cell", "left")
            .withColumn("shard", F.coalesce("shard", "__found")).drop("cell", "__found")
        )
        oversized = directory.where(F.col("depth").isNull()).select("cell")
        if bits == 64 or oversized.isEmpty():
            return placed.drop("__hash")
        sizes = sizes.withColumn("cell", leading_bits(bits)).join(oversized, "cell", "left_semi").drop("cell")
        start, bits = bits + 1, min(64, bits + 8)
