"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words. A document's expected number of
copies is its source's target over the source's size; the whole part is taken
as it is, and the fractional parts are rounded dependently: two documents trade
words until one of them is in or out for certain, so the words a source gives
stay the same all along. Documents are rounded in small groups, and what each
group leaves open meets again in fewer groups, as a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.texts import quoted, without, written

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096
SEED = 20


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source.

    Sources in code-point order, null last, take the weights in turn and share
    all words by weight. No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight. With sources ordered by the level at
    which they reach their cap, the common level is that of the first source
    that stays below its cap.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sources = sources.withColumn("level", words_left / F.sum("weight").over(rest))
    below = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    sources = sources.withColumn("level", F.max(below).over(every))
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_size", target.alias("target"))


def trade(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the open shares of one group but for the last one.

    Large documents go first, so what stays open is small. Each trade keeps
    both the words expected and every document's chance.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], na_position="last", ignore_index=True)
    size, share, draw = rows["size"].to_numpy(float), rows["share"].to_numpy(float).copy(), rows["draw"].to_numpy(float)
    a = 0
    for b in range(1, len(rows)):
        gain = min((1 - share[a]) * size[a], share[b] * size[b])
        loss = min(share[a] * size[a], (1 - share[b]) * size[b])
        moved = gain if draw[b] * (gain + loss) < loss else -loss
        for k, words in ((a, moved), (b, -moved)):
            new = share[k] + words / size[k]
            share[k] = 0.0 if new < 1e-9 else 1.0 if new > 1 - 1e-9 else new
        if share[a] in (0.0, 1.0):
            a = b
    return rows.assign(share=share)


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the last group of a source, whose last open document is tried both out and in.

    The words this adds or lacks are evened out by settled documents, largest
    first, where that helps, and the result nearer to the target counts. The
    source misses its target by half a document at most, and mostly by far less.
    """
    rows = trade(rows)
    size, share = rows["size"].to_numpy(float), rows["share"].to_numpy(float)
    settled = (share == 0) | (share == 1)

    def evened(final: np.ndarray) -> tuple[float, np.ndarray]:
        lacking = float(size @ (share - final))
        for k in np.flatnonzero(settled):
            change = size[k] * (1 - 2 * final[k])
            if abs(lacking - change) < abs(lacking):
                lacking -= change
                final[k] = 1 - final[k]
        return abs(lacking), final

    out, into = evened(np.floor(share)), evened(np.ceil(share))
    return rows.assign(share=out[1] if out[0] <= into[0] else into[1])


def round_shares(spark: SparkSession, units: DataFrame, group_rows: int, seed: int) -> DataFrame:
    """Round ``share`` of every unit to 0 or 1, source by source."""
    groups = -(-units.count() // group_rows)
    level, done = 0, None
    while True:
        placed = units.withColumns({
            "part": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(1, groups))),
            "draw": F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 30)) / F.lit(float(1 << 30)),
        })
        step = trade if groups > 1 else settle
        traded = placed.groupBy("source", "part").applyInPandas(step, placed.schema).select(*units.columns)
        if groups <= 1:
            return traded if done is None else done.unionByName(traded)
        traded = written(spark, traded, "mixing-level")
        settled = traded.where(F.col("share").isin(0.0, 1.0))
        done = settled if done is None else done.unionByName(settled)
        units = traded.where(~F.col("share").isin(0.0, 1.0))
        level, groups = level + 1, groups // group_rows


def copies(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    group_rows: int = GROUP_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies`` with one row
    per document id and source; repeated rows of one document are one unit. A
    null or blank text has size 0 and no copies; null is a source of its own.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"))
    sizes = written(spark, sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mixing-sizes")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    units = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = units.withColumn("whole", F.floor(rate + 1e-9)).withColumn("share", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    units = written(spark, units, "mixing-units")
    is_open = F.col("share") > 1e-9
    rounded = round_shares(spark, units.where(is_open), group_rows, seed)
    taken = units.where(~is_open).withColumn("share", F.lit(0.0)).unionByName(rounded)
    count = (F.col("whole") + F.col("share")).cast("int").alias("copies")
    return taken.select("doc_id", "source", "size", "source_size", "target", count)


def mix(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document repeated as often as the mix takes it, columns as they came."""
    plan = copies(spark, docs, **options).where("copies > 0")
    plan = written(spark, plan, "mixing-plan").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("copies").alias("__copies"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    repeated = docs.join(plan.hint("merge"), same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return without(repeated, "__id", "__source", "__copies", "__copy").select(*(quoted(c) for c in docs.columns))
