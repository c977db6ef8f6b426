"""Nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors are rotated at random, so that any few dimensions are a fair sample of
all, and dealt into lists around learned centres. A query scans the lists whose
centres are nearest to it, one block of dimensions after another: after each
block, the inner product so far bounds the whole one with high confidence, and
candidates that cannot reach the query's current best are abandoned. The
nearest lists come first and then eight times as many in each round, so that
later rounds start from a good current best and return few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.llm.texts import written

NEAREST = 20
# Evenly spread vectors need most lists for a recall above 0.95; clustered ones need far fewer.
PROBED_SHARE = 0.8
LIST_ROWS = 500
MAX_LISTS = 4096
SAMPLE = 20_000
FIRST_LISTS, MORE_LISTS = 8, 8
BLOCK_ROWS = 4096
QUERY_ROWS = 128
DIMENSION_BLOCK = 16
CONFIDENCE = 4.0
SEED = 20


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """Random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors, as doubles, that take part.

    Left out are null and zero vectors, those that hold a null or a number
    that is not finite, and those of another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    rows = rows.where("vec_id is not null").select("vec_id", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def scan(queries: np.ndarray, candidates: np.ndarray, k: int, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate that survive the scan, by row numbers.

    ``bars`` holds the score that each query's candidates must reach at least.
    Both tables are rotated. The rest of an inner product is a sum over dimensions not
    yet seen; under a random rotation it exceeds ``CONFIDENCE`` times the
    product of the remaining lengths over the root of the remaining dimensions
    with a chance of about one in ten thousand.
    """
    d = queries.shape[1]
    so_far = np.zeros((len(queries), len(candidates)))
    alive = np.ones_like(so_far, bool)
    rest_q, rest_c = (queries**2).sum(1), (candidates**2).sum(1)
    for i in range(0, d, DIMENSION_BLOCK):
        q, c = queries[:, i : i + DIMENSION_BLOCK], candidates[:, i : i + DIMENSION_BLOCK]
        columns = np.flatnonzero(alive.any(axis=0))
        so_far[:, columns] += q @ c[columns].T
        rest_q, rest_c = np.maximum(rest_q - (q**2).sum(1), 0), np.maximum(rest_c - (c**2).sum(1), 0)
        left = d - i - DIMENSION_BLOCK
        spread = CONFIDENCE * np.sqrt(np.outer(rest_q, rest_c) / max(1, left)) if left > 0 else 1e-9
        low = np.where(alive, so_far - spread, -np.inf)
        bar = np.maximum(bars, np.partition(low, -k, axis=1)[:, -k]) if low.shape[1] > k else bars
        alive &= so_far + spread >= bar[:, None]
    return np.nonzero(alive)


def centres(spark: SparkSession, vectors: DataFrame, n: int) -> np.ndarray:
    """Centres of the lists, learned from at most about ``SAMPLE`` vectors."""
    lists = min(MAX_LISTS, max(1, n // LIST_ROWS))
    part = F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < (1 << 20) * min(1.0, SAMPLE / n)
    rows = written(spark, vectors.where(part).select("vector"), "vector-sample").select(array_to_vector("vector").alias("features"))
    if lists == 1 or rows.isEmpty():
        return np.zeros((1, len(vectors.first()["vector"])))
    return np.array(KMeans(k=lists, seed=SEED, maxIter=10).fit(rows).clusterCenters())


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def search_block(k: int):
    """Search one block of candidates for one block of queries."""

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(queries):
            vectors, asked = matrix(candidates["vector"]), matrix(queries["vector"])
            turn = rotation(vectors.shape[1])
            turned, ids = vectors @ turn, candidates["ids"].to_numpy()
            bars = queries["bar"].fillna(-np.inf).to_numpy(float)
            for i in range(0, len(asked), QUERY_ROWS):
                part = asked[i : i + QUERY_ROWS]
                q, c = scan(part @ turn, turned, k, bars[i : i + QUERY_ROWS])
                score = np.einsum("ij,ij->i", part[q], vectors[c])
                found = pd.DataFrame({"query": queries["query"].to_numpy()[i + q], "score": score, "ids": ids[c]})
                found["first"] = [x[0] for x in found["ids"]]
                found = found.sort_values(["query", "score", "first"], ascending=[True, False, True])
                out.append(found.groupby("query").head(k)[["query", "score", "ids"]])
        return pd.concat(out) if out else pd.DataFrame({"query": [], "score": [], "ids": []})

    return search


def search_lists(vectors: DataFrame, sizes: dict[int, int], queries: DataFrame, k: int) -> DataFrame:
    """Search the list named by each row of ``queries``, long lists in blocks: ``query, score, vec_id``."""
    asked = {r["list"]: r["count"] for r in queries.groupBy("list").count().collect()}

    def blocks(counts: dict[int, int]):
        return F.create_map(*(F.lit(x) for i in sizes for x in (i, -(-max(1, counts.get(i, 0)) // BLOCK_ROWS))))[F.col("list")]

    def own(parts, key):
        return F.pmod(F.xxhash64(key), parts).cast("int")

    def every(parts):
        return F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))

    left = vectors.where(F.col("list").isin(*asked)).withColumn("block", own(blocks(sizes), "vector")).withColumn("turn", every(blocks(asked)))
    right = queries.withColumn("turn", own(blocks(asked), "query")).withColumn("block", every(blocks(sizes)))
    key = ["list", "block", "turn"]
    hits = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search_block(k), "query long, score double, ids array<long>")
    return hits.select("query", "score", F.explode("ids").alias("vec_id"))


def leading(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best hits of every query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. A query is not its own
    candidate; ties go to the smaller id; with fewer candidates than ``k``, all
    are returned. Equal vectors are searched once, so a vector that many rows
    share costs no more than others. Vectors that are null, zero, not finite or
    of another length than most take no part.
    """
    rows = written(spark, usable(vectors), "vectors")
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors, only the smallest ids can be among the nearest; one more stands in for the query itself.
    order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    found = spark.sparkContext.broadcast(centres(spark, rows, n))

    @F.pandas_udf("int")
    def nearest_list(vector: pd.Series) -> pd.Series:
        x, centre = matrix(vector), found.value
        return pd.Series(np.argmin((centre**2).sum(1) - 2 * x @ centre.T, axis=1))

    distinct = written(spark, distinct.withColumn("list", nearest_list("vector")), "vector-lists")
    asked = usable(queries).join(rows.select("vec_id"), "vec_id", "left_semi")
    asked = written(spark, asked, "queries")
    sizes = {r["list"]: r["count"] for r in distinct.groupBy("list").count().collect()}
    probed = max(8, int(len(found.value) * PROBED_SHARE))

    @F.pandas_udf("array<int>")
    def probes(vector: pd.Series) -> pd.Series:
        ranked = np.argsort(-matrix(vector) @ found.value.T, axis=1)
        held = np.cumsum(np.array([sizes.get(i, 0) for i in range(len(found.value))])[ranked], axis=1)
        enough = np.maximum(probed, (held <= k).sum(axis=1) + 1)
        return pd.Series([r[:m] for r, m in zip(ranked, enough, strict=True)])

    wanted = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    wanted = written(spark, wanted.select("query", "vector", F.posexplode(probes("vector")).alias("place", "list")), "probes")
    best, low, high = None, 0, FIRST_LISTS
    while low < len(found.value):
        part = wanted.where(F.col("place").between(low, high - 1) & F.col("list").isin(*sizes)).drop("place")
        if best is None:
            part = part.withColumn("bar", F.lit(None).cast("double"))
        else:
            bars = best.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("bar"))
            part = part.join(bars, "query", "left")
        hits = search_lists(distinct, sizes, part, k + 1)
        best = written(spark, leading(hits if best is None else best.unionByName(hits), k + 1), "nearest")
        low, high = high, high * MORE_LISTS
    same = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    answers = asked.join(same, "vector").select(F.col("vec_id").alias("query_id"), "query").join(best, "query")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = answers.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
