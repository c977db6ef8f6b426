"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.session import work_dir


def _written(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = work_dir(spark, "components")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _to_smallest(links: DataFrame, keep: Column) -> DataFrame:
    """Point the kept neighbours of every node ``a`` at the smallest of ``a`` and all its neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.where(keep).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has two columns of one orderable type; links with a null and
    links of a node to itself are ignored. Returns ``node, component``. In each
    round, all nodes point their larger neighbours and then their smaller ones
    at the smallest node they know, which halves long chains, so the number of
    rounds grows with the logarithm of the longest chain. Rounds are written to
    the shared working folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = _written(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # Every link leads from a larger node to a smaller one here.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        joined = stars.join(low, "a")
        links = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").unionByName(
            low.select("a", F.col("low").alias("b"))).distinct()
        links = _written(spark, links)
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        state = digest
