"""Physical plans stay inside the JVM, form no cartesian products, and give stable results."""

import os

import pytest
from pyspark.sql import functions as F

from papertrail.operators import papers as P
from papertrail.plans import registration as RG
from papertrail.plans.common import Inputs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_proceedings_rows_need_no_shuffle_after_parsing(spark, data_dir):
    import re

    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(P.proceedings_rows(i.papers))
    shuffles = re.findall(r"Exchange hashpartitioning\(([a-z_]+)#\d+L?(?:, ([a-z_]+)#\d+L?)?", plan)
    # One exchange spreads the documents before parsing, one picks the manifest winners;
    # the per-paper projection itself adds none.
    assert sorted(shuffles) == [("conference_id", "tag"), ("export_id", "")], shuffles


def _formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = sorted(map(tuple, RG.track_status(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, RG.track_status(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_title_join_equals_the_plain_join(spark):
    from papertrail.operators.joins import title_condition, title_join

    left = spark.createDataFrame([(1, "A", 1), (1, "B", 2), (1, None, 3), (2, "A", 4), (1, "B", 5)], "lc long, lt string, l int")
    right = spark.createDataFrame([(1, "A", 1), (1, "A", 2), (1, None, 3), (1, None, 4), (2, "C", 5)], "rc long, rt string, r int")
    for how in ("inner", "left", "right", "full"):
        got = title_join(left, right, ("lc", "lt"), ("rc", "rt"), how)
        want = left.join(right, title_condition("lc", "lt", "rc", "rt"), how)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), how
        assert "CartesianProduct" not in _plan(got) and "BroadcastNestedLoopJoin" not in _plan(got)


def test_written_tables_are_not_sent_whole_to_every_worker(spark):
    from papertrail.session import written_once

    # Equal titles compress to almost nothing, but fill tens of megabytes in memory.
    papers = written_once(spark, spark.range(200_000).select("id", F.repeat(F.lit("title "), 40).alias("title")), "papers")
    joined = spark.range(1_000_000).join(papers.select("id", "title"), "id", "left")
    assert "Broadcast" not in _plan(joined)
    assert joined.where("title is not null").count() == 200_000
