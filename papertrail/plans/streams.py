"""Streaming jobs run over a table folder: the table is the stream's source.

Each job streams the table's files with a declared schema, processes all that
is available, stops, and returns the result table. Run again over the same
working folder with new files in the source, a job resumes from its checkpoint
and only processes the new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail.plans.common import Inputs
from papertrail.schemas import AUTHORS
from papertrail.session import work_dir
from papertrail.streaming import responses as RS
from papertrail.streaming import toc as TS
from papertrail.tables import stream_source


def registration_form_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Deduplicated responses with their copy counts, maintained by a stream."""
    base = base or work_dir(spark, "form-ingest")
    table, ckpt = RS.job_folders(base)
    schema = RS.ingest_responses(spark, stream_source(root, "registration_forms"), table, ckpt)
    return RS.responses_table(spark, table, schema)


def stream_registration_status(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per manifest track: papers, papers with a named response, matching responses."""
    base = base or work_dir(spark, "stream-status")
    table, ckpt = RS.job_folders(base)
    schema = RS.track_title_counts(spark, stream_source(root, "registration_forms"), table, ckpt)
    counts = RS.read_current(spark, table, schema, RS.TITLE_KEYS)
    i = Inputs(spark, root)
    papers = i.papers.select("conference_id", "tag", "paper_pos", F.col("paper_title").alias("title"))
    per_paper = papers.join(counts, ["conference_id", "title"], "left")
    per_title = papers.select("conference_id", "tag", "title").distinct().join(counts, ["conference_id", "title"])
    paper_side = per_paper.groupBy("conference_id", "tag").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count_if(F.coalesce(F.col("named"), F.lit(0)) > 0).alias("registered_papers"),
    )
    response_side = per_title.groupBy("conference_id", "tag").agg(F.sum("responses").alias("responses"))
    tracks = i.manifest.select("conference_id", "tag")
    return (
        tracks.join(paper_side, ["conference_id", "tag"], "left")
        .join(response_side, ["conference_id", "tag"], "left")
        .select(
            "conference_id", "tag",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["papers", "registered_papers", "responses"]],
        )
    )


def stream_orphan_alerts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One alert per distinct response whose title matches no selected paper."""
    base = base or work_dir(spark, "orphan-alerts")
    out, ckpt = RS.job_folders(base)
    # Written once, so that micro-batches do not parse the exports again.
    titles = work_dir(spark, "selected-titles")
    Inputs(spark, root).papers.select("conference_id", "paper_title").distinct().write.parquet(titles)
    papers = spark.read.parquet(titles)
    RS.orphan_alerts(spark, stream_source(root, "registration_forms"), papers, out, ckpt)
    return spark.read.parquet(out)


def stream_daily_responses(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Responses, submitters and named responses per conference and submission day."""
    base = base or work_dir(spark, "daily-responses")
    table, ckpt = RS.job_folders(base)
    schema = RS.daily_user_counts(spark, stream_source(root, "registration_forms"), table, ckpt)
    per_user = RS.read_current(spark, table, schema, RS.DAILY_KEYS)
    return per_user.groupBy("conference_id", "submission_day").agg(
        F.sum("responses").cast("long").alias("responses"),
        F.count("username").alias("submitters"),
        F.sum("registered").cast("long").alias("registered"),
    )


CURRENT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("paper_pos", T.IntegerType()),
    T.StructField("paper_type", T.StringType()),
    T.StructField("paper_title", T.StringType()),
    T.StructField("event_tracking_number", T.StringType()),
    T.StructField("authors", AUTHORS),
    T.StructField("conference_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])


def current_toc_papers(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Papers of each track's newest well-formed export, kept current by a stream."""
    base = base or work_dir(spark, "current-toc")
    table, ckpt = os.path.join(base, "papers"), os.path.join(base, "checkpoint")
    TS.current_papers(spark, stream_source(root, "toc_files"), table, ckpt)
    return TS.read_current_papers(spark, table, CURRENT_SCHEMA)
