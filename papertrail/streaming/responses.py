"""Streaming jobs over form responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail.operators.followup import utc_day
from papertrail.schemas import REGISTRATION_FORMS
from papertrail.sources.forms import FORM_COLUMNS, scan_registration_forms
from papertrail.streaming.changelog import batch_writer, read_current, run_to_end

TITLE_KEYS = ["conference_id", "title"]
DAILY_KEYS = ["conference_id", "submission_day", "username"]


def response_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Form responses read as a stream with the declared schema, cleaned."""
    reader = spark.readStream.schema(REGISTRATION_FORMS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return scan_registration_forms(reader.parquet(source))


def ingest_responses(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None):
    """Keep the deduplicated responses table current: one row per distinct response with its copies.

    A streaming count per distinct response (all columns as the key) in update
    mode; no watermark, so a row is accepted however late it arrives.
    """
    stream = response_stream(spark, source, max_files_per_trigger)
    counts = stream.groupBy(*FORM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table, FORM_COLUMNS))
    run_to_end(writer, checkpoint)
    return counts.schema


def responses_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return read_current(spark, table, schema, FORM_COLUMNS)


def track_title_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None):
    """Streaming counts of responses and of named responses per (conference, title)."""
    stream = response_stream(spark, source, max_files_per_trigger).where(F.col("title").isNotNull())
    counts = stream.groupBy(*TITLE_KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("registrant").isNotNull()).alias("named"),
    )
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table, TITLE_KEYS)), checkpoint)
    return counts.schema


def daily_user_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None):
    """Streaming counts per (conference, submission day, submitter)."""
    stream = response_stream(spark, source, max_files_per_trigger).where(F.col("submitted_at").isNotNull())
    counts = stream.groupBy("conference_id", utc_day(F.col("submitted_at")).alias("submission_day"), "username").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("registrant").isNotNull()).alias("registered"),
    )
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(table, DAILY_KEYS)), checkpoint)
    return counts.schema


def orphan_alerts(spark: SparkSession, source: str, paper_titles: DataFrame, out: str, checkpoint: str,
                  max_files_per_trigger=None):
    """Append one alert per distinct response whose title no selected paper of the conference has.

    A stream-static anti join against the selected titles, then streaming
    de-duplication of identical responses; the file sink commits each batch
    exactly once, so alerts are not repeated after a restart.
    """
    stream = response_stream(spark, source, max_files_per_trigger)
    titles = paper_titles.select(F.col("conference_id").alias("_p_conf"), F.col("paper_title").alias("_p_title")).distinct()
    orphans = stream.join(
        titles, (F.col("conference_id") == F.col("_p_conf")) & (F.col("title") == F.col("_p_title")), "left_anti"
    )
    cols = ["conference_id", "submitted_text", "username", "form_paper_id", "title", "form_type", "registrant", "received_at"]
    alerts = orphans.select(*cols).dropDuplicates(cols)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out)
    run_to_end(writer, checkpoint)


def job_folders(base: str) -> tuple[str, str]:
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")
