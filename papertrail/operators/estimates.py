"""Approximate summaries and sampling, with bounded per-group state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_authors(authors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised e-mails per conference.

    A relative standard deviation of 1% keeps every estimate well inside 5%
    of the exact count; the sketch is a fixed 16 KB per conference.
    """
    return authors.groupBy("conference_id").agg(
        F.approx_count_distinct("email_lc", rsd).cast("double").alias("distinct_authors")
    )


def lead_days(forms: DataFrame, conferences: DataFrame) -> DataFrame:
    """Days (fractional) from each response's submission to its conference's start (00:00 UTC)."""
    conf = conferences.select("conference_id", "starts_on")
    start_us = F.unix_date("starts_on").cast("long") * F.lit(86_400_000_000)
    days = (start_us - F.unix_micros("submitted_at")) / F.lit(86_400_000_000.0)
    return forms.where(F.col("submitted_at").isNotNull()).join(conf, "conference_id").select(
        "conference_id", days.alias("days")
    )


def approx_registration_lead_time(forms: DataFrame, conferences: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of lead days per conference."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return lead_days(forms, conferences).groupBy("conference_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("conference_id", "n", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def audit_sample(papers: DataFrame, per_track: int = 5, seed: int = 7, salt_buckets: int = 64) -> DataFrame:
    """Uniform sample of ``per_track`` papers per track, reproducible for a seed.

    Each paper gets a seeded hash as its random key; the sample is the papers
    with the smallest keys. Top-k runs in two steps, first within hash buckets
    of a track and then over the bucket winners, so a very large track is
    sorted in many tasks and the final step sees at most buckets x k rows.
    """
    keyed = papers.select(
        "conference_id", "tag", "paper_pos", "paper_title", "paper_type",
        F.xxhash64(F.lit(seed), "conference_id", "tag", "paper_pos").alias("_key"),
    ).withColumn("_bucket", F.pmod(F.col("_key"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("conference_id", "tag", "_bucket").orderBy("_key", "paper_pos")
    first = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= per_track).drop("_r")
    w2 = Window.partitionBy("conference_id", "tag").orderBy("_key", "paper_pos")
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= per_track).select(
        "conference_id", "tag", "paper_pos", "paper_title", "paper_type"
    )
