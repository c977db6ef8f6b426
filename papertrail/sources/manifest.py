"""Track manifests: pick the one export file each conference track reports on.

A manifest line is ``<tag> <path>`` as typed. Lines are parsed with built-in
string functions; the winner per (conference, tag) is a ``max_by`` aggregate,
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import strip_ws

# Tags that name report buckets and therefore may not name a track.
RESERVED_TAGS = ["other", "N/A"]

_RUN = r"(?U)[\s\x1c-\x1f]+"


def parse_lines(track_manifests: DataFrame) -> DataFrame:
    """Tokenise every manifest line and classify it.

    Adds ``tag``, ``path`` and ``status``: ``blank``, ``malformed``,
    ``reserved_tag`` or ``candidate`` (a line that may win its track).
    """
    stripped = strip_ws("line")
    tokens = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _RUN))
    df = track_manifests.withColumn("_tokens", tokens)
    n = F.size("_tokens")
    status = (
        F.when(n == 0, "blank")
        .when(n != 2, "malformed")
        .when(F.get("_tokens", 0).isin(*RESERVED_TAGS), "reserved_tag")
        .otherwise("candidate")
    )
    return df.select(
        "line_id",
        "conference_id",
        "line_no",
        "line",
        F.when(n == 2, F.get("_tokens", 0)).alias("tag"),
        F.when(n == 2, F.get("_tokens", 1)).alias("path"),
        status.alias("status"),
    )


def scan_manifest(track_manifests: DataFrame) -> DataFrame:
    """One row per conference track: the path of its last valid manifest line."""
    lines = parse_lines(track_manifests).where(F.col("status") == "candidate")
    winner = F.max_by(F.struct("path", "line_no", "line_id"), F.struct("line_no", "line_id"))
    return (
        lines.groupBy("conference_id", "tag")
        .agg(winner.alias("w"))
        .select("conference_id", "tag", F.col("w.path").alias("path"), F.col("w.line_no").cast("int").alias("line_no"))
    )


def manifest_problems(track_manifests: DataFrame, toc_files: DataFrame) -> DataFrame:
    """Every manifest line that selects no usable file, with the first reason."""
    lines = parse_lines(track_manifests)
    winners = (
        lines.where(F.col("status") == "candidate")
        .groupBy("conference_id", "tag")
        .agg(F.max_by("line_id", F.struct("line_no", "line_id")).alias("winner_id"))
    )
    files = toc_files.select("conference_id", F.col("file_path").alias("path")).distinct().withColumn("has_file", F.lit(True))
    judged = (
        lines.join(winners, ["conference_id", "tag"], "left")
        .join(files, ["conference_id", "path"], "left")
    )
    reason = (
        F.when(F.col("status") != "candidate", F.col("status"))
        .when(F.col("line_id") != F.col("winner_id"), "superseded")
        .when(F.col("has_file").isNull(), "no_file")
    )
    return judged.select(
        "line_id", "conference_id", F.col("line_no").cast("int").alias("line_no"), "line", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
