"""The publisher's proceedings files: one CSV per track, published in releases.

A release writes the files that are new or changed to a folder of its own, with
a list of all files then valid. Only after that does a one-line record name the
release as the current one. Readers start from the newest record, so they find
one file for each track, never half a release, and a run that fails leaves them
with the release before it. Nothing is overwritten or deleted.

Layout of a published folder::

    current/            one JSON line per release: its number and name
    tracks/<name>/      the tracks that have a file, and the release that wrote it
    files/release=<name>/conference_id=<id>/tag=<tag>/part-*.txt
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PUBLISHER_FIELDS = ["paper_type", "paper_title", "authors_affiliations", "lead_email", "other_emails"]

LINE_END = "\r\n"
TRACK = ["conference_id", "tag"]
TRACKS = "conference_id long, tag string, content_sha256 string, release_no int, release string"


def proceedings_line(fields: list[str] = PUBLISHER_FIELDS) -> Column:
    """The CSV line of a row: every field quoted, inner quotes doubled, null as empty text.

    Built with string functions and written by the text writer, so values are
    written byte for byte; Spark's CSV writer would turn a newline inside a
    quoted value into the line separator.
    """

    def quoted(c):
        return F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))

    return F.concat_ws(",", *[quoted(c) for c in fields])


def releases(spark: SparkSession, path: str) -> list[Row]:
    """The releases published in a folder, ``release_no`` and ``release``, oldest first."""
    try:
        return sorted(spark.read.schema("release_no int, release string").json(f"{path}/current").collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def published_tracks(spark: SparkSession, path: str, release_no: int | None = None) -> DataFrame:
    """The tracks that have a file in a release (by default the current one), with the release that wrote it."""
    found = [r for r in releases(spark, path) if release_no in (None, r.release_no)]
    if not found:
        return spark.createDataFrame([], TRACKS)
    return spark.read.schema(TRACKS).parquet(f"{path}/tracks/{found[-1].release}")


def publish_proceedings(spark: SparkSession, rows: DataFrame, tracks: DataFrame, path: str) -> int:
    """Publish one file for each of ``tracks`` and return the number of the release that is current then.

    ``rows`` are the papers as ``proceedings_rows`` lays them out; a track without
    any has an empty file. Tracks published before that are not in ``tracks`` are
    withdrawn. Files whose content is the same stay as they are, and if nothing at
    all has changed, there is no new release. A track is one file, so one task
    writes it. One job at a time may publish to a folder.
    """
    before = releases(spark, path)
    number = before[-1].release_no + 1 if before else 1
    name = f"{number}-{uuid.uuid4().hex[:12]}"
    lines = rows.select(*TRACK, "paper_pos", proceedings_line().alias("value"))
    order = F.array_sort(F.collect_list(F.struct("paper_pos", F.sha2("value", 256).alias("line"))))
    contents = lines.groupBy(*TRACK).agg(F.sha2(F.array_join(order["line"], ","), 256).alias("content_sha256"))
    wanted = tracks.select(*TRACK).distinct().join(contents, TRACK, "left").select(
        *TRACK, F.coalesce("content_sha256", F.lit("")).alias("content_sha256"))
    old = published_tracks(spark, path)
    same = wanted.join(old, [*TRACK, "content_sha256"], "left")
    same.select(
        *TRACK, "content_sha256", F.coalesce("release_no", F.lit(number)).alias("release_no"),
        F.coalesce("release", F.lit(name)).alias("release")).write.parquet(f"{path}/tracks/{name}")
    listed = spark.read.schema(TRACKS).parquet(f"{path}/tracks/{name}")
    changed = listed.where(F.col("release_no") == number)
    if before and changed.isEmpty() and listed.count() == old.count():
        return number - 1
    (
        lines.join(changed.select(*TRACK), TRACK, "left_semi")
        .repartition(*TRACK)
        .sortWithinPartitions(*TRACK, "paper_pos")
        .select(*TRACK, "value")
        .write.options(lineSep=LINE_END, maxRecordsPerFile=0)
        .partitionBy(*TRACK)
        .text(f"{path}/files/release={name}")
    )
    # One row is one file, which appears under its name only when it is complete.
    record = spark.range(1).select(F.lit(number).alias("release_no"), F.lit(name).alias("release"))
    record.coalesce(1).write.mode("append").json(f"{path}/current")
    return number


def read_proceedings(spark: SparkSession, path: str) -> DataFrame:
    """The current file of every published track: ``conference_id, tag, release_no, content``."""
    tracks = published_tracks(spark, path)
    folders = [f"{path}/files/release={r.release}" for r in tracks.select("release").distinct().collect()]
    if not folders:
        return tracks.select(*TRACK, "release_no", F.lit("").alias("content"))
    schema = "value string, release string, conference_id long, tag string"
    files = spark.read.schema(schema).option("basePath", f"{path}/files").text(folders, wholetext=True)
    return tracks.join(files, [*TRACK, "release"], "left").select(
        *TRACK, "release_no", F.coalesce("value", F.lit("")).alias("content"))
