"""Selected papers and the per-paper reports built on them.

The selected papers of a conference track are those of the export its
manifest line names. Author lists stay nested (``array<struct>``) through
every per-paper report, so these reports are narrow projections with no
shuffle; only the per-conference counts group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import full_name, join_aligned, rstrip_ws, strip_ws
from papertrail.sources.manifest import scan_manifest
from papertrail.sources.toc import explode_papers, parse_documents, spread_documents

PAPER_KEY = ["conference_id", "tag", "paper_pos"]


def parse_tracks(manifest_tracks: DataFrame, toc_files: DataFrame) -> DataFrame:
    """The export that each manifest track selects, parsed: ``papers`` is null where it is malformed.

    The export table is semi-filtered to the selected files *before* parsing,
    so superseded exports are never parsed. The manifest side is one row per
    track; Spark broadcasts it when its estimated size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    chosen = manifest_tracks.select("conference_id", "tag", F.col("path").alias("file_path"))
    files = toc_files.select("export_id", "conference_id", "file_path", "xml")
    joined = spread_documents(files.join(chosen, ["conference_id", "file_path"], "inner"))
    return parse_documents(joined)


def select_tracks(manifest_tracks: DataFrame, toc_files: DataFrame) -> DataFrame:
    """Papers of every manifest track, from the export it selects."""
    return explode_papers(parse_tracks(manifest_tracks, toc_files), ["conference_id", "tag", "export_id"])


def tracks_of_exports(manifest_tracks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Papers of every manifest track, from exports that are parsed already."""
    chosen = manifest_tracks.select("conference_id", "tag", F.col("path").alias("file_path"))
    return explode_papers(parsed.join(chosen, ["conference_id", "file_path"]), ["conference_id", "tag", "export_id"])


def tracks_of_papers(manifest_tracks: DataFrame, toc_files: DataFrame, papers: DataFrame) -> DataFrame:
    """Papers of every manifest track, from a table of the papers of all exports. Documents are not read."""
    chosen = manifest_tracks.select("conference_id", "tag", F.col("path").alias("file_path"))
    exports = toc_files.select("export_id", "conference_id", "file_path").join(chosen, ["conference_id", "file_path"])
    rows = papers.drop("conference_id").join(exports.drop("file_path"), "export_id")
    return rows.select("conference_id", "tag", "export_id", "paper_pos", "paper_type", "paper_title", "event_tracking_number", "authors")


def scan_tracks(track_manifests: DataFrame, toc_files: DataFrame) -> DataFrame:
    return select_tracks(scan_manifest(track_manifests), toc_files)


def _names(authors):
    return F.transform(authors, full_name)


def _countries(authors):
    countries = F.transform(authors, lambda a: a["country"])
    kept = F.filter(countries, lambda c: c.isNotNull() & (c != "") & (c != "None"))
    return F.array_join(F.array_sort(F.array_distinct(kept)), ";")


def full_list(papers: DataFrame) -> DataFrame:
    """One row per selected paper with joined names, e-mails, affiliations and countries."""
    a = F.col("authors")
    return papers.select(
        *PAPER_KEY,
        "paper_type",
        "paper_title",
        join_aligned(_names(a)).alias("author"),
        join_aligned(F.transform(a, lambda x: x["email_address"])).alias("email"),
        join_aligned(F.transform(a, lambda x: x["affiliation"])).alias("affiliation"),
        _countries(a).alias("country"),
    )


def proceedings_rows(papers: DataFrame) -> DataFrame:
    """The publisher's proceedings layout: type, title, authors, lead and other e-mails."""
    a = F.col("authors")
    emails = F.transform(a, lambda x: x["email_address"])
    with_affil = F.transform(
        a, lambda x: F.concat(full_name(x), F.lit(":"), F.coalesce(x["affiliation"], F.lit("")))
    )
    return papers.select(
        *PAPER_KEY,
        "paper_type",
        "paper_title",
        F.array_join(with_affil, ";").alias("authors_affiliations"),
        F.get(emails, 0).alias("lead_email"),
        join_aligned(F.slice(emails, 2, F.greatest(F.size(emails), F.lit(1)))).alias("other_emails"),
    )


def paper_authors(papers: DataFrame) -> DataFrame:
    """One row per author entry of each paper, with its 1-based position."""
    exploded = papers.select(*PAPER_KEY, F.posexplode("authors").alias("_pos", "a"))
    email = F.col("a.email_address")
    return exploded.select(
        *PAPER_KEY,
        (F.col("_pos") + 1).cast("int").alias("author_pos"),
        full_name(F.col("a")).alias("full_name"),
        F.col("a.affiliation").alias("affiliation"),
        F.col("a.country").alias("country"),
        email.alias("email_address"),
        F.lower(strip_ws(email)).alias("email_lc"),
    )


def paper_id_from_tracking(tracking: Column, prefix: Column) -> Column:
    """Text after the first occurrence of the prefix, up to the next one, right-stripped.

    Null when the prefix does not occur (or either value is null).
    """
    found = F.position(prefix, tracking) > 0
    return F.when(found, rstrip_ws(F.split_part(tracking, prefix, F.lit(2))))


def papers_with_ids(papers: DataFrame, conferences: DataFrame, strict: bool = False) -> DataFrame:
    """Main-track papers with the paper number taken from the tracking number.

    A tracking number without the prefix, or whose number is not an integer,
    gives null ids by default; with ``strict`` the job fails on such a paper
    instead (the error is raised inside the query, on the executors).
    """
    main = papers.where(F.col("tag") == "main")
    prefixes = conferences.select("conference_id", "tracking_prefix")
    joined = main.join(prefixes, "conference_id", "left")
    paper_id = paper_id_from_tracking(F.col("event_tracking_number"), F.col("tracking_prefix"))
    joined = joined.withColumn("paper_id", paper_id)
    as_int = F.when(F.col("paper_id").rlike(r"^[+-]?[0-9]+$"), F.col("paper_id").try_cast("int"))
    if strict:
        message = F.concat(
            F.lit("no paper number in tracking number '"), F.coalesce("event_tracking_number", F.lit("")),
            F.lit("' of conference "), F.col("conference_id").cast("string"),
        )
        as_int = F.when(as_int.isNull(), F.raise_error(message).cast("int")).otherwise(as_int)
    a = F.col("authors")
    return joined.select(
        "conference_id",
        "paper_pos",
        "paper_id",
        as_int.alias("paper_id_int"),
        "paper_type",
        "paper_title",
        join_aligned(_names(a)).alias("author"),
        join_aligned(F.transform(a, lambda x: x["email_address"])).alias("email"),
    )


def type_summary(papers: DataFrame) -> DataFrame:
    """Papers per conference, track and exact paper type (null types left out)."""
    return (
        papers.where(F.col("paper_type").isNotNull())
        .groupBy("conference_id", "tag", "paper_type")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def duplicate_titles(papers: DataFrame) -> DataFrame:
    """Titles held by two or more papers of one conference, with their tracks."""
    return (
        papers.groupBy("conference_id", "paper_title")
        .agg(F.count(F.lit(1)).alias("papers"), F.array_sort(F.collect_set("tag")).alias("tags"))
        .where(F.col("papers") >= 2)
    )


def country_distribution(authors: DataFrame) -> DataFrame:
    """Papers and author entries per conference and author country."""
    rows = authors.where(F.col("country").isNotNull() & (F.col("country") != "") & (F.col("country") != "None"))
    return rows.groupBy("conference_id", "country").agg(
        F.count_distinct("tag", "paper_pos").alias("papers"),
        F.count(F.lit(1)).alias("authors"),
    )


def affiliation_paper_counts(authors: DataFrame) -> DataFrame:
    """Papers and distinct authors (by normalised e-mail) per conference and affiliation."""
    rows = authors.where(F.col("affiliation").isNotNull())
    return rows.groupBy("conference_id", "affiliation").agg(
        F.count_distinct("tag", "paper_pos").alias("papers"),
        F.count_distinct("email_lc").alias("authors"),
    )
