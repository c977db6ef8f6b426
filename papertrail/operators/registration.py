"""Registration status: reconcile selected papers with form responses.

The reconciliation is a full outer join on (conference_id, title) with
null-safe title equality, done once and shared by every registration report.
Titles spread the join well. The responses, whose titles can pile up (``TBD``,
null), are the preserved side, which adaptive execution can split
(``operators.joins.title_join``). A title held by many papers *and* many
responses multiplies rows by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.operators.joins import title_join

NA = "N/A"
OTHER_TAG = "other"

PAPER_SIDE = ["paper_type", "author", "email", "affiliation", "country", "tag"]
FORM_SIDE = ["username", "form_paper_id", "form_type", "registrant"]

RECONCILIATION_COLUMNS = [
    "conference_id", "paper_type", "title", "author", "email", "affiliation", "country", "tag",
    "username", "form_paper_id", "form_type", "registrant", "r_status", "p_status",
]

GROUP_COLUMNS = [
    "conference_id", "paper_type", "title", "author", "email", "affiliation", "country", "tag",
    "r_status", "p_status",
]


def reconcile(full_list: DataFrame, forms: DataFrame) -> DataFrame:
    """Full outer join of papers and responses on conference and exact title.

    Every null string becomes ``N/A`` afterwards; ``r_status`` says whether the
    row names a registrant and ``p_status`` whether a selected paper is present.
    ``_from_form`` marks rows that came from a response (kept for counting).
    """
    p = full_list.select(
        F.col("conference_id").alias("_p_conf"),
        F.col("paper_title").alias("_p_title"),
        *PAPER_SIDE,
        F.lit(True).alias("_from_paper"),
    )
    f = forms.select(
        F.col("conference_id").alias("_f_conf"),
        F.col("title").alias("_f_title"),
        *FORM_SIDE,
        F.lit(True).alias("_from_form"),
    )
    return _finish(title_join(p, f, ("_p_conf", "_p_title"), ("_f_conf", "_f_title"), "full"))


def _finish(joined: DataFrame) -> DataFrame:
    """Fill nulls with N/A and derive both statuses from the joined rows."""

    def na(c):
        return F.coalesce(F.col(c), F.lit(NA))

    registrant = na("registrant")
    tag = na("tag")
    return joined.select(
        F.coalesce("_p_conf", "_f_conf").alias("conference_id"),
        na("paper_type").alias("paper_type"),
        F.coalesce(F.when(F.col("_from_paper"), F.col("_p_title")), F.col("_f_title"), F.lit(NA)).alias("title"),
        *[na(c).alias(c) for c in ["author", "email", "affiliation", "country"]],
        tag.alias("tag"),
        *[na(c).alias(c) for c in FORM_SIDE],
        F.when(registrant != NA, "registered").otherwise("not-registered").alias("r_status"),
        F.when(tag != NA, "included").otherwise("excluded").alias("p_status"),
        F.coalesce(F.col("_from_form"), F.lit(False)).alias("_from_form"),
    )


def public(reconciled: DataFrame) -> DataFrame:
    return reconciled.select(*RECONCILIATION_COLUMNS)


def track_status(reconciled: DataFrame) -> DataFrame:
    """One row per paper and registration status, distinct registrants joined."""
    return (
        reconciled.where(F.col("p_status") == "included")
        .groupBy(*GROUP_COLUMNS)
        .agg(F.array_join(F.array_sort(F.collect_set("registrant")), ", ").alias("registrants"))
        .select(*GROUP_COLUMNS[:-2], "r_status", "p_status", "registrants")
    )


def orphan_registrations(reconciled: DataFrame) -> DataFrame:
    """Responses that match no selected paper of their conference, repeats kept."""
    return reconciled.where(F.col("p_status") == "excluded").select(
        "conference_id", "title", "username", "form_paper_id", "registrant", "r_status", "p_status"
    )


def registration_summary(status: DataFrame, orphans: DataFrame) -> DataFrame:
    """Track rows by registration status; orphan responses counted under ``N/A``."""
    stacked = status.select("conference_id", "r_status", "tag").unionByName(
        orphans.select("conference_id", "r_status", F.lit(NA).alias("tag"))
    )
    return stacked.groupBy("conference_id", "r_status", "tag").agg(F.count(F.lit(1)).alias("row_count"))


def unregistered_papers(reconciled: DataFrame) -> DataFrame:
    """Reconciliation rows that name nobody: unanswered papers and blank responses."""
    cols = [c for c in RECONCILIATION_COLUMNS if c != "form_type"]
    return reconciled.where(F.col("r_status") == "not-registered").select(*cols)


def track_counts(manifest_tracks: DataFrame, status: DataFrame, orphans: DataFrame) -> DataFrame:
    """Entries per manifest track (0 for empty ones) plus the ``other`` bucket."""
    tracks = manifest_tracks.select("conference_id", "tag")
    per_track = status.groupBy("conference_id", "tag").agg(F.count(F.lit(1)).alias("entries"))
    track_rows = tracks.join(per_track, ["conference_id", "tag"], "left").select(
        "conference_id", "tag", F.coalesce("entries", F.lit(0)).cast("long").alias("entries")
    )
    orphan_counts = orphans.groupBy("conference_id").agg(F.count(F.lit(1)).alias("entries"))
    confs = tracks.select("conference_id").distinct().unionByName(orphan_counts.select("conference_id")).distinct()
    other_rows = confs.join(orphan_counts, "conference_id", "left").select(
        "conference_id", F.lit(OTHER_TAG).alias("tag"), F.coalesce("entries", F.lit(0)).cast("long").alias("entries")
    )
    return track_rows.unionByName(other_rows)


def status_classes(status: DataFrame) -> DataFrame:
    """Alert/ok classes of each track status row for the reviewers' view."""
    return status.select(
        *GROUP_COLUMNS,
        F.when(F.col("r_status") == "not-registered", "alert").otherwise("ok").alias("r_class"),
        F.when(F.col("p_status") == "excluded", "alert").otherwise("ok").alias("p_class"),
    )


def status_report(manifest_tracks: DataFrame, papers: DataFrame, status: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per track: papers, titles with a registered and with an unregistered row; plus ``other``."""
    tracks = manifest_tracks.select("conference_id", "tag")
    paper_counts = papers.groupBy("conference_id", "tag").agg(F.count(F.lit(1)).alias("papers"))
    titles = status.groupBy("conference_id", "tag").agg(
        F.count_distinct(F.when(F.col("r_status") == "registered", F.col("title"))).alias("registered_titles"),
        F.count_distinct(F.when(F.col("r_status") == "not-registered", F.col("title"))).alias("unregistered_titles"),
    )
    track_rows = (
        tracks.join(paper_counts, ["conference_id", "tag"], "left")
        .join(titles, ["conference_id", "tag"], "left")
        .select(
            "conference_id",
            "tag",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["papers", "registered_titles", "unregistered_titles"]],
        )
    )
    other_rows = orphans.groupBy("conference_id").agg(
        F.lit(OTHER_TAG).alias("tag"),
        F.lit(0).cast("long").alias("papers"),
        F.count_if(F.col("r_status") == "registered").alias("registered_titles"),
        F.count_if(F.col("r_status") == "not-registered").alias("unregistered_titles"),
    )
    return track_rows.unionByName(other_rows)


def single_track(status: DataFrame, conference_id: int, tag: str) -> DataFrame:
    """One track's status rows, as a reviewer opens them (ordered by title).

    Reports keep ``tag`` as a grouping column, so a single track is a filter
    that Spark pushes down to the partitioned track status dataset.
    """
    return status.where((F.col("conference_id") == conference_id) & (F.col("tag") == tag)).orderBy(
        "title", "r_status"
    )


def pivot_wide(df: DataFrame, index: list[str], column: str, value: str, labels: list[str] | None = None) -> DataFrame:
    """Turn a long count table into a cross-tab with one column per label (missing -> 0).

    Pass ``labels`` to fix the columns (no extra job to discover them, and the
    same columns whatever the data); without it the distinct labels are found
    first. Null labels are left out, as a cross-tab has no column for them.
    """
    rows = df.where(F.col(column).isNotNull())
    pivoted = rows.groupBy(*index).pivot(column, labels).agg(F.sum(value))
    value_cols = [c for c in pivoted.columns if c not in index]
    return pivoted.na.fill(0, subset=value_cols).orderBy(*index)
