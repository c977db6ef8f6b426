"""Data-quality reports over the raw inputs.

Each report lists rule violations as rows (one per record and rule), so the
rules are evaluated as array expressions on one row and exploded, with no
extra pass over the data per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.sources.forms import FORM_COLUMNS
from papertrail.sources.toc import with_track


def _reasons(*pairs):
    """Array of the rule names whose condition holds (nulls count as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs]),
        lambda x: x.isNotNull(),
    )


def paper_record_validation(papers: DataFrame, papers_with_ids: DataFrame) -> DataFrame:
    """Rule violations of selected papers, each rule at most once per paper."""
    ids = papers_with_ids.select(
        "conference_id", "paper_pos", F.lit("main").alias("tag"), F.col("paper_id_int").isNull().alias("_bad_id")
    )
    df = papers.join(ids, ["conference_id", "tag", "paper_pos"], "left")
    a = F.col("authors")
    rules = _reasons(
        ("no_title", F.col("paper_title").isNull()),
        ("no_type", F.col("paper_type").isNull()),
        ("no_authors", F.size(a) == 0),
        ("incomplete_name", F.exists(a, lambda x: x["first_name"].isNull() | x["last_name"].isNull())),
        ("no_email", F.exists(a, lambda x: x["email_address"].isNull())),
        ("bad_id", (F.col("tag") == "main") & F.col("_bad_id")),
    )
    return df.select("conference_id", "tag", "paper_pos", "paper_title", F.explode(rules).alias("rule"))


def rights_record_validation(cleaned: DataFrame) -> DataFrame:
    """Repeated, superseded, untitled and DOI-less rights rows."""
    per_row = cleaned.groupBy("contact_no", "exported_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("conference_id").alias("conference_id"),
        F.max(F.col("title").isNull()).alias("_no_title"),
        F.max(F.col("doi").isNull()).alias("_no_doi"),
    )
    latest = per_row.groupBy("contact_no").agg(F.max("exported_at").alias("_latest"))
    df = per_row.join(latest, "contact_no")
    rules = _reasons(
        ("repeated", F.col("copies") > 1),
        ("superseded", F.col("exported_at") < F.col("_latest")),
        ("no_title", F.col("_no_title")),
        ("no_doi", F.col("_no_doi")),
    )
    return df.select("contact_no", "conference_id", "exported_at", F.explode(rules).alias("reason"), "copies")


def registration_form_validation(forms: DataFrame, papers: DataFrame) -> DataFrame:
    """Repeated, nameless, unreadable-time and unmatched responses, per distinct response."""
    distinct = forms.groupBy(*FORM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    titles = papers.where(F.col("paper_title").isNotNull()).select(
        F.col("conference_id").alias("_p_conf"), F.col("paper_title").alias("_p_title")
    ).distinct().withColumn("_matched", F.lit(True))
    df = distinct.join(
        titles, (F.col("conference_id") == F.col("_p_conf")) & (F.col("title") == F.col("_p_title")), "left"
    )
    registrant_blank = F.col("registrant").isNull() | (F.regexp_replace("registrant", r"(?U)[\s\x1c-\x1f]+", "") == "")
    rules = _reasons(
        ("repeated", F.col("copies") > 1),
        ("no_registrant", registrant_blank),
        ("bad_time", F.col("submitted_at").isNull()),
        ("unmatched", F.col("_matched").isNull()),
    )
    return df.select(
        "conference_id", "submitted_text", "username", "form_paper_id", "title", "form_type", "registrant",
        "received_at", F.explode(rules).alias("reason"), "copies",
    )


def export_tracks(toc_files: DataFrame) -> DataFrame:
    """Exports with the track (conference, tag) their file path names."""
    return with_track(toc_files.select("export_id", "conference_id", "file_path", "exported_at")).where(
        F.col("tag").isNotNull()
    )


def manifest_stale_tracks(manifest_tracks: DataFrame, toc_files: DataFrame) -> DataFrame:
    """Manifest tracks selecting an export older than the newest one of the track."""
    exports = export_tracks(toc_files)
    newest = exports.groupBy(F.col("conference_id").alias("_n_conf"), F.col("tag").alias("_n_tag")).agg(
        F.max_by(F.struct("export_id", "exported_at"), F.struct("exported_at", "export_id")).alias("n")
    )
    selected = manifest_tracks.select("conference_id", "tag", F.col("path").alias("file_path")).join(
        exports.select("conference_id", "file_path", "export_id", "exported_at"), ["conference_id", "file_path"]
    )
    cond = (F.col("conference_id") == F.col("_n_conf")) & (F.col("tag") == F.col("_n_tag"))
    joined = selected.join(newest, cond)
    return joined.where(F.col("export_id") != F.col("n.export_id")).select(
        "conference_id",
        "tag",
        F.col("export_id").alias("selected_export_id"),
        F.col("exported_at").alias("selected_exported_at"),
        F.col("n.export_id").alias("latest_export_id"),
        F.col("n.exported_at").alias("latest_exported_at"),
    )


def toc_export_diff(exports_titles: DataFrame) -> DataFrame:
    """Titles added or removed by each re-export compared with the previous export.

    ``exports_titles`` has one row per well-formed export and distinct title
    (conference_id, tag, export_id, exported_at, paper_title), and one more per
    export with ``is_paper`` false, so that exports without papers count. Each export is
    paired with its predecessor by a window over the exports of a track (one
    small row per export), and the two title sets are compared by a full outer
    join on (to_export_id, title) with null-safe title equality.
    """
    exports = exports_titles.select("conference_id", "tag", "export_id", "exported_at").distinct()
    w = Window.partitionBy("conference_id", "tag").orderBy("exported_at", "export_id")
    pairs = exports.select(
        "conference_id", "tag", F.col("export_id").alias("to_export_id"),
        F.lag("export_id").over(w).alias("from_export_id"),
    ).where(F.col("from_export_id").isNotNull())
    titles = exports_titles.where("is_paper").select("export_id", "paper_title")
    new = pairs.join(titles.withColumnRenamed("export_id", "to_export_id"), "to_export_id").select(
        "conference_id", "tag", "from_export_id", "to_export_id", F.col("paper_title").alias("_new_title"),
        F.lit(True).alias("_in_new"),
    )
    old = pairs.join(titles.withColumnRenamed("export_id", "from_export_id"), "from_export_id").select(
        F.col("to_export_id").alias("_o_to"), F.col("paper_title").alias("_old_title"), F.lit(True).alias("_in_old"),
        F.col("conference_id").alias("_o_conf"), F.col("tag").alias("_o_tag"), F.col("from_export_id").alias("_o_from"),
    )
    cond = (F.col("to_export_id") == F.col("_o_to")) & F.col("_new_title").eqNullSafe(F.col("_old_title"))
    joined = new.join(old, cond, "full").where(F.col("_in_new").isNull() | F.col("_in_old").isNull())
    added = F.col("_in_new").isNotNull()
    return joined.select(
        F.coalesce("conference_id", "_o_conf").alias("conference_id"),
        F.coalesce("tag", "_o_tag").alias("tag"),
        F.coalesce("from_export_id", "_o_from").alias("from_export_id"),
        F.coalesce("to_export_id", "_o_to").alias("to_export_id"),
        F.when(added, F.col("_new_title")).otherwise(F.col("_old_title")).alias("paper_title"),
        F.when(added, "added").otherwise("removed").alias("change"),
    )


RIGHTS_FIELDS = ["raw_title", "title", "rights_type", "doi"]


def rights_delivery_changes(cleaned: DataFrame) -> DataFrame:
    """Fields that changed between consecutive deliveries of a rights form."""
    deliveries = cleaned.select("contact_no", "conference_id", "exported_at", *RIGHTS_FIELDS).distinct()
    w = Window.partitionBy("contact_no").orderBy("exported_at")
    with_prev = deliveries.select(
        "contact_no", "conference_id",
        F.lag("exported_at").over(w).alias("from_exported_at"),
        F.col("exported_at").alias("to_exported_at"),
        *[F.lag(c).over(w).alias(f"_old_{c}") for c in RIGHTS_FIELDS],
        *RIGHTS_FIELDS,
    ).where(F.col("from_exported_at").isNotNull())
    changes = F.array(*[
        F.when(
            ~F.col(f"_old_{c}").eqNullSafe(F.col(c)),
            F.struct(F.lit(c).alias("field"), F.col(f"_old_{c}").alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in RIGHTS_FIELDS
    ])
    return with_prev.select(
        "contact_no", "conference_id", "from_exported_at", "to_exported_at",
        F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"),
    ).select("contact_no", "conference_id", "from_exported_at", "to_exported_at", "c.field", "c.old_value", "c.new_value")
