"""Compliance checklist: current rights forms joined to main-track papers.

The join key is (conference_id, title) with null-safe equality, which Spark
plans as an ordinary equi-join (hash or sort-merge), so it partitions by
conference and title. Check sheets saved by reviewers are read back and judged
with built-in array expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.operators.joins import title_join
from papertrail.schemas import CHECK_COLUMNS

OVERALL_CHECK = "overall_check"
CHECKLIST_CHECKS = [*CHECK_COLUMNS, OVERALL_CHECK]

PAPER_FIELDS = ["paper_pos", "paper_id", "paper_id_int", "paper_type", "author", "email"]

CHECKLIST_COLUMNS = [
    "conference_id", "contact_no", "paper_pos", "paper_id", "paper_id_int", "title", "paper_type",
    "author", "email", "doi", *CHECKLIST_CHECKS,
]


def _title_match(left_conf, left_title, right_conf, right_title):
    return (F.col(left_conf) == F.col(right_conf)) & F.col(left_title).eqNullSafe(F.col(right_title))


# The rights side may hold many rows per title, so it is the right side of
# the join; a join that keeps every rights form keeps the right side there.
_SWAPPED = {"inner": "inner", "left": "right", "right": "left", "full": "full"}


def checklist(
    rights: DataFrame, papers_with_ids: DataFrame, how: str = "inner", checks: Sequence[str] = CHECKLIST_CHECKS
) -> DataFrame:
    """Rights forms joined to main-track papers on conference and exact title.

    ``how`` is ``inner``, ``left`` (every rights form), ``right`` (every paper)
    or ``full``. The columns named by ``checks`` start as empty text for
    reviewers to fill in.
    """
    r = rights.select(
        F.col("conference_id").alias("_r_conf"), F.col("title").alias("_r_title"), "contact_no", "doi",
        F.lit(True).alias("_has_r"),
    )
    p = papers_with_ids.select(
        F.col("conference_id").alias("_p_conf"), F.col("paper_title").alias("_p_title"), *PAPER_FIELDS,
        F.lit(True).alias("_has_p"),
    )
    joined = title_join(p, r, ("_p_conf", "_p_title"), ("_r_conf", "_r_title"), _SWAPPED[how])
    title = F.when(F.col("_has_r"), F.col("_r_title")).otherwise(F.col("_p_title"))
    return joined.select(
        F.coalesce("_r_conf", "_p_conf").alias("conference_id"),
        "contact_no",
        "paper_pos",
        "paper_id",
        "paper_id_int",
        title.alias("title"),
        "paper_type",
        "author",
        "email",
        "doi",
        *[F.lit("").alias(c) for c in checks],
    )


def guard_counts(rights: DataFrame, papers_with_ids: DataFrame) -> DataFrame:
    """Per conference: rights forms and main-track papers, and whether they are equally many."""
    rc = rights.groupBy("conference_id").agg(F.count(F.lit(1)).alias("rights_rows"))
    pc = papers_with_ids.groupBy("conference_id").agg(F.count(F.lit(1)).alias("paper_rows"))
    both = rc.join(pc, "conference_id", "full").select(
        "conference_id",
        F.coalesce("rights_rows", F.lit(0)).alias("rights_rows"),
        F.coalesce("paper_rows", F.lit(0)).alias("paper_rows"),
    )
    return both.withColumn("passes", F.col("rights_rows") == F.col("paper_rows"))


def checklist_outer(rights: DataFrame, papers_with_ids: DataFrame) -> DataFrame:
    """Full outer checklist for the conferences that pass the row-count guard."""
    passing = guard_counts(rights, papers_with_ids).where("passes").select("conference_id")
    r = rights.join(passing, "conference_id", "left_semi")
    p = papers_with_ids.join(passing, "conference_id", "left_semi")
    return checklist(r, p, "full")


def failed_guard(rights: DataFrame, papers_with_ids: DataFrame) -> DataFrame:
    """Conferences whose checklist cannot be produced in outer mode, with both counts."""
    return guard_counts(rights, papers_with_ids).where(~F.col("passes")).drop("passes")


def false_check_count(checks=CHECK_COLUMNS):
    """Number of check cells equal to FALSE, ignoring case but not white space."""
    return F.size(F.filter(F.array(*[F.col(c) for c in checks]), lambda v: F.upper(v) == "FALSE"))


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Whether two tables' rows stand for the same checklist entry; null titles and DOIs are equal."""
    return (
        (left["conference_id"] == right["_s_conf"])
        & left["title"].eqNullSafe(right["_s_title"])
        & left["doi"].eqNullSafe(right["_s_doi"])
    )


def _sheet_key() -> list[Column]:
    return [F.col("conference_id").alias("_s_conf"), F.col("title").alias("_s_title"), F.col("doi").alias("_s_doi")]


def refreshed_checklist(checklist_rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """The checklist with the check results that reviewers have saved for the same conference, title and DOI.

    Saved cells come as they are, nulls included. A row without a saved sheet
    row has empty cells and no reviewer. ``overall_check`` is judged anew.
    """
    saved = sheet.select(*_sheet_key(), *CHECK_COLUMNS, "reviewer", F.lit(True).alias("_saved"))
    rows = checklist_rows.drop(*CHECKLIST_CHECKS)
    joined = rows.join(saved, _same_row(rows, saved), "left")
    cells = {c: F.when(F.col("_saved"), F.col(c)).otherwise(F.lit("")) for c in CHECK_COLUMNS}
    verdict = F.when(false_check_count() > 0, "FAIL").otherwise("OK")
    return joined.withColumns(cells).withColumn(OVERALL_CHECK, verdict).select(*rows.columns, *CHECKLIST_CHECKS, "reviewer")


def departed_rows(sheet: DataFrame, checklist_rows: DataFrame) -> DataFrame:
    """Saved sheet rows whose paper is no longer in the checklist, with all their cells."""
    keys = checklist_rows.select(*_sheet_key()).distinct()
    return sheet.join(keys, _same_row(sheet, keys), "left_anti")


def checklist_verdict(sheet: DataFrame) -> DataFrame:
    """Overall verdict of each current sheet row: FAIL when any check is FALSE."""
    n = false_check_count()
    verdict = F.when(n > 0, "FAIL").otherwise("OK")
    return sheet.select(
        "conference_id", "paper_id", "title", "doi",
        n.cast("int").alias("false_checks"),
        verdict.alias("verdict"),
        F.when(verdict == "FAIL", "alert").otherwise("ok").alias("verdict_class"),
    )


def _check_cells(sheet: DataFrame, keep: list[str]) -> DataFrame:
    return sheet.unpivot(keep, CHECK_COLUMNS, "check_name", "value")


def invalid_check_values(sheet: DataFrame) -> DataFrame:
    """Check cells holding anything but FALSE, OK or blank (exact comparison)."""
    cells = _check_cells(sheet, ["conference_id", "title", "doi"])
    return cells.where(F.col("value").isNotNull() & ~F.col("value").isin("FALSE", "OK", ""))


def checklist_failures_by_check(sheet: DataFrame) -> DataFrame:
    """FALSE cells per conference and check column, with the conference's sheet rows."""
    rows = sheet.groupBy("conference_id").agg(F.count(F.lit(1)).alias("sheet_rows"))
    cells = _check_cells(sheet, ["conference_id"]).where(F.upper("value") == "FALSE")
    fails = cells.groupBy("conference_id", "check_name").agg(F.count(F.lit(1)).alias("failures"))
    return fails.join(rows, "conference_id").select("conference_id", "check_name", "failures", "sheet_rows")


def reviewer_workload(sheet: DataFrame) -> DataFrame:
    """Per conference and reviewer: current rows, failing rows, unreviewed rows."""
    unreviewed = F.forall(
        F.array(*[F.col(c) for c in CHECK_COLUMNS]), lambda v: v.isNull() | (v == "")
    )
    return sheet.groupBy("conference_id", "reviewer").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.count_if(false_check_count() > 0).alias("failing"),
        F.count_if(unreviewed).alias("unreviewed"),
    )


def papers_missing_rights(papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Selected papers (any track) with no current rights form of the same title.

    The rights side is reduced to distinct (conference, title) first; the
    partial aggregate collapses a title's many rows before the shuffle.
    """
    r = rights.select(F.col("conference_id").alias("_r_conf"), F.col("title").alias("_r_title")).distinct()
    return papers.join(r, _title_match("conference_id", "paper_title", "_r_conf", "_r_title"), "left_anti").select(
        "conference_id", "tag", "paper_pos", "paper_title", "paper_type"
    )


def rights_without_paper(rights: DataFrame, papers: DataFrame) -> DataFrame:
    """Current rights forms whose title no selected paper of the conference has."""
    p = papers.select(F.col("conference_id").alias("_p_conf"), F.col("paper_title").alias("_p_title")).distinct()
    return rights.join(p, _title_match("conference_id", "title", "_p_conf", "_p_title"), "left_anti").select(
        "contact_no", "conference_id", "raw_title", "title", "doi"
    )


def doi_coverage_by_track(papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Per track: papers, papers with a current rights form, and with a DOI.

    Rights are first reduced to one row per (conference, title), so a title
    with many forms cannot multiply paper rows before counting.
    """
    per_title = rights.groupBy(F.col("conference_id").alias("_r_conf"), F.col("title").alias("_r_title")).agg(
        F.max(F.col("doi").isNotNull()).alias("_with_doi")
    )
    joined = papers.join(per_title, _title_match("conference_id", "paper_title", "_r_conf", "_r_title"), "left")
    return joined.groupBy("conference_id", "tag").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count_if(F.col("_r_conf").isNotNull()).alias("with_rights"),
        F.count_if(F.coalesce(F.col("_with_doi"), F.lit(False))).alias("with_doi"),
    )


def paper_type_mismatch(papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Title-matched paper and rights pairs whose types differ exactly."""
    p = papers.where(F.col("paper_title").isNotNull() & F.col("paper_type").isNotNull())
    r = rights.where(F.col("title").isNotNull() & F.col("rights_type").isNotNull()).select(
        F.col("conference_id").alias("_r_conf"), F.col("title").alias("_r_title"), "contact_no", "rights_type"
    )
    joined = p.join(r, (F.col("conference_id") == F.col("_r_conf")) & (F.col("paper_title") == F.col("_r_title")))
    return joined.where(F.col("paper_type") != F.col("rights_type")).select(
        "conference_id", "tag", "paper_pos", "contact_no", "paper_title", "paper_type", "rights_type"
    )


def sheet_checklist_drift(checklist_rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """(conference, title, doi) present in only one of the checklist and the sheet."""
    a = checklist_rows.select(
        F.col("conference_id").alias("_a_conf"), F.col("title").alias("_a_title"), F.col("doi").alias("_a_doi")
    ).distinct()
    b = sheet.select(
        F.col("conference_id").alias("_b_conf"), F.col("title").alias("_b_title"), F.col("doi").alias("_b_doi")
    ).distinct()
    cond = (
        (F.col("_a_conf") == F.col("_b_conf"))
        & F.col("_a_title").eqNullSafe(F.col("_b_title"))
        & F.col("_a_doi").eqNullSafe(F.col("_b_doi"))
    )
    joined = a.withColumn("_in_a", F.lit(True)).join(b.withColumn("_in_b", F.lit(True)), cond, "full")
    one_side = joined.where(F.col("_in_a").isNull() | F.col("_in_b").isNull())
    from_a = F.col("_in_a").isNotNull()
    return one_side.select(
        F.when(from_a, F.col("_a_conf")).otherwise(F.col("_b_conf")).alias("conference_id"),
        F.when(from_a, F.col("_a_title")).otherwise(F.col("_b_title")).alias("title"),
        F.when(from_a, F.col("_a_doi")).otherwise(F.col("_b_doi")).alias("doi"),
        F.when(from_a, "not_in_sheet").otherwise("not_in_checklist").alias("side"),
    )
