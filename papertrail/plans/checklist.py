"""Compliance checklist jobs: rights forms against main-track papers, and review sheets."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import checklist as C
from papertrail.operators import papers as P
from papertrail.plans.common import Inputs
from papertrail.session import work_dir
from papertrail.schemas import CHECK_COLUMNS
from papertrail.sinks.datasets import read_checklists_in_order, run_folder, write_checklists, write_dataset
from papertrail.sources import toc as TOC
from papertrail.sources.files import ConferenceFiles
from papertrail.sources.rights import rights_upsert as rights_rows

log = logging.getLogger(__name__)


def compliance_checklist(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Inner checklist; written as one checklist per conference ordered by paper number."""
    i = Inputs(spark, root)
    rows = C.checklist(i.rights, i.papers_with_ids, "inner")
    written = write_checklists(rows, out_dir or work_dir(spark, "checklist"))
    return spark.read.schema(rows.schema).parquet(written).select(*C.CHECKLIST_COLUMNS)


def checklist_from_files(spark: SparkSession, folder: str, conferences: DataFrame, checks: Sequence[str]) -> DataFrame:
    """The checklist made from files, with the caller's check columns.

    ``folder`` is laid out as ``ConferenceFiles`` describes, and each
    conference's only TOC document is that of its main track. ``conferences``
    gives each ``conference_id`` its ``tracking_prefix``. A conference without a
    readable document has no rows.
    """
    files = ConferenceFiles(spark, folder)
    parsed = TOC.parse_documents(TOC.spread_documents(files.toc_files))
    papers = TOC.explode_papers(parsed.withColumn("tag", F.lit("main")), ["conference_id", "tag"])
    rows = C.checklist(rights_rows(files.rights_records), P.papers_with_ids(papers, conferences), "inner", checks)
    return rows.select("conference_id", "contact_no", "paper_pos", "paper_id", "title", "paper_type", "author", "email", "doi", *checks)


def checklist_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The written checklist of every conference, each row with its place in the conference's checklist."""
    i = Inputs(spark, root)
    rows = C.checklist(i.rights, i.papers_with_ids, "inner")
    written = write_checklists(rows, out_dir or work_dir(spark, "checklist"))
    columns = [c for c in C.CHECKLIST_COLUMNS if c != "conference_id"]
    return read_checklists_in_order(spark, written, rows.schema).select("conference_id", "row_no", *columns)


def checklist_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The checklist made anew from current rights and papers, with the results reviewers already entered.

    Writes one checklist per conference, and beside them ``departed``: saved
    sheet rows whose paper has left the checklist, so no result is lost.
    """
    i = Inputs(spark, root)
    out_dir = out_dir or work_dir(spark, "checklist-refresh")
    rows = C.refreshed_checklist(C.checklist(i.rights, i.papers_with_ids, "inner"), i.sheet)
    written = spark.read.schema(rows.schema).parquet(write_checklists(rows, out_dir))
    write_dataset(C.departed_rows(i.sheet, written), run_folder(out_dir, "departed"))
    return written.select(
        "conference_id", "contact_no", "paper_pos", "paper_id", "title", "doi", *CHECK_COLUMNS, C.OVERALL_CHECK, "reviewer")


def checklist_left(spark: SparkSession, root: str) -> DataFrame:
    """Checklist keeping every current rights form."""
    i = Inputs(spark, root)
    return C.checklist(i.rights, i.papers_with_ids, "left")


def checklist_right(spark: SparkSession, root: str) -> DataFrame:
    """Checklist keeping every main-track paper."""
    i = Inputs(spark, root, reuse_papers=True)
    return C.checklist(i.rights, i.papers_with_ids, "right")


def checklist_outer(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Full outer checklist for conferences whose two sides are equally many.

    Conferences failing the guard are written with both counts to
    a new folder ``guard_failures-<time>`` in ``out_dir`` (by default under the checkpoint folder), and
    one warning names how many there are and where they were written.
    """
    i = Inputs(spark, root, reuse_papers=True)
    failures = C.failed_guard(i.rights, i.papers_with_ids)
    path = run_folder(out_dir or work_dir(spark, "checklist-outer"), "guard_failures")
    failures.write.parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        log.warning("%d conferences fail the outer checklist's row-count guard; see %s", n, path)
    return C.checklist_outer(i.rights, i.papers_with_ids)


def checklist_guard(spark: SparkSession, root: str) -> DataFrame:
    """Conferences failing the outer checklist's row-count guard, with both counts."""
    i = Inputs(spark, root)
    return C.failed_guard(i.rights, i.papers_with_ids)


def checklist_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each current sheet row from its seven checks."""
    return C.checklist_verdict(Inputs(spark, root).sheet)


def invalid_check_values(spark: SparkSession, root: str) -> DataFrame:
    """Check cells holding a value other than FALSE, OK or blank."""
    return C.invalid_check_values(Inputs(spark, root).sheet)


def checklist_failures_by_check(spark: SparkSession, root: str) -> DataFrame:
    """FALSE cells per conference and check."""
    return C.checklist_failures_by_check(Inputs(spark, root).sheet)


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Current rows, failing rows and unreviewed rows per reviewer."""
    return C.reviewer_workload(Inputs(spark, root).sheet)


def papers_missing_rights(spark: SparkSession, root: str) -> DataFrame:
    """Selected papers without a current rights form of the same title."""
    i = Inputs(spark, root)
    return C.papers_missing_rights(i.papers, i.rights)


def rights_without_paper(spark: SparkSession, root: str) -> DataFrame:
    """Current rights forms matching no selected paper."""
    i = Inputs(spark, root)
    return C.rights_without_paper(i.rights, i.papers)


def doi_coverage_by_track(spark: SparkSession, root: str) -> DataFrame:
    """Papers, papers with rights, and papers with a DOI, per track."""
    i = Inputs(spark, root)
    return C.doi_coverage_by_track(i.papers, i.rights)


def paper_type_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs whose rights type differs from the TOC paper type."""
    i = Inputs(spark, root)
    return C.paper_type_mismatch(i.papers, i.rights)


def sheet_checklist_drift(spark: SparkSession, root: str) -> DataFrame:
    """Checklist papers without a sheet row, and sheet rows without a checklist paper."""
    i = Inputs(spark, root)
    rows = C.checklist(i.rights, i.papers_with_ids, "inner")
    return C.sheet_checklist_drift(rows, i.sheet)


def clean_rights(spark: SparkSession, root: str) -> DataFrame:
    """Rights rows under the missing-value rule with the cleaned join title."""
    from papertrail.sources.rights import clean_rights as clean

    return clean(Inputs(spark, root).t.rights_records)


def rights_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current rights row per form, the latest delivery winning."""
    return Inputs(spark, root).rights


def check_sheet_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest saved sheet row per paper."""
    return Inputs(spark, root).sheet


def overall_check_column() -> F.Column:
    """Verdict column for a checklist that carries the seven check cells."""
    return F.when(C.false_check_count() > 0, "FAIL").otherwise("OK")
