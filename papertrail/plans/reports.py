"""Follow-up, data-quality, people and estimate jobs, and the conference dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.operators import checklist as C
from papertrail.operators import countdown as CD
from papertrail.operators import double_publications as DP
from papertrail.operators import estimates as E
from papertrail.operators import followup as FU
from papertrail.operators import history as HI
from papertrail.operators import identity as ID
from papertrail.operators import matching as MA
from papertrail.operators import people as PE
from papertrail.operators import readiness as RD
from papertrail.operators import registration as R
from papertrail.operators import validation as V
from papertrail.plans.common import Inputs
from papertrail.plans.registration import Registration
from papertrail.session import work_dir, written_once
from papertrail.sinks.datasets import run_folder, write_dataset
from papertrail.sources import manifest as M
from papertrail.sources import toc as TOC
from papertrail.sources.rights import clean_rights


def author_outreach_list(spark: SparkSession, root: str) -> DataFrame:
    """Papers with no registered author yet, with reminder e-mails."""
    r = Registration(spark, root)
    return FU.author_outreach_list(r.i.papers, r.reconciled)


def registrant_author_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether each registered response names one of the paper's authors."""
    return FU.registrant_author_match(Registration(spark, root).reconciled)


def multi_paper_registrants(spark: SparkSession, root: str) -> DataFrame:
    """Submitters giving several distinct titles in one conference."""
    i = Inputs(spark, root)
    return FU.multi_paper_registrants(i.forms, i.papers)


def form_paper_id_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose typed paper number disagrees with the matched paper."""
    i = Inputs(spark, root)
    return FU.form_paper_id_mismatch(i.forms, i.papers_with_ids)


def late_form_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Responses submitted after registration closed."""
    i = Inputs(spark, root)
    return FU.late_form_arrivals(i.forms, i.t.conferences)


def registration_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    """Papers gaining a registered author per day, with the running total."""
    i = Inputs(spark, root)
    return FU.registration_progress_daily(i.forms, i.papers)


def paper_record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of selected papers."""
    i = Inputs(spark, root, reuse_papers=True)
    return V.paper_record_validation(i.papers, i.papers_with_ids)


def rights_record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, superseded, untitled or DOI-less rights rows."""
    return V.rights_record_validation(clean_rights(Inputs(spark, root).t.rights_records))


def registration_form_validation(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, nameless, unreadable or unmatched responses."""
    i = Inputs(spark, root)
    return V.registration_form_validation(i.forms, i.papers)


def manifest_stale_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose manifest selects an export older than the track's newest."""
    i = Inputs(spark, root)
    return V.manifest_stale_tracks(i.manifest, i.t.toc_files)


def toc_export_diff(spark: SparkSession, root: str) -> DataFrame:
    """Titles added or removed by each re-export of a track."""
    i = Inputs(spark, root)
    toc = i.t.toc_files
    exports = V.export_tracks(toc).select("export_id", "tag", "exported_at")
    titles = written_once(spark, TOC.export_titles(toc).distinct(), "export-titles")
    return V.toc_export_diff(titles.join(exports, "export_id"))


def paper_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Which type, title and authors each paper had across the exports of its track, and from when to when.

    Papers without a tracking number have no history; they are written to a new
    folder ``unnumbered-<time>`` in ``out_dir`` (by default under the checkpoint folder).
    """
    i = Inputs(spark, root)
    tracks = V.export_tracks(i.t.toc_files).select("export_id", "tag", "exported_at")
    exports = i.exports.where("well_formed").join(tracks, "export_id")
    papers = TOC.explode_papers(exports, ["export_id", "conference_id", "tag"])
    write_dataset(papers.where("event_tracking_number IS NULL"), run_folder(out_dir or work_dir(spark, "paper-history"), "unnumbered"))
    return HI.paper_history(papers, exports.select("export_id", "conference_id", "tag", "exported_at"))


def doi_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current rights forms that share a DOI with another paper, or whose paper has several DOIs."""
    return HI.doi_audit(Inputs(spark, root).rights)


def rights_delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Field changes between consecutive deliveries of a rights form."""
    return V.rights_delivery_changes(clean_rights(Inputs(spark, root).t.rights_records))


def author_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Author entries grouped into people across all conferences."""
    return ID.author_identity_clusters(Inputs(spark, root).authors)


def cross_conference_authors(spark: SparkSession, root: str) -> DataFrame:
    """People with selected papers in two or more conferences."""
    return ID.cross_conference_authors(Inputs(spark, root).authors)


def title_near_matches(spark: SparkSession, root: str) -> DataFrame:
    """Papers an orphan response probably meant (same title up to case and spacing)."""
    r = Registration(spark, root)
    return MA.title_near_matches(r.orphans, r.i.papers)


def orphan_title_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Papers within three edits of an orphan response's title."""
    r = Registration(spark, root)
    return MA.fuzzy_title_matches(r.orphans, r.i.papers, 3)


def publication_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each selected paper can go into the proceedings, and what still blocks it."""
    i = Inputs(spark, root)
    return RD.publication_readiness(i.papers, i.rights, i.forms, i.sheet)


def author_reminders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One reminder per conference and author address, with all papers that still need something from their authors.

    Papers with tasks but without any address are written to a new folder
    ``unreachable-<time>`` in ``out_dir`` (by default under the checkpoint folder).
    """
    i = Inputs(spark, root, reuse_papers=True)
    tasks = written_once(spark, PE.open_tasks(RD.publication_readiness(i.papers, i.rights, i.forms, i.sheet)), "author-tasks")
    write_dataset(PE.unreachable_papers(tasks, i.authors), run_folder(out_dir or work_dir(spark, "author-reminders"), "unreachable"))
    return PE.author_reminders(tasks, i.authors)


def author_directory(spark: SparkSession, root: str) -> DataFrame:
    """One entry per author across all conferences, gaps filled from their other papers."""
    return PE.author_directory(Inputs(spark, root, reuse_papers=True).authors)


def double_publications(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of papers in two conferences with similar titles and an author in common."""
    i = Inputs(spark, root, reuse_papers=True)
    return DP.similar_titles_of_one_author(i.papers, i.authors)


def conference_countdown(spark: SparkSession, root: str) -> DataFrame:
    """Papers, DOIs and registrations of each conference as they stood in every week before its start."""
    i = Inputs(spark, root)
    tracks = V.export_tracks(i.t.toc_files).select("export_id", "tag", "exported_at")
    exports = i.exports.where("well_formed").join(tracks, "export_id")
    papers = TOC.explode_papers(exports, ["export_id", "conference_id"])
    listed = exports.select("export_id", "conference_id", "tag", "exported_at")
    return CD.conference_countdown(i.t.conferences, listed, papers, clean_rights(i.t.rights_records), i.forms)


def registration_title_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Registration of each selected paper after crediting responses with a mistyped title.

    Responses whose title is equally near to several paper titles credit none;
    they are written to a new folder ``ambiguous-<time>`` in ``out_dir`` (by
    default under the checkpoint folder) with the papers they may mean.
    """
    r = Registration(spark, root)
    matches = written_once(spark, MA.fuzzy_title_matches(r.orphans, r.i.papers, 3), "title-matches")
    nearest = RD.nearest_titles(matches)
    write_dataset(RD.ambiguous_responses(r.orphans, matches, nearest),
                  run_folder(out_dir or work_dir(spark, "title-repair"), "ambiguous"))
    return RD.registration_title_repair(r.i.papers, r.i.forms, r.orphans, nearest)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct author e-mails per conference."""
    return E.approx_distinct_authors(Inputs(spark, root).authors)


def approx_registration_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of days from submission to conference start."""
    i = Inputs(spark, root)
    return E.approx_registration_lead_time(i.forms, i.t.conferences)


def audit_sample_by_track(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Five random selected papers per track for a manual audit."""
    return E.audit_sample(Inputs(spark, root).papers, 5, seed)


def _count_by_conf(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("conference_id").agg(F.count(F.lit(1)).alias(name))


def conference_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per conference across papers, rights, registration and review."""
    i = Inputs(spark, root)
    # Parses every export once; the selected papers come from there, too.
    malformed = i.malformed_exports
    r = Registration(spark, root, i)
    report = R.status_report(i.manifest, i.papers, r.status, r.orphans).where(F.col("tag") != R.OTHER_TAG)
    parts = [
        _count_by_conf(i.manifest, "tracks"),
        _count_by_conf(i.papers, "papers"),
        report.groupBy("conference_id").agg(
            F.sum("registered_titles").alias("registered_titles"),
            F.sum("unregistered_titles").alias("unregistered_titles"),
        ),
        _count_by_conf(r.orphans, "orphan_responses"),
        _count_by_conf(C.papers_missing_rights(i.papers, i.rights), "papers_without_rights"),
        _count_by_conf(C.checklist_verdict(i.sheet).where(F.col("verdict") == "FAIL"), "failing_checks"),
        _count_by_conf(M.manifest_problems(i.t.track_manifests, i.t.toc_files), "bad_manifest_lines"),
        _count_by_conf(malformed, "malformed_exports"),
    ]
    out = i.t.conferences.select("conference_id", "acronym")
    names = []
    for part in parts:
        out = out.join(part, "conference_id", "left")
        names += [c for c in part.columns if c != "conference_id"]
    return out.select("conference_id", "acronym", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])


def registration_risk_model(spark: SparkSession, root: str, weeks_before: int = 4) -> DataFrame:
    """Risk, as of some weeks before each conference, that a paper ends without a registered author."""
    from papertrail.operators import risk as RK

    from papertrail.session import ensure_checkpoint_dir

    i = Inputs(spark, root)
    ensure_checkpoint_dir(spark)
    # Written once to the checkpoint folder: the fit and the scoring both read it.
    features = RK.paper_features(i.papers, i.forms, i.t.conferences, weeks_before).checkpoint()
    return RK.risk_scores(features)


def registration_risk_evaluation(spark: SparkSession, root: str, weeks_before: int = 4) -> DataFrame:
    """Accuracy, precision and recall of the risk model on each held-out conference."""
    from papertrail.operators import risk as RK

    return RK.risk_evaluation(registration_risk_model(spark, root, weeks_before))


def form_type_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Responses matched to a paper, counted by the form's type wording and the TOC type."""
    return FU.form_type_crosswalk(Registration(spark, root).reconciled)
