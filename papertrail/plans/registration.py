"""Registration status jobs: which papers of each track have a registered author."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators import papers as P
from papertrail.operators import registration as R
from papertrail.plans.common import Inputs
from papertrail.session import read_written, work_dir
from papertrail.sinks.datasets import write_dataset
from papertrail.sources.files import ConferenceFiles


class Registration:
    """The registration reports of one table folder, reconciled once."""

    def __init__(self, spark: SparkSession, root: str | ConferenceFiles, inputs: Inputs | None = None):
        self.i = inputs or Inputs(spark, root, reuse_papers=True)
        self.reconciled = R.reconcile(self.i.full_list, self.i.forms)
        self.status = R.track_status(self.reconciled)
        self.orphans = R.orphan_registrations(self.reconciled)


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of selected papers and responses, with both statuses."""
    return R.public(Registration(spark, root).reconciled)


def track_status(spark: SparkSession, root: str) -> DataFrame:
    """Per track, one row per paper and registration status, registrants joined."""
    return Registration(spark, root).status


def orphan_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose title matches no selected paper of the conference."""
    return Registration(spark, root).orphans


def registration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Track rows per registration status, orphan responses in bucket ``N/A``."""
    r = Registration(spark, root)
    return R.registration_summary(r.status, r.orphans)


def unregistered_papers(spark: SparkSession, root: str) -> DataFrame:
    """Papers with no response and responses naming nobody."""
    return R.unregistered_papers(Registration(spark, root).reconciled)


def track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per manifest track, empty tracks included, plus ``other``."""
    r = Registration(spark, root)
    return R.track_counts(r.i.manifest, r.status, r.orphans)


def status_classes(spark: SparkSession, root: str) -> DataFrame:
    """Alert/ok marks of the track status rows."""
    return R.status_classes(Registration(spark, root).status)


def registration_status_report(spark: SparkSession, root: str | ConferenceFiles, out_dir: str | None = None) -> DataFrame:
    """All registration reports; returns per track the registered/unregistered title counts.

    ``root`` is a folder of tables, or ``ConferenceFiles`` to run on manifests,
    TOC documents and form CSVs as they are.

    The reports are written as datasets under ``out_dir`` (by default a fresh
    folder under the session's checkpoint folder): ``full_list``,
    ``type_summary``, ``registration_summary``, ``unregistered_papers``,
    ``orphan_registrations``, ``reconciliation`` and ``track_status``
    (partitioned by conference and tag). An ``out_dir`` that already holds them
    is an error. Documents are parsed once, and the reconciliation starts from
    the full list as written. The reconciliation and the track status are
    computed once and persisted for the writes.
    """
    if out_dir is None:
        out_dir = work_dir(spark, "registration-report")
    i = Inputs(spark, root, reuse_papers=True)
    papers = i.papers
    full_list_dir = os.path.join(out_dir, "full_list")
    write_dataset(i.full_list, full_list_dir, order_by=["conference_id", "tag", "paper_pos"])
    # The reconciliation feeds most datasets below: keep it for the run.
    reconciled = R.reconcile(read_written(i.full_list, full_list_dir), i.forms).persist()
    status = R.track_status(reconciled).persist()
    try:
        orphans = R.orphan_registrations(reconciled)
        write_dataset(P.type_summary(papers), os.path.join(out_dir, "type_summary"),
                      order_by=["conference_id", "tag", "paper_type"])
        write_dataset(R.registration_summary(status, orphans), os.path.join(out_dir, "registration_summary"),
                      order_by=["conference_id", "r_status", "tag"])
        write_dataset(R.unregistered_papers(reconciled), os.path.join(out_dir, "unregistered_papers"),
                      order_by=["conference_id", "title"])
        write_dataset(orphans, os.path.join(out_dir, "orphan_registrations"), order_by=["conference_id", "title"])
        write_dataset(reconciled, os.path.join(out_dir, "reconciliation"))
        write_dataset(status, os.path.join(out_dir, "track_status"), partition_by=["conference_id", "tag"],
                      order_by=R.GROUP_COLUMNS[2:8] + ["r_status"])
        write_dataset(R.status_report(i.manifest, papers, status, orphans), os.path.join(out_dir, "status_report"))
    finally:
        status.unpersist()
        reconciled.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "status_report"))
