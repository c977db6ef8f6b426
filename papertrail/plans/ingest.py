"""Ingest jobs: the papers table from TOC exports, and clean form responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.plans.common import Inputs
from papertrail.sources import toc as TOC


def toc_ingest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Every paper of every well-formed TOC export, with its ordered authors.

    Runs the incremental ingest into ``base`` (by default a fresh folder under
    the checkpoint folder): exports already ingested are skipped, malformed
    ones go to ``<base>/quarantine`` with the parse error, and the papers table
    is returned.
    """
    from papertrail.session import work_dir
    from papertrail.streaming import toc_ingest as TI
    from papertrail.tables import stream_source

    base = base or work_dir(spark, "toc-ingest")
    TI.ingest_exports(spark, stream_source(root, "toc_files"), base)
    return TI.papers_table(spark, base)


def toc_papers(spark: SparkSession, root: str) -> DataFrame:
    """Every paper of every well-formed TOC export, parsed in one batch pass."""
    return TOC.toc_papers(Inputs(spark, root).t.toc_files)


def scan_registration_forms(spark: SparkSession, root: str) -> DataFrame:
    """Form responses with missing values as nulls and the timestamp parsed."""
    return Inputs(spark, root).forms
