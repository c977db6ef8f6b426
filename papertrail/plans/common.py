"""Shared inputs of the jobs: the selected papers and the clean responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papertrail.operators import papers as P
from papertrail.session import written_once
from papertrail.sources.files import ConferenceFiles
from papertrail.sources.forms import scan_registration_forms
from papertrail.sources.manifest import scan_manifest
from papertrail.sources.rights import rights_upsert
from papertrail.sources.sheets import check_sheet_upsert
from papertrail.sources.toc import parse_documents, spread_documents
from papertrail.streaming import toc_ingest
from papertrail.tables import Tables, stream_source


class IngestedTables(Tables):
    """The tables of a folder, with the papers of its TOC exports kept parsed in ``base``.

    Pass it to a report in place of the folder. Making it parses the exports that
    have arrived as new files since the last time; the report then reads the
    papers from ``base`` and no document. One job at a time may use a ``base``.
    """

    def __init__(self, spark: SparkSession, root: str, base: str):
        super().__init__(spark, root)
        toc_ingest.ingest_exports(spark, stream_source(root, "toc_files"), base)
        self.parsed_papers = toc_ingest.papers_table(spark, base)
        self.malformed_exports = toc_ingest.quarantine_table(spark, base)


class Inputs:
    """The derived inputs of one table folder, built lazily and reused within a job.

    Instead of a folder, ``root`` may be an object with the tables as
    attributes, such as ``ConferenceFiles`` or ``IngestedTables``. A job that
    uses the papers more than once says so with ``reuse_papers``: they are then
    written once, so that no document is parsed again.
    """

    def __init__(self, spark: SparkSession, root: str | Tables | ConferenceFiles, reuse_papers: bool = False):
        self.spark = spark
        self.t = Tables(spark, root) if isinstance(root, str) else root
        self.reuse_papers = reuse_papers
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def manifest(self) -> DataFrame:
        return self._get("manifest", lambda: scan_manifest(self.t.track_manifests))

    @property
    def exports(self) -> DataFrame:
        """Every TOC export parsed, malformed ones too, written once."""
        columns = ["export_id", "conference_id", "file_path", "xml"]
        return self._get("exports", lambda: written_once(
            self.spark, parse_documents(spread_documents(self.t.toc_files.select(*columns))), "parsed-exports"))

    @property
    def malformed_exports(self) -> DataFrame:
        kept = getattr(self.t, "malformed_exports", None)
        return self.exports.where("NOT well_formed") if kept is None else kept

    @property
    def papers(self) -> DataFrame:
        return self._get("papers", self._papers)

    def _papers(self) -> DataFrame:
        kept = getattr(self.t, "parsed_papers", None)
        if kept is not None:
            return P.tracks_of_papers(self.manifest, self.t.toc_files, kept)
        if "exports" in self._cache:
            return P.tracks_of_exports(self.manifest, self.exports)
        papers = P.select_tracks(self.manifest, self.t.toc_files)
        return written_once(self.spark, papers, "selected-papers") if self.reuse_papers else papers

    @property
    def full_list(self) -> DataFrame:
        return self._get("full_list", lambda: P.full_list(self.papers))

    @property
    def authors(self) -> DataFrame:
        return self._get("authors", lambda: P.paper_authors(self.papers))

    @property
    def papers_with_ids(self) -> DataFrame:
        return self._get("papers_with_ids", lambda: P.papers_with_ids(self.papers, self.t.conferences))

    @property
    def forms(self) -> DataFrame:
        return self._get("forms", lambda: scan_registration_forms(self.t.registration_forms))

    @property
    def rights(self) -> DataFrame:
        return self._get("rights", lambda: rights_upsert(self.t.rights_records))

    @property
    def sheet(self) -> DataFrame:
        return self._get("sheet", lambda: check_sheet_upsert(self.t.check_sheets))
