"""papertrail: Spark jobs that reconcile and report on conference proceedings records.

The library reads table-of-contents (TOC) XML exports, track manifests, the
publisher's rights export, registration form responses and reviewers' check
sheets, and builds the publication chair's reports from them: proceedings
exports, compliance checklists, registration status by track, validation
reports and streaming variants of the registration counts.

Layout:

* ``functions``  Column helpers (cleaning rules, name and list formatting).
* ``sources``    Readers that turn raw tables or files into clean DataFrames.
* ``operators``  DataFrame -> DataFrame building blocks of the reports.
* ``plans``      Jobs over a folder of tables: ``job(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the ingest and counts.
* ``sinks``      Writers for the publisher CSV and report datasets.
"""

__all__ = ["session", "tables"]
