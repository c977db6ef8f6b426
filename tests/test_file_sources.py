"""Reading the inputs from files gives the same tables as the landed ones (round trips)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from papertrail.sources.files import (
    LISTING_TASKS, RIGHTS_CSV_HEADER, conference_of_path, read_form_csv, read_manifest_files, read_rights_csv, read_toc_xml,
)
from papertrail.sources.manifest import scan_manifest
from papertrail.sources.rights import clean_rights
from papertrail.sources.toc import toc_papers


def test_toc_xml_files_match_document_parsing(spark, data_dir):
    toc = spark.read.parquet(os.path.join(data_dir, "sf0.001", "toc_files.parquet"))
    out = tempfile.mkdtemp(prefix="toc-files-")
    good = {r.export_id: r for r in toc.collect()}
    paths = {}
    for r in good.values():
        path = os.path.join(out, f"{r.export_id}.xml")
        with open(path, "w", encoding="utf-8") as f:
            f.write(r.xml)
        paths[r.export_id] = path
    parsed = {(r.export_id, r.paper_title, r.event_tracking_number, tuple(map(tuple, r.authors)))
              for r in toc_papers(toc).collect()}
    wellformed = {e for e, *_ in parsed}
    from_files = read_toc_xml(spark, [paths[e] for e in sorted(wellformed)]).collect()
    by_path = {"file:" + p: e for e, p in paths.items()}
    got = {(by_path[r.file_path], r.paper_title, r.event_tracking_number, tuple(map(tuple, r.authors))) for r in from_files}
    assert got == parsed


def test_rights_csv_round_trip(spark, data_dir):
    rights = spark.read.parquet(os.path.join(data_dir, "odd", "rights_records.parquet")).where("conference_id = 1")
    cols = [name for _, name in RIGHTS_CSV_HEADER]
    out = tempfile.mkdtemp(prefix="rights-csv-")
    header = [h for h, _ in RIGHTS_CSV_HEADER]
    writer = (rights.select(*[F.col(c).cast("string") for c in cols]).toDF(*header).coalesce(1)
              .write.mode("overwrite")
              .options(header="true", quoteAll="true", escape='"',
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"))
    writer.csv(out)
    back = read_rights_csv(spark, out, 1, "2026-01-01 00:00:00")
    # An empty cell and a null both mean "missing" once the cleaning rule runs.
    keep = ["contact_no", "raw_title", "title", "rights_type", "doi"]
    want = sorted((tuple(r) for r in clean_rights(rights).select(*keep).collect()), key=repr)
    got = sorted((tuple(r) for r in clean_rights(back).select(*keep).collect()), key=repr)
    assert got == want


def test_form_csv_with_bom_and_crlf(spark):
    out = tempfile.mkdtemp(prefix="form-csv-")
    path = os.path.join(out, "form.csv")
    # Invented form responses for the test.
    text = ("﻿Timestamp,Email address,Paper ID,Paper title,Paper type,Name of author registered to attend conference\r\n"
            "5/6/25 4:50,a@example.org,2,Grid Storage,Full,Ada Lune\r\n"
            '6/6/25 9:01,b@example.org,#7,"Wind, Models",Short,"Ed Roy, Fay Wu"')
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_form_csv(spark, path, 7).orderBy("submitted_at").collect()
    assert [(r.submitted_at, r.title, r.registrant) for r in rows] == [
        ("5/6/25 4:50", "Grid Storage", "Ada Lune"), ("6/6/25 9:01", "Wind, Models", "Ed Roy, Fay Wu")]


def test_manifest_text_file(spark):
    out = tempfile.mkdtemp(prefix="manifest-")
    path = os.path.join(out, "list.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("main toc/a.xml\r\n\n poster\ttoc/b.xml\nmain toc/c.xml\n")
    got = {(r.tag, r.path) for r in scan_manifest(read_manifest_files(spark, path, 7)).collect()}
    assert got == {("main", "toc/c.xml"), ("poster", "toc/b.xml")}


def test_rights_csv_without_a_needed_column_is_refused(spark):
    # Invented rights rows for the test.
    out = tempfile.mkdtemp(prefix="rights-csv-")
    with open(os.path.join(out, "rights.csv"), "w", encoding="utf-8") as f:
        f.write("Contact No.,Title,DOI\n1,Grid Storage,\n")
    with pytest.raises(Exception, match="no column Rights Granted"):
        read_rights_csv(spark, out, 1).collect()


def test_rights_csvs_bind_by_their_own_headers(spark):
    # Invented rights rows for the test.
    out = tempfile.mkdtemp(prefix="rights-csv-")
    texts = {1: 'Title,DOI,Rights Granted,Contact No.\n"Grid ""A"", \\B\n",d1,Full pdf,5\n', 2: "DOI,Contact No.,Rights Granted,Title\nd2,6,,Wind\n"}
    for conference, text in texts.items():
        os.makedirs(os.path.join(out, f"c{conference}"))
        with open(os.path.join(out, f"c{conference}", "rights.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_rights_csv(spark, f"{out}/c*/rights.csv", conference_of_path("/c([0-9]+)/[^/]+$")).collect()
    got = {(r.conference_id, r.contact_no, r.title, r.doi, r.rights_granted, r.author) for r in rows}
    assert got == {(1, 5, 'Grid "A", \\B\n', "d1", "Full pdf", None), (2, 6, "Wind", "d2", None, None)}


def test_files_are_listed_many_to_a_task(spark):
    root = tempfile.mkdtemp(prefix="many-")
    for k in range(60):
        os.makedirs(os.path.join(root, f"c{k}"))
        with open(os.path.join(root, f"c{k}", "form.csv"), "w", encoding="utf-8") as f:
            f.write(f"When,Who,Number,Paper,Kind,Attending\n,u{k},,,,\n")
    sc = spark.sparkContext
    before = spark.conf.get(LISTING_TASKS)
    sc.setJobGroup("listing", "files of many conferences")
    forms = read_form_csv(spark, f"{root}/c*/form.csv", conference_of_path("/c([0-9]+)/[^/]+$"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    tasks = sum(status.getStageInfo(s).numTasks for s in stages)
    assert 0 < tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")) and spark.conf.get(LISTING_TASKS) == before
    assert {(r.conference_id, r.username) for r in forms.collect()} == {(k, f"u{k}") for k in range(60)}
