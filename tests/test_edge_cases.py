"""Small invented inputs that reach the corner cases of the parsing and cleaning rules."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from papertrail.operators import checklist as C
from papertrail.operators import papers as P
from papertrail.operators import registration as R
from papertrail.schemas import CHECK_COLUMNS
from papertrail.sinks.publisher import publish_proceedings, published_tracks, read_proceedings
from papertrail.sources import manifest as M
from papertrail.sources import toc as TOC
from papertrail.sources.forms import scan_registration_forms
from papertrail.sources.rights import clean_rights, merge_deliveries


def author(first, last, affil="", country="", email="", middle=""):
    def el(name, v):
        return f"<{name}/>" if v == "" else f"<{name}>{v}</{name}>"
    return ("<author>" + el("first_name", first) + el("middle_name", middle) + el("last_name", last)
            + el("affiliation", affil) + el("country", country) + el("email_address", email)
            + "<sequence_no>1</sequence_no></author>")


def doc(*papers):
    return ('<?xml version="1.0" encoding="UTF-8"?>\n<erights_record><parent_data><proceeding>1</proceeding>'
            '</parent_data>' + "".join(papers) + "</erights_record>\n")


def paper(ptype, title, tracking, authors_xml):
    def el(name, v):
        return f"<{name}/>" if v == "" else f"<{name}>{v}</{name}>"
    return "<paper>" + el("paper_type", ptype) + el("paper_title", title) + el("event_tracking_number", tracking) + authors_xml + "</paper>"


# Invented conference records for the tests (names and e-mails are made up).
MAIN = doc(
    paper("Full Paper", "Grid Storage", "demo-p10",
          "<authors>" + author("Ada", "Lune", "Univ A", "FR", "ada@example.org", "Q.")
          + author("Bo", "Ström", "Lab B", "", "bo@example.org")
          + author("Cy", "Tan", "Univ A", "DE", "cy@example.org") + "</authors>"),
    paper("Short Paper", "Solar &quot;Maps&quot;, Revisited", "demo-p2",
          "<authors>" + author("Di", "Oke", "Univ C", "", "di@example.org") + "</authors>"),
    paper("Full Paper", "Wind Models", "demo-p7",
          "<authors>" + author("Ed", "Roy", "Lab B", "None", "ed@example.org")
          + author("Fay", "Wu", "Lab B", "DE", "fay@example.org") + "</authors>"),
    paper("", "  Spaced &amp; Odd\\ Title \n", "demo-p7a", "<authors/>"),
    paper("Demo", "No Authors", "", ""),
    paper("Demo", "Two Blocks", "x-p1",
          "<authors>" + author("Old", "Block") + "</authors><authors>" + author("New", "Block") + "</authors>"),
)
POSTER = doc(paper("Poster Paper", "Poster: Heat Pumps", "demoposter-p2",
                   "<authors>" + author("Gus", "Ito", "Univ C", "JP", "gus@example.org")
                   + author("Hal", "Ito", "Univ C", "JP", "hal@example.org") + "</authors>"))
TRUNCATED = MAIN[: len(MAIN) // 2]


def toc_table(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [
        (1, 7, "toc/c7/main-toc-v1.xml", ts, MAIN),
        (2, 7, "toc/c7/poster-toc-v1.xml", ts, POSTER),
        (3, 7, "toc/c7/main-toc-v2.xml", ts + dt.timedelta(days=1), TRUNCATED),
        (4, 7, "toc/c7/demo-toc-v1.xml", ts, "<other_root><paper><paper_title>x</paper_title></paper></other_root>"),
        (5, 7, "toc/c7/short-toc-v1.xml", ts, POSTER + "<junk/>"),
        (6, 7, "toc/c7/demo-toc-v2.xml", ts, '<?xml version="1.0"?>\n<!-- empty -->\n<erights_record/>\n'),
    ]
    return spark.createDataFrame(rows, "export_id long, conference_id long, file_path string, exported_at timestamp, xml string")


def manifest_table(spark):
    lines = [
        (10, 7, 1, "main  toc/c7/main-toc-v1.xml\r"),
        (11, 7, 2, "poster\ttoc/c7/poster-toc-v1.xml"),
        (12, 7, 3, "   "),
        (13, 7, 4, "demo toc/c7/demo-toc-v1.xml extra"),
        (14, 7, 5, "other toc/c7/main-toc-v1.xml"),
        (15, 7, 0, "poster toc/c7/poster-toc-v0.xml"),
        (16, 7, 6, "workshop toc/c7/missing.xml"),
    ]
    return spark.createDataFrame(lines, "line_id long, conference_id long, line_no int, line string")


def test_toc_parsing_rules(spark):
    papers = {(r.export_id, r.paper_pos): r for r in TOC.toc_papers(toc_table(spark)).collect()}
    assert {e for e, _ in papers} == {1, 2}, "truncated and wrongly rooted documents give no rows"
    assert papers[(1, 2)].paper_title == 'Solar "Maps", Revisited'
    odd = papers[(1, 4)]
    assert odd.paper_type is None and odd.paper_title == "  Spaced & Odd\\ Title \n" and odd.authors == []
    assert papers[(1, 5)].authors == [] and papers[(1, 5)].event_tracking_number is None
    assert [a.first_name for a in papers[(1, 6)].authors] == ["New"]
    first = papers[(1, 1)].authors
    assert [a.last_name for a in first] == ["Lune", "Ström", "Tan"] and first[1].country is None


def test_file_validation(spark):
    v = {r.export_id: r for r in TOC.file_validation(toc_table(spark)).collect()}
    assert v[1].well_formed and v[1].papers == 6 and v[1].papers_without_authors == 2
    assert v[1].tag == "main" and v[1].version == 1
    assert not v[3].well_formed and v[3].papers is None
    assert not v[4].well_formed
    assert not v[5].well_formed, "content after the root element"
    assert v[6].well_formed and v[6].papers == 0


def test_manifest_rules(spark):
    m = {(r.tag): r for r in M.scan_manifest(manifest_table(spark)).collect()}
    assert set(m) == {"main", "poster", "workshop"}
    assert m["main"].path == "toc/c7/main-toc-v1.xml"
    assert m["poster"].path == "toc/c7/poster-toc-v1.xml" and m["poster"].line_no == 2
    problems = {r.line_id: r.reason for r in M.manifest_problems(manifest_table(spark), toc_table(spark)).collect()}
    assert problems == {12: "blank", 13: "malformed", 14: "reserved_tag", 15: "superseded", 16: "no_file"}


def test_full_list_and_export(spark):
    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    fl = {(r.tag, r.paper_pos): r for r in P.full_list(papers).collect()}
    assert fl[("main", 1)].author == "Ada Q. Lune;Bo Ström;Cy Tan"
    assert [fl[("main", i)].country for i in (1, 2, 3)] == ["DE;FR", "", "DE"]
    assert fl[("poster", 1)].country == "JP"
    assert fl[("main", 4)].author == "" and fl[("main", 4)].email == ""
    rows = P.proceedings_rows(papers)
    out = tempfile.mkdtemp(prefix="export-")
    publish_proceedings(spark, rows, papers.select("conference_id", "tag"), out)
    files = sorted(glob.glob(os.path.join(out, "files", "release=1-*", "conference_id=7", "tag=main", "part-*.txt")))
    data = b"".join(open(f, "rb").read() for f in files)
    lines = data.split(b"\r\n")
    assert lines[0] == '"Full Paper","Grid Storage","Ada Q. Lune:Univ A;Bo Ström:Lab B;Cy Tan:Univ A","ada@example.org","bo@example.org;cy@example.org"'.encode()
    assert lines[1] == b'"Short Paper","Solar ""Maps"", Revisited","Di Oke:Univ C","di@example.org",""'
    # A newline inside a value is written as it is, not as a line end.
    assert b'"  Spaced & Odd\\ Title \n"' in data
    assert data.count(b"\r\n") == 6


def test_registration_fixture(spark):
    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    forms_raw = spark.createDataFrame(
        [(7, "1/6/26 9:05", "u1", "10", t, "Full", reg, dt.datetime(2026, 6, 1))
         for t, reg in [("Grid Storage", "Ada Lune"), ("Grid Storage", "Ada Lune"), ("Grid Storage", "Bo Ström"),
                        ("Wind Models", "Ed Roy"), ("Wind Models", ""), ("Poster: Heat Pumps", "Gus Ito, Hal Ito"),
                        ("grid storage", "Cy Tan"), ("grid storage", "N/A")]],
        "conference_id long, submitted_at string, username string, form_paper_id string, title string, "
        "form_type string, registrant string, received_at timestamp",
    )
    forms = scan_registration_forms(forms_raw)
    rec = R.reconcile(P.full_list(papers), forms)
    status = R.track_status(rec)
    grid = [r for r in status.collect() if r.title == "Grid Storage"]
    assert len(grid) == 1 and grid[0].registrants == "Ada Lune, Bo Ström"
    wind = sorted(r.r_status for r in status.collect() if r.title == "Wind Models")
    assert wind == ["not-registered", "registered"]
    orphans = R.orphan_registrations(rec).collect()
    assert sorted(r.r_status for r in orphans) == ["not-registered", "registered"]
    unreg = R.unregistered_papers(rec).collect()
    assert {"Solar \"Maps\", Revisited", "Wind Models"} <= {r.title for r in unreg}


def test_rights_cleaning_and_merge(spark):
    rows = [
        (1, 7, dt.datetime(2026, 1, 1), "Grid Storage \\setcopyright{x} full strip notes", "Full Paper pdf 06-May-2020 License", "doi:10"),
        (2, 7, dt.datetime(2026, 1, 1), "Solar \"Maps\", Revisited full strip notes ", "Short Paper", "N/A"),
        (3, 7, dt.datetime(2026, 1, 1), " ", "", ""),
        (3, 7, dt.datetime(2026, 2, 1), "Later Title full strip notes", "Poster Paper", "doi:3"),
    ]
    schema = "contact_no long, conference_id long, exported_at timestamp, title string, rights_granted string, doi string"
    cleaned = {(r.contact_no, r.exported_at.month): r for r in clean_rights(spark.createDataFrame(rows, schema)).collect()}
    assert cleaned[(1, 1)].title == "Grid Storage" and cleaned[(1, 1)].rights_type == "Full Paper"
    assert cleaned[(2, 1)].title == 'Solar "Maps", Revisited' and cleaned[(2, 1)].doi is None
    assert cleaned[(3, 1)].title is None and cleaned[(3, 1)].rights_type is None
    batch = clean_rights(spark.createDataFrame(rows, schema))
    once = merge_deliveries(None, batch)
    twice = merge_deliveries(merge_deliveries(None, batch.where("exported_at > '2026-01-15'")), batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.contact_no: r.title for r in once.collect()}[3] == "Later Title"


def test_form_timestamps_and_missing_values(spark):
    rows = [(7, t, "u", "#3", "T", "x", reg, dt.datetime(2026, 1, 1)) for t, reg in [
        ("5/6/25 4:50", "NA"), ("2025-10-26 00:49:00", "-"), ("31/2/25 1:00", " "), ("", "null")]]
    df = spark.createDataFrame(rows, "conference_id long, submitted_at string, username string, form_paper_id string, "
                               "title string, form_type string, registrant string, received_at timestamp")
    got = scan_registration_forms(df).select("submitted_text", F.unix_seconds("submitted_at").alias("s"), "registrant").collect()
    assert got[0].s == 1749099000 and got[0].registrant is None
    assert got[1].s == 1761439740 and got[1].registrant == "-"
    assert got[2].s is None and got[2].registrant == " "
    assert got[3].submitted_text is None and got[3].registrant is None


def test_verdict_and_invalid_values(spark):
    cells = [[""] * 7, ["OK"] * 7, ["OK"] * 6 + ["false"], ["maybe"] + [None] * 6, ["FALSE "] + ["OK"] * 6]
    rows = [(7, str(i), f"t{i}", None, *c, "r", dt.datetime(2026, 1, 1)) for i, c in enumerate(cells)]
    cols = ", ".join(f"{c} string" for c in CHECK_COLUMNS)
    sheet = spark.createDataFrame(rows, f"conference_id long, paper_id string, title string, doi string, {cols}, "
                                        "reviewer string, saved_at timestamp")
    verdicts = [r.verdict for r in C.checklist_verdict(sheet).orderBy("paper_id").collect()]
    assert verdicts == ["OK", "OK", "FAIL", "OK", "OK"]
    bad = sorted((r.title, r.value) for r in C.invalid_check_values(sheet).collect())
    assert bad == [("t2", "false"), ("t3", "maybe"), ("t4", "FALSE ")]
    wl = C.reviewer_workload(sheet).collect()[0]
    assert (wl.sheet_rows, wl.failing, wl.unreviewed) == (5, 1, 1)


def test_strict_ids_fail_and_default_ids_are_null(spark):
    import pytest

    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    conferences = spark.createDataFrame([(7, "demo-p")], "conference_id long, tracking_prefix string")
    ids = {r.paper_pos: (r.paper_id, r.paper_id_int) for r in P.papers_with_ids(papers, conferences).collect()}
    assert ids[1] == ("10", 10) and ids[2] == ("2", 2) and ids[4] == ("7a", None) and ids[5] == (None, None)
    assert ids[6] == (None, None)
    with pytest.raises(Exception, match="no paper number"):
        P.papers_with_ids(papers, conferences, strict=True).collect()


def test_cross_tab_and_single_track(spark):
    long = spark.createDataFrame(
        [(7, "main", "Full Paper", 2), (7, "main", "Short Paper", 1), (7, "poster", "Poster Paper", 1)],
        "conference_id long, tag string, paper_type string, papers long",
    )
    wide = R.pivot_wide(long, ["conference_id", "tag"], "paper_type", "papers", ["Full Paper", "Poster Paper", "Short Paper"])
    assert [tuple(r) for r in wide.collect()] == [(7, "main", 2, 0, 1), (7, "poster", 0, 1, 0)]
    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    forms = scan_registration_forms(spark.createDataFrame(
        [(7, "1/6/26 9:05", "u1", "10", "Wind Models", "Full", "Ed Roy", dt.datetime(2026, 6, 1))],
        "conference_id long, submitted_at string, username string, form_paper_id string, title string, "
        "form_type string, registrant string, received_at timestamp"))
    status = R.track_status(R.reconcile(P.full_list(papers), forms))
    titles = [r.title for r in R.single_track(status, 7, "main").collect()]
    assert titles == sorted(titles) and "Poster: Heat Pumps" not in titles


def test_report_datasets_are_written_in_order(spark, data_dir):
    from papertrail.plans.registration import registration_status_report

    out = tempfile.mkdtemp(prefix="reports-")
    registration_status_report(spark, os.path.join(data_dir, "sf0.001"), out)
    files = sorted(glob.glob(os.path.join(out, "unregistered_papers", "part-*.parquet")))
    import pyarrow.parquet as pq

    keys = []
    for f in files:
        t = pq.read_table(f, columns=["conference_id", "title"])
        keys += list(zip(t.column("conference_id").to_pylist(), t.column("title").to_pylist()))
    assert keys == sorted(keys)
    parts = glob.glob(os.path.join(out, "track_status", "conference_id=*", "tag=*"))
    assert parts


def test_releases_write_only_what_changed(spark):
    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    rows, out = P.proceedings_rows(papers), tempfile.mkdtemp(prefix="releases-")
    tracks = spark.createDataFrame([(7, "main"), (7, "poster"), (8, "empty")], "conference_id long, tag string")

    def current():
        return {r.tag: (r.release_no, r.content) for r in read_proceedings(spark, out).collect()}

    assert read_proceedings(spark, out).count() == 0 and published_tracks(spark, out).count() == 0
    assert publish_proceedings(spark, rows, tracks, out) == 1
    first = current()
    assert set(first) == {"main", "poster", "empty"} and first["empty"] == (1, "") and first["main"][1].count("\r\n") == 6
    # The same papers again, in any order: nothing new to publish.
    assert publish_proceedings(spark, rows.repartition(5), tracks, out) == 1 and current() == first
    # One file changes, one is withdrawn, one stays as it was written.
    shorter = rows.where("tag <> 'main' OR paper_pos < 3")
    assert publish_proceedings(spark, shorter, tracks.where("tag <> 'poster'"), out) == 2
    second = current()
    assert set(second) == {"main", "empty"} and second["empty"] == (1, "") and second["main"][0] == 2
    assert first["main"][1].startswith(second["main"][1]) and second["main"][1].count("\r\n") == 2
    assert len(glob.glob(os.path.join(out, "files", "release=2-*", "*", "tag=*"))) == 1
    assert {r.tag for r in published_tracks(spark, out, 1).collect()} == {"main", "poster", "empty"}


def test_a_failed_release_changes_nothing(spark):
    papers = P.select_tracks(M.scan_manifest(manifest_table(spark)), toc_table(spark))
    rows, out = P.proceedings_rows(papers), tempfile.mkdtemp(prefix="releases-")
    tracks = papers.select("conference_id", "tag")
    publish_proceedings(spark, rows, tracks, out)
    before = sorted(map(tuple, read_proceedings(spark, out).collect()))
    title = F.when(F.col("tag") == "poster", F.raise_error(F.lit("broken"))).otherwise(F.concat("paper_title", F.lit("!")))
    with pytest.raises(Exception, match="broken"):
        publish_proceedings(spark, rows.withColumn("paper_title", title), tracks, out)
    assert sorted(map(tuple, read_proceedings(spark, out).collect())) == before
    assert publish_proceedings(spark, rows.where("tag = 'main'"), tracks, out) == 2
