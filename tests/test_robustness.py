"""Documents, streams and joins that once went wrong, on rows made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from papertrail.functions.text import casefold
from papertrail.operators import checklist as C
from papertrail.operators import validation as V
from papertrail.operators.components import connected_components
from papertrail.sources.files import read_rights_csv, read_toc_documents
from papertrail.sources.toc import export_titles, parse_documents, toc_papers
from papertrail.streaming.toc_ingest import _ingest_batch, papers_table

ROOT = "<erights_record>{}</erights_record>"
PAPER = "<paper><paper_title>{}</paper_title></paper>"
TOC = "export_id long, conference_id long, file_path string, exported_at timestamp, xml string"


def toc(spark, *docs):
    rows = [(i + 1, 7, f"toc/c7/main-toc-v{i + 1}.xml", xml) for i, xml in enumerate(docs)]
    table = spark.createDataFrame(rows, "export_id long, conference_id long, file_path string, xml string")
    stamp = F.timestamp_seconds(F.col("export_id") * 86400)
    return table.select("export_id", "conference_id", "file_path", stamp.alias("exported_at"), "xml")


def test_what_may_stand_around_the_root(spark):
    one = ROOT.format(PAPER.format("A"))
    good = [
        one + "\n" * 100_000, "﻿" + one, one + "<?done now?>\n", one + "<!-- </erights_record> -->",
        '<?xml version="1.0"?>\n<!DOCTYPE erights_record [<!ELEMENT paper ANY>]>\n' + one, "<erights_record/>",
    ]
    bad = [one + one, one + "x", one[:-3], "<erights_record/>" + one, "<other>" + one + "</other>", " " * 100_000, ""]
    rows = parse_documents(toc(spark, *good, *bad)).orderBy("export_id").collect()
    assert [r.well_formed for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [len(r.papers) for r in rows[: len(good)]] == [1, 1, 1, 1, 1, 0]


def test_ingest_survives_a_replay_and_repeated_deliveries(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    write = _ingest_batch(base)
    exports = toc(spark, ROOT.format(PAPER.format("A") + PAPER.format("B")), "<broken")
    for batch in (exports.unionByName(exports), exports):  # delivered twice at once, then replayed
        write(batch, 0)
        assert sorted(r.paper_title for r in papers_table(spark, base).collect()) == ["A", "B"]
    write(exports, 1)  # delivered again later
    assert papers_table(spark, base).count() == 2


def test_export_diff_counts_exports_without_papers(spark):
    table = toc(spark, ROOT.format(PAPER.format("A") + PAPER.format("B")), ROOT.format(""), ROOT.format(PAPER.format("A")))
    exports = V.export_tracks(table).select("export_id", "tag", "exported_at")
    changes = V.toc_export_diff(export_titles(table).distinct().join(exports, "export_id")).collect()
    assert {(r.from_export_id, r.to_export_id, r.paper_title, r.change) for r in changes} == {
        (1, 2, "A", "removed"), (1, 2, "B", "removed"), (2, 3, "A", "added")}
    assert len(changes) == 3


def test_outer_checklist_and_stale_manifest(spark):
    rights = spark.createDataFrame(
        [(1, "A", 10, "d"), (1, "B", 11, None), (2, "A", 12, None)], "conference_id long, title string, contact_no long, doi string")
    papers = spark.createDataFrame(
        [(1, "B", 1, "p1", 1, "Full", "x", "e"), (1, "C", 2, "p2", 2, "Full", "y", "e"), (2, "A", 1, "p1", 1, "Full", "z", "e"),
         (2, "D", 2, "p2", 2, "Full", "z", "e")],
        "conference_id long, paper_title string, paper_pos int, paper_id string, paper_id_int int, paper_type string, author string, email string")
    got = {(r.conference_id, r.title, r.contact_no, r.paper_id) for r in C.checklist_outer(rights, papers).collect()}
    assert got == {(1, "A", 10, None), (1, "B", 11, "p1"), (1, "C", None, "p2")}

    chosen = spark.createDataFrame([(7, "main", "toc/c7/main-toc-v1.xml")], "conference_id long, tag string, path string")
    stale = V.manifest_stale_tracks(chosen, toc(spark, ROOT, ROOT)).collect()
    assert [(r.tag, r.selected_export_id, r.latest_export_id) for r in stale] == [("main", 1, 2)]


def test_case_folding(spark):
    texts = ["STRASSE", "straße", "STRAẞE", "ΣΊΣΥΦΟΣ", "σίσυφος", "ı", "I", "ﬁn", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", casefold("t").alias("f")).collect()
    assert [r.f for r in rows] == [t and t.casefold() for t in texts]


def test_files_give_the_tables_the_jobs_read(spark):
    root = tempfile.mkdtemp(prefix="files-")
    os.makedirs(os.path.join(root, "toc"))
    with open(os.path.join(root, "toc", "main.xml"), "w", encoding="utf-8") as f:
        f.write(ROOT.format(PAPER.format("Grid\n Storage")))
    with open(os.path.join(root, "rights.csv"), "w", encoding="utf-8") as f:
        f.write("Author,DOI,Title,Rights Granted,Contact No.\nAda Lune,,Grid Storage,,5\n")
    docs = read_toc_documents(spark, root, "toc/*.xml", 7)
    assert docs.columns == [c.split()[0] for c in TOC.split(", ")]
    assert [(r.paper_pos, r.paper_title) for r in toc_papers(docs).collect()] == [(1, "Grid\n Storage")]
    assert docs.first().file_path == "toc/main.xml"
    rights = read_rights_csv(spark, os.path.join(root, "rights.csv"), 7).first()
    assert (rights.title, rights.author, rights.contact_no, rights.doi) == ("Grid Storage", "Ada Lune", 5, None)


@pytest.mark.parametrize("chain", [0, 1, 300])
def test_components_of_a_chain(spark, chain):
    links = spark.createDataFrame([(i * 7 % 301, (i + 1) * 7 % 301) for i in range(chain)] + [(1000, 1001), (1002, 1001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, links).collect()}
    ends = {i * 7 % 301 for i in range(chain + 1)} if chain else set()
    assert got == {n: min(ends) for n in ends} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_unset_shared_folder_is_an_error_on_a_cluster():
    from papertrail.session import ensure_checkpoint_dir

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(type("Session", (), {"sparkContext": Context()})())
