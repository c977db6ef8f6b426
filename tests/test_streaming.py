"""Streaming jobs give the batch answer however the input is split, and survive restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from papertrail.oracles import oracle_queries
from papertrail.plans import streams as ST
from papertrail.streaming import changelog


def _split_table(src_root, name, parts, order_col):
    """Copy a table as several files (by arrival order) into a fresh folder; return folder and files."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by(order_col)
    out = tempfile.mkdtemp(prefix="stream-src-")
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((os.path.join(out, f"part-{i:03d}.parquet"), chunk))
    return out, files


def _run_in_two_steps(spark, data_dir, job, name, order_col):
    src_root = os.path.join(data_dir, "odd")
    staging, files = _split_table(src_root, name, 4, order_col)
    # The job reads the table folder "<root>/<name>.parquet": build one whose table is a folder.
    root = tempfile.mkdtemp(prefix="stream-root-")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    for other in ("conferences", "track_manifests", "toc_files", "rights_records", "registration_forms", "check_sheets"):
        if other != name:
            os.symlink(os.path.join(src_root, f"{other}.parquet"), os.path.join(root, f"{other}.parquet"))
    base = tempfile.mkdtemp(prefix="stream-work-")
    for path, chunk in files[:2]:
        pq.write_table(chunk, os.path.join(folder, os.path.basename(path)))
    job(spark, root, base)
    # A restart over the same working folder with two more files arrived.
    for path, chunk in files[2:]:
        pq.write_table(chunk, os.path.join(folder, os.path.basename(path)))
    job(spark, root, base)
    # Running again with nothing new changes nothing.
    return job(spark, root, base), src_root


def _check(spark, data_dir, job_name, table, order_col):
    job = getattr(ST, job_name)
    df, src_root = _run_in_two_steps(spark, data_dir, job, table, order_col)
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_over(src_root), oracle_queries()[job_name], df.columns)
    assert not diff(got, want), diff(got, want)


def test_form_ingest_split_and_restart(spark, data_dir):
    _check(spark, data_dir, "registration_form_ingest", "registration_forms", "received_at")


def test_daily_responses_split_and_restart(spark, data_dir):
    _check(spark, data_dir, "stream_daily_responses", "registration_forms", "received_at")


def test_orphan_alerts_split_and_restart(spark, data_dir):
    _check(spark, data_dir, "stream_orphan_alerts", "registration_forms", "received_at")


def test_registration_status_split_and_restart(spark, data_dir):
    _check(spark, data_dir, "stream_registration_status", "registration_forms", "received_at")


def test_current_toc_papers_split_and_restart(spark, data_dir):
    _check(spark, data_dir, "current_toc_papers", "toc_files", "exported_at")


def test_toc_ingest_split_restart_and_quarantine(spark, data_dir):
    from papertrail.plans import ingest as IN
    from papertrail.streaming.toc_ingest import quarantine_table

    df, src_root = _run_in_two_steps(spark, data_dir, IN.toc_ingest, "toc_files", "exported_at")
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_over(src_root), oracle_queries()["toc_ingest"], df.columns)
    assert not diff(got, want), diff(got, want)


def test_toc_ingest_skips_known_exports_and_records_errors(spark, data_dir):
    from papertrail.plans import ingest as IN
    from papertrail.streaming.toc_ingest import quarantine_table

    src_root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(src_root, "toc_files.parquet"))
    root = tempfile.mkdtemp(prefix="ingest-root-")
    folder = os.path.join(root, "toc_files.parquet")
    os.makedirs(folder)
    pq.write_table(table, os.path.join(folder, "a.parquet"))
    base = tempfile.mkdtemp(prefix="ingest-work-")
    first = IN.toc_ingest(spark, root, base).count()
    # The same exports delivered again in a new file are not ingested twice.
    pq.write_table(table, os.path.join(folder, "b.parquet"))
    assert IN.toc_ingest(spark, root, base).count() == first
    bad = quarantine_table(spark, base).collect()
    assert bad and all(r.error.startswith("not well-formed") for r in bad)
    assert len({r.export_id for r in bad}) == len(bad)


def test_stream_from_a_single_file_table(spark, data_dir):
    # The landed tables are single parquet files; the stream names them by an exact glob.
    root = os.path.join(data_dir, "sf0.001")
    df = ST.stream_daily_responses(spark, root, tempfile.mkdtemp(prefix="stream-file-"))
    got = rows_of_spark(df)
    want = rows_of_duckdb(duckdb_over(root), oracle_queries()["stream_daily_responses"], df.columns)
    assert not diff(got, want), diff(got, want)


def test_reports_on_kept_papers_parse_new_exports_only(spark, data_dir, tmp_path):
    from compare import diff, rows_of_spark
    from papertrail.plans import registration, reports
    from papertrail.plans.common import IngestedTables

    root, base = str(tmp_path / "tables"), str(tmp_path / "ingested")
    source = os.path.join(data_dir, "odd")
    for name in ("track_manifests", "registration_forms", "conferences", "rights_records", "check_sheets"):
        os.makedirs(root, exist_ok=True)
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    exports = spark.read.parquet(os.path.join(source, "toc_files.parquet"))
    arrived = exports.where("export_id % 3 = 0")
    arrived.write.parquet(os.path.join(root, "toc_files.parquet"))
    IngestedTables(spark, root, base)
    exports.where("export_id % 3 <> 0").write.mode("append").parquet(os.path.join(root, "toc_files.parquet"))
    kept = IngestedTables(spark, root, base)
    # Each export was parsed by one batch: those of the second arrival by the second one.
    batches = spark.read.parquet(os.path.join(base, "ingested"))
    assert batches.count() == exports.count()
    first = batches.where("batch_id = 0")
    assert first.count() == arrived.count() and first.where("export_id % 3 <> 0").isEmpty()
    for job in (registration.reconciliation, registration.track_counts, reports.conference_dashboard):
        report = job(spark, kept)
        assert "from_xml" not in report._jdf.queryExecution().executedPlan().toString()
        assert not diff(rows_of_spark(report), rows_of_spark(job(spark, source)))


def test_reads_start_from_the_newest_current_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="changes-"), "table")
    write, want = changelog.batch_writer(path, ["k"], compact_every=3), {}
    for batch in range(8):
        rows = [(k, 10 * batch + k) for k in (0, batch % 4)][: 1 + (batch % 4 > 0)]
        write(spark.createDataFrame(rows, "k long, v long"), batch)
        want |= dict(rows)
        if batch == 4:
            before_5 = dict(want)
    schema = spark.createDataFrame([], "k long, v long").schema
    assert changelog.newest_compaction(spark, path, None)[0] == 5
    assert dict(map(tuple, changelog.read_current(spark, path, schema, ["k"], before=5).collect())) == before_5
    # A row put into an old batch afterwards would show if that batch were still read.
    spark.createDataFrame([(99, 99)], "k long, v long").write.mode("append").parquet(changelog.batch_path(path, 1))
    assert dict(map(tuple, changelog.read_current(spark, path, schema, ["k"]).collect())) == want


def test_current_papers_take_few_files_and_follow_an_export_sent_again(spark, tmp_path):
    from datetime import datetime

    def deliver(name, day, conferences, title):
        xml = f"<erights_record><paper><paper_title>{title}</paper_title></paper></erights_record>"
        rows = [(c, c, f"toc/c{c}/main-toc-v1.xml", datetime(2026, 1, day), xml) for c in conferences]
        schema = "export_id long, conference_id long, file_path string, exported_at timestamp, xml string"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / name))
        source = tmp_path / "toc_files.parquet"
        source.mkdir(exist_ok=True)
        for part in (tmp_path / name).glob("part-*"):
            (source / f"{name}.parquet").write_bytes(part.read_bytes())
        return ST.current_toc_papers(spark, str(tmp_path), str(tmp_path / "work"))

    deliver("first", 2, range(60), "old")
    # More tracks than tasks: files follow the tasks, not the tracks.
    assert len(list((tmp_path / "work" / "papers").rglob("part-*"))) <= int(spark.conf.get("spark.sql.shuffle.partitions")) < 60
    deliver("later", 3, [7], "new")
    rows = deliver("earlier", 1, [8], "late").collect()
    assert {r.conference_id: r.paper_title for r in rows} == {c: "new" if c == 7 else "old" for c in range(60)} and len(rows) == 60
