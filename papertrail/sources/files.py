"""Readers for the inputs as files, the way the exports arrive before landing in tables.

* TOC exports: XML files read with ``rowTag=paper`` (one task per file, files
  spread over the cluster), labelled with their file path;
* the rights export and the registration form: CSV with a header;
* track manifests: text files of ``<tag> <path>`` lines.

Each reader returns the same columns as the corresponding table, so every job
runs unchanged on either. A path may name the files of many conferences at
once; the conference is then taken from each file's path (``conference_of_path``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail.schemas import AUTHOR, TOC_PAPER

XML_FILE_OPTIONS = {
    "rowTag": "paper",
    "ignoreSurroundingSpaces": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}

# Header of the publisher's rights CSV, in file order, and our column names.
RIGHTS_CSV_HEADER = [
    ("Contact No.", "contact_no"), ("Title", "title"), ("Author", "author"), ("Email", "email"),
    ("Rights Granted", "rights_granted"), ("Third Party", "third_party"), ("Aux. Material", "aux_material"),
    ("Video Recording", "video_recording"), ("Artistic Images", "artistic_images"),
    ("Govt. Employees", "govt_employees"), ("Open Access", "open_access"), ("DOI", "doi"),
    ("Authorizer", "authorizer"), ("Statement", "statement"), ("CC License", "cc_license"),
    ("Non-ACM Copyright", "other_copyright"),
]

# The registration form's columns bind by position.
FORM_CSV_COLUMNS = ["submitted_at", "username", "form_paper_id", "title", "form_type", "registrant"]

REQUIRED_RIGHTS_HEADS = ["Title", "Rights Granted", "DOI"]
MAX_CSV_COLUMNS = 64

CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let the tasks that list files for a read take many paths each.

    By default every path of a pattern has a task of its own, and starting a
    task takes far longer than listing a file.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def conference_of_path(pattern: str) -> Column:
    """Conference id in a file's path: the first group of a pattern such as ``/c([0-9]+)/``."""
    return F.regexp_extract("_metadata.file_path", pattern, 1)


def read_toc_xml(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Papers of TOC XML files: file path, paper fields and the last authors block.

    Unlike a table of documents, a file scan has no paper position; papers of
    a file keep the reader's order within the file's single task.
    """
    schema = T.StructType([*TOC_PAPER.fields])
    with shared_listing(spark):
        df = spark.read.format("xml").options(**XML_FILE_OPTIONS).schema(schema).load(paths)
    last = F.element_at(F.col("authors"), -1)
    authors = F.coalesce(F.when(F.size("authors") > 0, last["author"]), F.array().cast(T.ArrayType(AUTHOR)))
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        "paper_type", "paper_title", "event_tracking_number", authors.alias("authors"),
    )


def read_toc_documents(spark: SparkSession, root: str, pattern: str, conference_id: int | Column) -> DataFrame:
    """TOC XML files under ``root`` as a ``toc_files`` table.

    ``file_path`` is relative to ``root``, as manifests name it; a later change
    of the file is a later export.
    """
    root = root.rstrip("/")
    with shared_listing(spark):
        docs = spark.read.text(f"{root}/{pattern}", wholetext=True).select("value", "_metadata")
    path = F.substring_index(F.col("_metadata.file_path"), root + "/", -1)
    conference = F.lit(conference_id).cast("long")
    return docs.select(
        F.xxhash64(conference, path).alias("export_id"), conference.alias("conference_id"),
        path.alias("file_path"), F.col("_metadata.file_modification_time").alias("exported_at"), F.col("value").alias("xml"))


def read_rights_csv(
    spark: SparkSession, path: str, conference_id: int | Column, exported_at: str | None = None
) -> DataFrame:
    """Rights exports as a ``rights_records`` table (all cells as strings).

    ``path`` may name the files of many conferences. Each file's columns are
    found by its own header, in any order; one that it lacks is null. A file
    without a title, rights or DOI column is an error when the rows are read.
    """
    names = [f"c{k}" for k in range(MAX_CSV_COLUMNS)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    with shared_listing(spark):
        rows = spark.read.options(**{**CSV_READ, "header": "false"}).schema(schema).csv(path)
    rows = rows.select(F.array(*names).alias("cells"), F.monotonically_increasing_id().alias("place"), "_metadata")
    file = F.col("_metadata.file_path")
    headers = rows.groupBy(file.alias("file")).agg(F.min_by("cells", "place").alias("header"))
    heads = F.transform("header", lambda x: F.trim(F.ltrim(x, F.lit("\ufeff"))))
    missing = F.array_except(F.array(*map(F.lit, REQUIRED_RIGHTS_HEADS)), heads)
    refused = F.raise_error(F.concat(F.lit("no column "), F.array_join(missing, ", "), F.lit(" in "), F.col("file")))
    headers = headers.withColumn("heads", F.when(F.size(missing) == 0, heads).otherwise(refused.cast("array<string>")))
    df = rows.join(headers, file == F.col("file")).where(~F.col("cells").eqNullSafe(F.col("header")))

    def cell(head: str) -> Column:
        return F.get("cells", (F.array_position("heads", F.lit(head)) - 1).cast("int"))

    when = F.lit(exported_at).cast("timestamp") if exported_at else F.col("_metadata.file_modification_time")
    return df.select(
        cell("Contact No.").try_cast("long").alias("contact_no"),
        F.lit(conference_id).cast("long").alias("conference_id"),
        when.alias("exported_at"),
        *[cell(head).alias(name) for head, name in RIGHTS_CSV_HEADER if name != "contact_no"],
    )


def read_form_csv(spark: SparkSession, path: str, conference_id: int | Column) -> DataFrame:
    """The registration form export as a ``registration_forms`` table; columns bind by position."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FORM_CSV_COLUMNS])
    with shared_listing(spark):
        df = spark.read.options(**CSV_READ).schema(schema).csv(path)
    return df.select(
        F.lit(conference_id).cast("long").alias("conference_id"),
        *FORM_CSV_COLUMNS,
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_manifest_files(spark: SparkSession, path: str, conference_id: int | Column) -> DataFrame:
    """Manifest text files as ``track_manifests`` rows (line order kept by line number)."""
    with shared_listing(spark):
        files = spark.read.text(path, wholetext=True)
    text = files.select(
        F.col("value"), F.col("_metadata.file_path").alias("_f"), F.lit(conference_id).cast("long").alias("conference_id"))
    # A final line end closes the last line; it does not start an empty one.
    body = F.regexp_replace("value", r"\n\z", "")
    lines = text.select("_f", "conference_id", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select(
        F.xxhash64("_f", "pos").alias("line_id"),
        "conference_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )


class ConferenceFiles:
    """Tables read from a folder of files, one subfolder ``c<conference_id>`` per conference.

    A subfolder holds ``manifest.txt``, ``form.csv`` and ``rights.csv``, as far
    as the job needs them. A large CSV may be a folder of that name, with part
    files that each have the header. TOC documents lie where manifests name them, relative
    to the folder, as ``toc/c<conference_id>/<name>.xml``.
    """

    CONFERENCE = r"/c([0-9]+)/[^/]+(?:\.csv/[^/]+)?$"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @property
    def track_manifests(self) -> DataFrame:
        return read_manifest_files(self.spark, f"{self.folder}/c*/manifest.txt", conference_of_path(self.CONFERENCE))

    @property
    def toc_files(self) -> DataFrame:
        return read_toc_documents(self.spark, self.folder, "toc/c*/*.xml", conference_of_path(self.CONFERENCE))

    @property
    def registration_forms(self) -> DataFrame:
        return read_form_csv(self.spark, f"{self.folder}/c*/form.csv", conference_of_path(self.CONFERENCE))

    @property
    def rights_records(self) -> DataFrame:
        return read_rights_csv(self.spark, f"{self.folder}/c*/rights.csv", conference_of_path(self.CONFERENCE))
