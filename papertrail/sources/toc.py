"""TOC exports: parse the XML documents into papers with ordered authors.

Each export is one row holding the whole document. Parsing is a per-row
``from_xml`` with a declared, narrow schema (only the fields the reports read),
so a document is parsed by exactly one task and exports spread over all tasks.
Malformed documents are detected in the same pass and set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.schemas import AUTHORS, CORRUPT_COLUMN, TOC_DOCUMENT

ROOT_ELEMENT = "erights_record"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    # Titles and names keep their white space; only an empty element is null.
    "ignoreSurroundingSpaces": "false",
    "nullValue": "",
}

# What may stand around the root element once comments are gone. Every run is taken at once and
# never given back, so a long run of blank lines costs neither time nor stack.
_MISC = r"(?:\s++|<\?.*?\?>)*+"
_DOCTYPE = r"(?:<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?+>)?+"
_OPENING = r"(?s)\A\x{FEFF}?+" + _MISC + _DOCTYPE + _MISC + "<" + ROOT_ELEMENT + r"(?:[\s/][^>]*+)?+"
_COMMENTS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"


def is_framed(xml: Column) -> Column:
    """Whether a document is one root element of the expected name, with only declarations, instructions and comments around it."""
    bare = F.when(F.contains(xml, F.lit("<!")), F.regexp_replace(xml, _COMMENTS, "")).otherwise(xml)
    # What follows the first closing tag must be nothing but white space and instructions. A pattern that
    # starts with a fixed text is found much faster in a long document than by ``locate``.
    rest = F.regexp_extract(bare, "(?s)</" + ROOT_ELEMENT + "(.*)", 1)
    whole = bare.rlike(_OPENING + "(?<!/)>") & rest.rlike(r"(?s)\A\s*+>" + _MISC + r"\z")
    return F.when(F.contains(bare, F.lit("</" + ROOT_ELEMENT)), whole).otherwise(bare.rlike(_OPENING + "(?<=/)>" + _MISC + r"\z"))


# file_path is toc/c<conference_id>/<tag>-toc-v<version>.xml
FILE_PATH_PATTERN = r"^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$"


def spread_documents(docs: DataFrame) -> DataFrame:
    """Deal documents over ``spark.sql.shuffle.partitions`` tasks by export id.

    Parsing costs far more than moving a document, and a file of exports often
    holds many documents in one split, so they are always dealt out first.
    """
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "export_id")


def parse_documents(toc_files: DataFrame) -> DataFrame:
    """Parse every export once.

    Returns the input's key columns plus ``well_formed`` and ``papers`` (an
    array of paper structs in document order, null when malformed).
    """
    doc = F.from_xml(F.col("xml"), TOC_DOCUMENT, XML_OPTIONS)
    framed = is_framed(F.col("xml"))
    parsed = toc_files.withColumn("_doc", doc).withColumn("_framed", framed)
    well_formed = (
        F.col("_doc").isNotNull() & F.col(f"_doc.{CORRUPT_COLUMN}").isNull() & F.col("_framed")
    )
    return parsed.select(
        *[c for c in toc_files.columns if c != "xml"],
        well_formed.alias("well_formed"),
        F.when(well_formed, F.coalesce(F.col("_doc.paper"), F.array())).alias("papers"),
    )


def last_authors_block(paper: Column) -> Column:
    """Authors of the paper's last <authors> block; none or an empty block gives []."""
    last = F.element_at(paper["authors"], -1)
    return F.coalesce(F.when(F.size(paper["authors"]) > 0, last["author"]), F.array().cast(AUTHORS))


def explode_papers(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per paper of well-formed documents, with its 1-based position.

    ``papers`` is null for malformed documents, so they explode to nothing.
    The outer generator and the filter on its output keep the parse above
    the generator: a filter on the parsed value itself would be pushed below
    the shuffle that spreads the documents and repeat the parse there.
    """
    exploded = parsed.select(*keep, F.posexplode_outer("papers").alias("_pos", "_paper")).where(
        F.col("_pos").isNotNull()
    )
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("paper_pos"),
        F.col("_paper.paper_type").alias("paper_type"),
        F.col("_paper.paper_title").alias("paper_title"),
        F.col("_paper.event_tracking_number").alias("event_tracking_number"),
        last_authors_block(F.col("_paper")).alias("authors"),
    )


def toc_papers(toc_files: DataFrame) -> DataFrame:
    """Every paper of every well-formed export (the papers table)."""
    docs = spread_documents(toc_files.select("export_id", "conference_id", "xml"))
    return explode_papers(parse_documents(docs), ["export_id", "conference_id"])


def export_titles(toc_files: DataFrame) -> DataFrame:
    """The paper titles of every well-formed export, and one row with ``is_paper`` false for the export itself."""
    parsed = parse_documents(spread_documents(toc_files.select("export_id", "conference_id", "xml")))
    export = F.array(F.struct(F.lit(False).alias("is_paper"), F.lit(None).cast("string").alias("paper_title")))
    titles = F.transform("papers", lambda p: F.struct(F.lit(True).alias("is_paper"), p["paper_title"].alias("paper_title")))
    rows = F.explode_outer(F.when(F.col("well_formed"), F.concat(export, titles))).alias("row")
    rows = parsed.select("export_id", "conference_id", rows).where("row is not null")
    return rows.select("export_id", "conference_id", "row.is_paper", "row.paper_title")


def with_track(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``tag`` and ``version`` read from an export's file path."""
    return df.withColumn("tag", F.nullif(F.regexp_extract(path_col, FILE_PATH_PATTERN, 2), F.lit(""))).withColumn(
        "version", F.nullif(F.regexp_extract(path_col, FILE_PATH_PATTERN, 3), F.lit("")).try_cast("int")
    )


def file_validation(toc_files: DataFrame) -> DataFrame:
    """Per export: track, version, well-formedness and paper counts."""
    docs = spread_documents(toc_files.select("export_id", "conference_id", "file_path", "xml"))
    parsed = parse_documents(docs)
    no_authors = F.filter("papers", lambda p: F.size(last_authors_block(p)) == 0)
    return with_track(parsed).select(
        "export_id",
        "conference_id",
        "file_path",
        "tag",
        "version",
        "well_formed",
        F.when(F.col("well_formed"), F.size("papers")).cast("int").alias("papers"),
        F.when(F.col("well_formed"), F.size(no_authors)).cast("int").alias("papers_without_authors"),
    )
