"""Incremental ingest of TOC exports into the papers table, with a quarantine.

Exports are read as a stream with the declared schema. Each micro-batch
parses its documents once (``from_xml``), drops exports that were ingested before (an export delivered again in a new file),
writes the papers of well-formed documents, and sets malformed documents aside
with the parse error. Both outputs go to a folder per batch id that a replayed
batch overwrites, and the checkpoint records finished batches, so a stop at
any point neither loses nor duplicates rows.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papertrail.schemas import AUTHORS, TOC_FILES
from papertrail.sources.toc import ROOT_ELEMENT, explode_papers, parse_documents, spread_documents
from papertrail.streaming.changelog import run_to_end

PAPERS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("conference_id", T.LongType()),
    T.StructField("paper_pos", T.IntegerType()),
    T.StructField("paper_type", T.StringType()),
    T.StructField("paper_title", T.StringType()),
    T.StructField("event_tracking_number", T.StringType()),
    T.StructField("authors", AUTHORS),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("conference_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("error", T.StringType()),
])


@F.pandas_udf(T.StringType())
def xml_parse_error(xml: pd.Series) -> pd.Series:
    """The XML parser's message for a malformed document (applied to quarantined rows only)."""
    import xml.etree.ElementTree as ET

    def one(text):
        if text is None:
            return "empty document"
        try:
            root = ET.fromstring(text.encode("utf-8"))
        except ET.ParseError as exc:
            return f"not well-formed: {exc}"
        if root.tag != ROOT_ELEMENT:
            return f"root element is <{root.tag}>, expected <{ROOT_ELEMENT}>"
        return "rejected by the document reader"

    return xml.map(one)


def _ingested_ids(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """Exports that other batches have ingested; a replayed batch writes its own anew."""
    try:
        written = spark.read.schema("export_id long, batch_id long").parquet(os.path.join(base, "ingested"))
    except AnalysisException:
        return spark.createDataFrame([], "export_id long")
    return written.where(F.col("batch_id") != batch_id).select("export_id")


def _ingest_batch(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(["export_id"]).join(_ingested_ids(spark, base, batch_id), "export_id", "left_anti")
        docs = spread_documents(new.select("export_id", "conference_id", "file_path", "xml"))
        parsed = parse_documents(docs).persist()
        try:
            papers = explode_papers(parsed, ["export_id", "conference_id"])
            papers.write.mode("overwrite").parquet(os.path.join(base, "papers", f"batch_id={batch_id}"))
            bad = parsed.where(~F.col("well_formed")).select("export_id").join(new, "export_id")
            quarantine = bad.select("export_id", "conference_id", "file_path", xml_parse_error("xml").alias("error"))
            quarantine.write.mode("overwrite").parquet(os.path.join(base, "quarantine", f"batch_id={batch_id}"))
            # Later batches look up ids here, not in the papers.
            parsed.select("export_id").write.mode("overwrite").parquet(os.path.join(base, "ingested", f"batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    return write


def ingest_exports(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the papers table under ``base`` up to date with the exports in ``source``."""
    reader = spark.readStream.schema(TOC_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(_ingest_batch(base))
    run_to_end(writer, os.path.join(base, "checkpoint"))


def papers_table(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(PAPERS_SCHEMA).parquet(os.path.join(base, "papers")).select(*PAPERS_SCHEMA.names)
    except AnalysisException:
        return spark.createDataFrame([], PAPERS_SCHEMA)


def quarantine_table(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(os.path.join(base, "quarantine")).select(
            *QUARANTINE_SCHEMA.names
        )
    except AnalysisException:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
