"""Exact duplicates by sorting documents on their content.

Two texts are equal if they are identical once ASCII white space is deleted.
Sampled splitters deal the documents into ranges of content, each range is
sorted (on disk, if it must be), and equal texts then stand next to each other,
where every text is compared with the whole text before it. A run of equal texts
is one group. Ranges may also end inside a group, as longer originals and smaller
ids come first in it, so a text with very many copies fills several ranges, and
the runs at their borders are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papertrail.llm.texts import written

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Splitters are sampled from this much of a text and a digest of all of it, so they stay short.
HEAD = 32

RUNS = "doc_id {id}, n_chars int, text_sha256 string, keep_id {id}, group_size long, kept boolean, border boolean, part int"


def in_content_order(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, text_sha256, content``, dealt into sorted ranges of content."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("n_chars"), F.translate(text, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256)).withColumn("head", F.substring("content", 1, HEAD))
    order = ["head", "text_sha256", F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranges.select("doc_id", "n_chars", "text_sha256", "content")


def run_starts(content: pa.Array, before: pa.Scalar | None) -> np.ndarray:
    """Places whose text differs from the whole text before them; ``before`` precedes the first one."""
    changes = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[before is None or before != content[0]], changes]))


def marked_runs(rows: pa.Table, starts: np.ndarray, border: bool, part: int) -> pa.Table:
    """Rows of whole runs with the first row of each run as the one that stays."""
    sizes = np.diff(np.append(starts, rows.num_rows))
    kept = np.zeros(rows.num_rows, bool)
    kept[starts] = True
    added = {
        "keep_id": rows["doc_id"].take(np.repeat(starts, sizes)), "group_size": np.repeat(sizes, sizes), "kept": kept,
        "border": np.full(len(kept), border), "part": np.full(len(kept), part, np.int32)}
    for name, values in added.items():
        rows = rows.append_column(name, values if name == "keep_id" else pa.array(values))
    return rows


def compare_neighbours(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.Table]:
    """Mark the runs of one sorted range; of the open run, all but the texts is held until it ends."""
    open_run, before, border = [], None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch["content"]
        starts = run_starts(content, before)
        before = content[-1]
        rows = pa.Table.from_batches([batch]).drop_columns("content")
        if len(starts):
            open_run.append(rows[: starts[0]])
            first = pa.concat_tables(open_run)
            if first.num_rows:
                yield marked_runs(first, np.array([0]), border, part)
                border = False
            if len(starts) > 1:
                if border:
                    yield marked_runs(rows[starts[0] : starts[1]], np.array([0]), True, part)
                    starts, border = starts[1:], False
                yield marked_runs(rows[starts[0] : starts[-1]], starts[:-1] - starts[0], False, part)
            open_run, rows = [], rows[starts[-1] :]
        open_run.append(rows)
    if open_run:
        yield marked_runs(pa.concat_tables(open_run), np.array([0]), True, part)


def mark_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, which row of its equal texts stays.

    Returns ``doc_id, n_chars, text_sha256, keep_id, group_size, kept``, one row
    for each row given. Of equal texts, the one with the most characters before
    white space was deleted stays, then the one with the smallest id. A null
    text counts as empty. Of rows that repeat an id and its text, exactly one is
    ``kept``; a null id comes after all others. Other columns are not read.
    """
    ranges = in_content_order(docs)
    schema = StructType.fromDDL(RUNS.format(id=ranges.schema["doc_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in compare_neighbours(batches, TaskContext.get().partitionId()):
            yield from runs.cast(arrow).to_batches()

    runs = written(spark, ranges.mapInArrow(compare, schema), "content-runs")
    # Runs that touch the border of a range: at most two texts a range, so the table is small.
    first = F.min(F.when(F.col("kept"), F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "part")))
    borders = runs.where("border").groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("n"))
    rows = runs.join(F.broadcast(borders), "text_sha256", "left")
    known = F.col("n").isNotNull()
    return rows.select(
        "doc_id", "n_chars", "text_sha256",
        F.when(known, F.col("first.doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", "group_size").alias("group_size"),
        (F.col("kept") & (~known | F.col("part").eqNullSafe(F.col("first.part")))).alias("kept"))


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns as they came."""
    kept = mark_copies(spark, docs).where("kept").select(F.struct("doc_id", "n_chars", "text_sha256").alias("__key"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.translate(text, WHITE_SPACE, ""), 256)
    keyed = docs.withColumn("__key", F.struct("doc_id", F.length(text).alias("n_chars"), digest.alias("text_sha256")))
    return keyed.join(kept, keyed["__key"].eqNullSafe(kept["__key"]), "left_semi").dropDuplicates(["__key"]).drop("__key")
