"""Keyed tables maintained by streaming aggregations in update mode.

Each micro-batch writes the keys whose aggregate changed into
``<table>/batch_id=<n>``; a replayed batch overwrites its own folder. The
current table is, per key, the row of the highest batch id. Readers therefore
never see a half-applied batch twice, and writers need no table format with
MERGE support.

From time to time, a writer that knows the keys also writes the whole current
table beside the changes, and then a record that names it. A read starts from
the newest such table and merges only the batches after it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


# A current table is written after every so many batches.
COMPACT_EVERY = 50
COMPACTED = "through long, folder string"


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def batch_writer(path: str, keys: list[str], compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` function writing each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, batch.schema, keys, batch_id)

    return write


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], through: int) -> None:
    """Write the table as it stands after batch ``through``; readers use it once its record is written."""
    folder = os.path.join(f"{path}_current", f"{through}-{uuid.uuid4().hex[:12]}")
    read_current(spark, path, schema, keys, before=through + 1).write.parquet(folder)
    record = spark.range(1).select(F.lit(through).cast("long").alias("through"), F.lit(folder).alias("folder"))
    record.write.mode("append").parquet(f"{path}_compactions")


def newest_compaction(spark: SparkSession, path: str, before: int | None) -> tuple[int, str] | None:
    """The last batch and the folder of the newest current table made of batches before a batch."""
    try:
        records = spark.read.schema(COMPACTED).parquet(f"{path}_compactions")
    except AnalysisException:
        return None
    if before is not None:
        records = records.where(F.col("through") < before)
    newest = records.agg(F.max(F.struct("through", "folder")).alias("r")).first().r
    return newest and tuple(newest)


def read_current(
    spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """The current row per key: the one written by the latest batch, or by the latest one before a batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        changes = spark.read.schema(full).parquet(path)
    except AnalysisException:
        # No batch has written yet: the table is empty.
        return spark.createDataFrame([], schema)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    compacted = newest_compaction(spark, path, before)
    if compacted:
        through, folder = compacted
        # The batch is a folder, so older ones are not read.
        table = spark.read.schema(schema).parquet(folder).withColumn("batch_id", F.lit(through).cast("long"))
        changes = changes.where(F.col("batch_id") > through).unionByName(table)
    values = [f.name for f in schema.fields if f.name not in keys]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        .select(*keys, "_v.*")
        .select(*[f.name for f in schema.fields])
    )


def run_to_end(writer, checkpoint: str):
    """Process everything available now, then stop (resumable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
