"""Access to the input tables of one folder (``<dir>/<name>.parquet``).

Every job takes the folder holding the tables as an argument, so the same job
runs against any copy of the data. Columns are selected by the operators, so
Catalyst prunes the parquet scan to what each report needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "conferences",
    "track_manifests",
    "toc_files",
    "rights_records",
    "registration_forms",
    "check_sheets",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazily read tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def stream_source(root: str, name: str) -> str:
    """Path to stream a table from, whether it is stored as one file or a folder of files.

    A single file cannot be a stream source directly, so the table is named by
    a glob pattern that matches exactly its path (the last character as a
    one-character class); a folder matched this way is listed as usual. The
    same form works on local and cluster file systems.
    """
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"
