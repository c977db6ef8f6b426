"""Helpers the text operators share: words, per-batch columns and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from papertrail.session import work_dir

# A-Z become a-z; digits, a-z and every byte of a non-ASCII character stay; the rest separates words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, a-z and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


def reaches(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts of some spans in order, and the furthest end of all spans up to each.

    With them, one binary search tells whether any span covers or overlaps another.
    """
    spans = sorted(spans)
    return [start for start, _ in spans], list(accumulate((end for _, end in spans), max))


def quoted(name: str) -> str:
    """Column name as a reference that may hold dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns of these names, in any case."""
    gone = {n.lower() for n in names}
    return df.select(*(quoted(c) for c in df.columns if c.lower() not in gone))


def annotate(
    df: DataFrame,
    text: str,
    added: str,
    function: Callable[[list[bytes | None]], Sequence[Sequence]],
    keep_text: bool = True,
) -> DataFrame:
    """Add columns computed from a text column, one Arrow batch at a time.

    ``added`` declares the new columns as DDL; ``function`` gets the texts of a
    batch as UTF-8 bytes and returns one sequence of values per new column. An
    existing column of a new column's name is replaced.
    """
    fields = StructType.fromDDL(added).fields
    new = {f.name.lower() for f in fields}
    source = df.withColumn("__text", F.col(quoted(text)).cast("string"))
    dropped = new | (set() if keep_text else {text.lower()})
    kept = [c for c in df.columns if c.lower() not in dropped]
    source = source.select(*(quoted(c) for c in kept), "__text")
    types = [to_arrow_type(f.dataType) for f in fields]
    names = [*kept, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = function(batch.column(len(kept)).cast(pa.large_binary()).to_pylist())
            arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *arrays], names=names)

    schema = StructType([*(source.schema[i] for i in range(len(kept))), *fields])
    return source.mapInArrow(run, schema)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from the written rows: a lost executor costs no
    recomputation, and a table used twice is computed once.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept out of training."""
    return F.coalesce(F.crc32(F.col(quoted(doc_id)).cast("string")) % folds == fold, F.lit(False))
