"""Prepare a training corpus: from raw documents to shards, in five stages.

Each stage takes ``(spark, docs, tables)`` and works on all documents that the
stage before kept; ``tables`` is the folder of input tables. Results are written
between stages, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import decontamination, language, mixing, near_duplicates, sharding
from papertrail.llm.queries import LANGUAGE_FOLDS
from papertrail.llm.texts import held_out, quoted, written
from papertrail.tables import read_table

# Labels of the languages the corpus is meant to hold.
LANGUAGES = ("de", "en", "es", "fr")


def known_language(
    spark: SparkSession, docs: DataFrame, tables: str, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """Keep the documents written in one of the wanted languages, by their text alone.

    The classifier learns from the labelled documents, so it also tells apart
    unwanted languages that have labels. Null texts and texts without a letter
    are in no language and go. If no document has a label, nothing can be told
    apart, and every text with a letter stays.
    """
    model = language.fit_languages(spark, docs.where(~held_out("doc_id", LANGUAGE_FOLDS, 0)))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(spark, docs, model)
    return found.where(found["lang_pred"].isin(*languages)).select(*(quoted(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_of_each(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut benchmark passages out of documents; drop those that mostly consist of them."""
    return decontamination.decontaminate(spark, docs, read_table(spark, tables, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return mixing.mix(spark, docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Assign every document to a shard of bounded size."""
    return sharding.shard(spark, docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
