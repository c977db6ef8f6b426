"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``pages``, ``labels`` and ``embeddings``, and returns one
operator's results over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertrail.llm import (
    decontamination,
    exact_duplicates,
    language,
    licenses,
    lm_score,
    mixing,
    near_duplicates,
    nearest_vectors,
    personal_data,
    sharding,
    url_filter,
)
from papertrail.llm.texts import held_out
from papertrail.tables import read_table

LANGUAGE_FOLDS = 5
SCORE_FOLDS, SCORE_FOLD = 7, 2
QUERY_STEP = 20
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, with the document's size in bytes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return sharding.shard(spark, docs).select("doc_id", "n_bytes", "shard")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and from which items.

    ``items_sha256`` is the digest of the found items' ids, sorted as text and joined by commas.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_windows(spark, docs, read_table(spark, tables, "benchmark"), keep_text=False)
    n_hit = decontamination.n_hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, predicted from its text; a fifth of the labels is held out of training."""
    docs = read_table(spark, tables, "documents")
    test = held_out("doc_id", LANGUAGE_FOLDS, 0)
    model = language.fit_languages(spark, docs.where(~test))
    found = language.identify(spark, docs.select("doc_id", "text", test.alias("held_out")), model, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or by token combinations mined from labelled pages.

    A page counts as a bad example if the document of its id is labelled toxic or of low quality.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    labels = read_table(spark, tables, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", "blocked")
    return url_filter.judge(spark, pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "confidence")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    plan = mixing.copies(spark, docs)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a token-frequency base line and a context tree; a seventh is held out."""
    docs = read_table(spark, tables, "documents")
    test = held_out("doc_id", SCORE_FOLDS, SCORE_FOLD)
    scored = lm_score.score_texts(spark, docs.select("doc_id", "text", test.alias("held_out")), docs.where(~test))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, and where the plain phrases among the rules stand."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, keep_text=False)
    phrases = F.filter("licenses", lambda x: x["phrase"])

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda x: x["label"]))), ",")

    starts = F.transform(phrases, lambda x: x["start"])
    kept = F.filter("licenses", lambda x: x["kept"] | x["phrase"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
    )


def near_duplicates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(spark, read_table(spark, tables, "documents"))


def copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which of the documents with the same text stays, white space aside."""
    copies = exact_duplicates.mark_copies(spark, read_table(spark, tables, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of plain identifiers, and all spans with disguised ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, keep_text=False)
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("order"), s["end"], s["kind"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(joined(F.col("plain_spans")), 256).alias("base_sha256"),
        joined(F.concat("plain_spans", "hidden_spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.nearest(spark, vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
