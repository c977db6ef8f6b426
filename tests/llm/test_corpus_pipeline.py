"""Stages of the corpus pipeline on small tables made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {
    "en": "the house stands where old river water was clear and children played with friends",
    "fr": "la maison est dans une rue où les enfants jouent avec leurs amis près du fleuve",
    "it": "della casa nella strada gli uomini sono andati perché volevano mangiare qualcosa oggi",
}


def text_in(lang, seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY[lang].split()) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in rows], SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_unwanted_languages_go_whatever_their_label(spark, tables):
    rows = [(i, text_in(lang, i), lang, "web") for i, lang in enumerate(["en", "fr", "it"] * 20)]
    odd = [(100, text_in("it", 100), "en", "web"), (101, text_in("en", 101), "it", "web"), (102, text_in("fr", 102), None, None),
           (103, None, "en", "web"), (104, "123 !!", "en", "web"), (105, "", None, "web")]
    kept = corpus_pipeline.known_language(spark, table(spark, rows + odd), tables, ("en", "fr"))
    assert ids(kept) == [i for i, _, lang, _ in rows if lang != "it"] + [101, 102]


def test_documents_without_labels_stay(spark, tables):
    rows = [(1, text_in("en", 1), None, "web"), (2, "é", None, None), (3, None, None, "web"), (4, "12", None, "web")]
    assert ids(corpus_pipeline.known_language(spark, table(spark, rows), tables)) == [1, 2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_nulls_and_repeated_rows(spark, tables, name, stage):
    docs = table(spark, [])
    assert stage(spark, docs, tables).count() == 0
    rows = [(1, text_in("en", 1), "en", "a"), (1, text_in("en", 1), "en", "a"), (2, None, None, None), (None, "some words", "en", "a"), (3, "", "en", None)]
    result = stage(spark, table(spark, rows), tables)
    assert set(docs.columns) <= set(result.columns) and 1 in {r.doc_id for r in result.collect()}
