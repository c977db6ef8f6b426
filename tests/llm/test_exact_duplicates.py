"""Exact duplicates against a dictionary of normalised texts, on small rows made up for the tests."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from papertrail.llm import exact_duplicates

COPIES = ["one text"] * 300 + ["one\ttext "] * 40
TEXTS = [None, "", " \n", "é", "é", "x y" * 100_000, "xyx y" + "x y" * 99_998, *COPIES, *(f"text {i % 90}" for i in range(400))]


def normal(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


@pytest.fixture(params=["8", "37"])
def ranges(spark, request):
    """Many small ranges, so that the copies of one text fill several of them."""
    names = {"spark.sql.shuffle.partitions": request.param, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def test_one_row_of_equal_texts_stays(spark, ranges):
    ids = list(range(len(TEXTS)))
    docs = spark.createDataFrame([(i, t, "mine", "mine") for i, t in zip(ids, TEXTS)], "doc_id long, text string, kept string, Content string")
    groups = defaultdict(list)
    for i, text in zip(ids, TEXTS):
        groups[normal(text)].append((-len(text or ""), i))
    rows = exact_duplicates.mark_copies(spark, docs).collect()
    assert sorted(r.doc_id for r in rows) == ids
    for r in rows:
        group = groups[normal(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)
        assert r.text_sha256 == sha256(normal(TEXTS[r.doc_id]).encode()).hexdigest()
    left = exact_duplicates.without_copies(spark, docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(min(g)[1] for g in groups.values())


def test_repeated_rows_and_null_ids(spark, ranges):
    rows = [(7, "same")] * 200 + [(None, "same")] * 3 + [(None, "alone")] * 2 + [(7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_duplicates.mark_copies(spark, docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == {(7, 7, 203): 200, (None, 7, 203): 3, (None, None, 2): 2, (7, 7, 1): 1}
    assert sum(r.kept for r in found) == 3
    assert sorted(r.text for r in exact_duplicates.without_copies(spark, docs).collect()) == ["alone", "other", "same"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert exact_duplicates.mark_copies(spark, docs).count() == exact_duplicates.without_copies(spark, docs).count() == 0
