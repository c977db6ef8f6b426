"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random

import pytest

from papertrail.llm import spelling_variants


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


@pytest.mark.parametrize("alphabet, sizes", [("ab", range(5, 9)), ("abcdéß", range(5, 7)), ("xy😀", range(1, 6))])
def test_variants_equal_a_comparison_of_all_pairs(spark, alphabet, sizes):
    rng = random.Random(4)
    counts = {"".join(rng.choices(alphabet, k=rng.choice(sizes))): 2 ** rng.randrange(12) for _ in range(400)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling_variants.spelling_variants(spark, words).collect())) == expected(counts)


def test_chains_of_forms_end_at_their_root(spark):
    chain = ["a" * i + "b" * (12 - i) for i in range(13)]
    words = spark.createDataFrame([(w, 2**i) for i, w in enumerate(chain)] + [(None, 5)], "word string, n long")
    rows = {r.word: r for r in spelling_variants.spelling_variants(spark, words).collect()}
    assert len(rows) == 13 and all(r.root == "a" * 12 for r in rows.values())
    assert spelling_variants.spelling_variants(spark, words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße, STRAßE straße", "ÉCOLE École école ecole", "abcde1abcde-ABCDE", "abcd abcd abcd", None, "", "rare1"]
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling_variants.count_words(docs, min_count=2).collect()}
    assert found == {"straße": 3, "abcde": 3, "École".lower().replace("é", "É"): 2}
    assert spelling_variants.count_words(docs.limit(0)).count() == 0
