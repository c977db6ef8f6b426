"""The corpus operators against brute force, on small texts made up for the tests."""

import random
from functools import cache
from math import lgamma, log, pi

import numpy as np
import pandas as pd
import pytest

from papertrail.llm import (
    context_tree, decontamination, language, licenses, lm_score, mixing, near_duplicates, nearest_vectors, personal_data,
    sharding, url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, Shard string"


def docs(spark, *texts, lang=None, source=None):
    """Documents with two more columns, whose names the operators use as well."""
    rows = [(i, t, lang and lang(i), source and source(i), None if t is None else len(t), "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n, words="alpha beta gamma delta river stone cloud lamp winter paper"):
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + str(rng.randrange(60)) for _ in range(n))


ODD = [None, "", "   \n", "!!!", "é", "x" * 300_000, "same text twice", "same text twice"]


@pytest.mark.parametrize("limit", [2_000, 10**9])
def test_shards_fit_and_only_large_buckets_split(spark, limit):
    texts = [prose(i, 20 + i % 30) for i in range(200)]
    rows = sharding.shard(spark, docs(spark, *texts, *ODD), limit_bytes=limit).collect()
    assert len(rows) == 208 and all(r.n_bytes == len((r.text or "").encode()) for r in rows)
    sizes, keys = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        keys.setdefault(r.shard, set()).add(r.doc_id)
    assert all(size <= limit or len(keys[s]) == 1 for s, size in sizes.items())
    # No two shards' names nest, and every split was needed.
    assert not any(a != b and a.startswith(b) for a in sizes for b in sizes)
    for s in sizes:
        parent = [n for t, n in sizes.items() if len(s) > 1 and t.startswith(s[:-1])]
        assert len(s) == 1 or sum(parent) > limit
    assert sharding.shard(spark, docs(spark)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_windows_equal_a_direct_search(spark, block_bytes):
    item, short = prose(1, 25), "tiny item"
    texts = [prose(2, 30) + " " + item.upper() + ", " + prose(3, 5), item[: len(item) // 3], "a Tiny, ITEM b", *ODD]
    benchmark = spark.createDataFrame([(5, item), (10, short), (9, short), (7, None), (8, "..")], "item_id long, text string")
    found = decontamination.find_windows(spark, docs(spark, *texts), benchmark, block_bytes=block_bytes)
    rows = found.withColumn("n_hit", decontamination.n_hit_words()).orderBy("doc_id").collect()
    assert [r.n_words for r in rows[:3]] == [60, 9, 4]
    assert [(r.n_hit, sorted(r.hit_items)) for r in rows[:3]] == [(25, ["5"]), (0, []), (2, ["10", "9"])]
    assert all(r.n_hit == 0 for r in rows[3:])
    clean = decontamination.decontaminate(spark, docs(spark, *texts), benchmark, max_hit_share=0.5).orderBy("doc_id").collect()
    assert clean[0].text == prose(2, 30) + " , " + prose(3, 5) and clean[0].n_chars == len(clean[0].text)
    assert [r.text for r in clean[2:]] == ["a  b", *ODD] and clean[0].spans == "mine"


def test_languages_are_learned_in_two_steps(spark):
    words = {"en": "the and with house this that", "de": "der und mit haus nicht schön", "fr": "le avec maison été très pas", "es": "el con casa niño más pero"}
    codes = list(words)
    texts = [" ".join(random.Random(i).choices(words[codes[i % 4]].split(), k=12)) for i in range(80)]
    table = docs(spark, *texts, lang=lambda i: codes[i % 4])
    model = language.fit_languages(spark, table.where("doc_id < 60"))
    assert [sorted(d.classes) for d in model.languages] == [["de", "en"], ["es", "fr"]]
    rows = language.identify(spark, table.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 <= r.lang_score <= 1 for r in rows)
    odd = language.identify(spark, docs(spark, *ODD, "12 34"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 4 + [False] * 4 + [True]
    assert language.fit_languages(spark, docs(spark, *ODD)) is None
    assert language.identify(spark, docs(spark, "text"), None).first().lang_pred == "und"


def test_language_samples_count_different_texts(spark):
    # Made-up texts: one language is mostly copies of a few, the other has one text copied over and over.
    rows = [(f"text {i % 5}", "de") for i in range(5000)] + [("hot", "en")] * 3000 + [(f"rare {i}", "en") for i in range(40)]
    table = spark.createDataFrame(rows, "text string, lang string")
    drawn = [tuple(r) for r in language.sample(table, 20).select("lang", "text").collect()]
    assert len(set(drawn)) == len(drawn) and sorted(lang for lang, _ in drawn) == ["de"] * 5 + ["en"] * 20
    assert {text for lang, text in drawn if lang == "de"} == {f"text {i}" for i in range(5)}


def test_url_rules_and_mined_combinations(spark):
    urls = [f"http://shop{i}.example.com/{'pills/cheap' if i % 2 else 'books/new'}/{i}" for i in range(100)]
    labelled = spark.createDataFrame([(u, "pills" in u) for u in urls] + [(None, True), (urls[0], None)], "url string, blocked boolean")
    pages = ["HTTP://Shop.Example.org/pills/x/cheap?q#f", "https://a.org/books", "x://b.net/", "x://b.net/en/1", None, "no url", "a://net.com"]
    table = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(pages)], "page_id long, url string, host string")
    rules = [("block", "net/"), ("allow", "b.net/en/")]
    rows = url_filter.judge(spark, table, labelled, rules).orderBy("page_id").collect()
    assert [(r.host, r.rule, r.verdict) for r in rows] == [
        ("shop.example.org", None, "block"), ("a.org", None, "allow"), ("b.net", "net/", "block"), ("b.net", "b.net/en/", "allow"),
        ("", None, "allow"), ("", None, "allow"), ("net.com", None, "allow")]
    assert url_filter.judge(spark, table, labelled.limit(0), rules).count() == len(pages)


def test_url_rules_are_mined_from_the_end_of_long_paths(spark):
    slug = "-".join(f"word{k}" for k in range(40))
    urls = [f"http://shop{i}.example.com/{slug}/{'pills' if i % 2 else 'books'}" for i in range(100)]
    labelled = spark.createDataFrame([(u, "pills" in u) for u in urls], "url string, blocked boolean")
    pages = spark.createDataFrame([("a://b.org/pills",), ("a://b.org/books",), (urls[1],), (urls[0],)], "url string")
    verdicts = {r.url: r.verdict for r in url_filter.judge(spark, pages, labelled, []).collect()}
    assert verdicts == {"a://b.org/pills": "block", "a://b.org/books": "allow", urls[1]: "block", urls[0]: "allow"}


@pytest.mark.parametrize("group_rows", [16, 4096])
def test_sources_meet_their_targets(spark, group_rows):
    texts = [prose(i, 5 + i % 40) for i in range(400)]
    table = docs(spark, *texts, *ODD, source=lambda i: (None, "a", "b", "c")[min(3, i % 7)])
    plan = mixing.copies(spark, table, group_rows=group_rows).collect()
    assert len(plan) == len(texts) + len(ODD)
    assert abs(sum({r.source: r.target for r in plan}.values()) - sum(r.size for r in plan)) < 1e-6
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert all(0 <= r.copies <= 3 for r in own) and own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 22  # half of the longest text
    again = mixing.copies(spark, table.repartition(7), group_rows=group_rows).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, plan))
    mixed = mixing.mix(spark, table, group_rows=group_rows)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.copies(spark, docs(spark)).count() == 0


@pytest.mark.parametrize("sizes, share, best", [([2933, 525, 500, 500, 500], 0.409, 2025), ([900, 100, 80, 60], 0.2, 240), ([7], 0.4, 0), ([7], 0.6, 7)])
def test_the_last_document_is_rounded_to_the_nearer_sum(sizes, share, best):
    rows = pd.DataFrame({"doc_id": range(len(sizes)), "size": sizes, "share": share, "draw": 0.0})
    final = mixing.settle(rows)
    taken, target = float(final["size"] @ final["share"]), share * sum(sizes)
    assert final["share"].isin([0, 1]).all() and abs(taken - target) <= abs(best - target) + 1e-9


def plain_context_tree(training, depth):
    """Log10 probabilities of all bytes after a context, by the definition of the weighting."""
    counts, longer = {}, {}
    for text in training:
        codes = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(codes)):
            for d in range(depth + 1):
                context = codes[i - d : i]
                if d:
                    longer.setdefault(context[1:], set()).add(context)
                for k in range(8):
                    counts.setdefault((context, 1 << k | codes[i] >> 8 - k), [0, 0])[codes[i] >> 7 - k & 1] += 1

    def own(context, choice):
        a, b = counts.get((context, choice), (0, 0))
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    def below(context, choice):
        return sum(weight(c, choice) for c in longer.get(context, ()))

    @cache
    def weight(context, choice):
        return own(context, choice) if len(context) == depth else np.logaddexp(own(context, choice), below(context, choice)) + log(0.5)

    @cache
    def one(context, choice):
        mixed, left = 0.0, 1.0
        for d in range(depth + 1):
            part = context[depth - d :]
            a, b = counts.get((part, choice), (0, 0))
            if d == depth or (context[depth - d - 1 :], choice) not in counts:
                return mixed + left * (b + 0.5) / (a + b + 1)
            share = 1 / (1 + np.exp(np.clip(below(part, choice) - own(part, choice), -700, 700)))
            mixed, left = mixed + left * share * (b + 0.5) / (a + b + 1), left * (1 - share)

    def byte(context, code):
        ways = [(one(context, 1 << k | code >> 8 - k), code >> 7 - k & 1) for k in range(8)]
        return sum(np.log10(p if way else 1 - p) for p, way in ways)

    return byte


@pytest.mark.parametrize("max_grams", [lm_score.MAX_GRAMS, 40])
def test_context_tree_is_a_distribution_and_codes_better_than_chance(spark, max_grams):
    texts = [prose(i, 60) for i in range(40)]
    training = docs(spark, *texts, *ODD[:5])
    byte = plain_context_tree([(t or "").lower().encode() for t in [*texts, *ODD[:5]]], 3)
    assert all(abs(sum(10 ** byte(c, code) for code in range(256)) - 1) < 1e-9 for c in (b"alp", b"a 1", b"\xff\xffz", b"???"))
    new = [prose(99, 80), "alpha1 unseen \u00e9", None]
    scores = [r.score for r in lm_score.score_texts(spark, docs(spark, *new), training, 3, max_grams).orderBy("doc_id").collect()]
    padded = [b"\xff" * 3 + (t or "").encode() + b"\xff" for t in new]
    assert np.allclose(scores, [sum(byte(t[i - 3 : i], t[i]) for i in range(3, len(t))) for t in padded], rtol=1e-6)
    assert -scores[0] / np.log10(2) / len(new[0]) < 3.5
    pieces = [np.concatenate([*context_tree.gram_pieces(new[0].encode(), 3, size)]) for size in (7, 1 << 16)]
    assert np.array_equal(*pieces)
    rows = lm_score.score_texts(spark, docs(spark, *ODD, "alpha1 unseen"), training).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [1, 1, 1, 2, 2, 2, 4, 4, 3] and all(r.score <= 0 for r in rows)
    assert lm_score.score_texts(spark, docs(spark, "a b"), docs(spark)).first().n_known == 0


def test_contexts_are_counted_the_same_in_small_pieces(spark):
    training = docs(spark, *[prose(i, 60) for i in range(10)], *ODD)
    counts = [{(r.depth, r.context): (r.n, sorted(map(tuple, r.next))) for r in lm_score.context_counts(training, 3, size).collect()}
              for size in (lm_score.FLUSH_BYTES, 7919)]
    assert counts[0] == counts[1] and counts[0][0, 0][0] == sum(len((r.text or "").encode()) + 1 for r in training.collect())


def test_krichevsky_trofimov_estimates_step_by_step():
    # One bit after another, the estimate multiplies up to the closed form.
    bits, p, counts = [0, 1, 1, 0, 1, 1, 1], 1.0, [0, 0]
    for b in bits:
        p *= (counts[b] + 0.5) / (sum(counts) + 1)
        counts[b] += 1
    table = np.zeros((1, 256))
    table[0, 0], table[0, 128] = counts
    assert abs(context_tree.code_length(table)[0, 1] - np.log(p)) < 1e-8


def test_license_rules_overlap_and_phrases(spark):
    texts = ["Licensed under the Apache License, Version 2.0. MIT license!", "SPDX-License-Identifier: GPL-3.0-only", "cc-by cc by", *ODD]
    rows = licenses.scan_licenses(docs(spark, *texts)).orderBy("doc_id").collect()
    kept = [{h.label for h in r.licenses if h.kept} for r in rows]
    assert kept[:3] == [{"apache-2.0", "mit"}, {"gpl-3.0"}, {"cc-by"}] and not any(kept[3:])
    assert [(h.start, h.end) for h in rows[2].licenses] == [(0, 2), (2, 4)]
    assert len(licenses.signature_rules()) > 200


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 150).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 150, 10)]
    texts = [" ".join(base), *copies, " ".join(base[:75]) + prose(6, 75), *[prose(i, 80) for i in range(10, 30)], *ODD]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, docs(spark, *texts)).collect()}
    assert {got[i] for i in range(16)} == {0}
    assert all(got[i] == i for i in range(16, len(texts) - 1)) and got[len(texts) - 1] == len(texts) - 2
    kept = near_duplicates.one_of_each(spark, docs(spark, *texts))
    assert kept.count() == len(set(got.values())) and kept.columns == docs(spark).columns
    assert near_duplicates.near_duplicate_classes(spark, docs(spark)).count() == 0


def test_pairs_among_many_documents_on_one_template_are_found(spark):
    template, texts = prose(50, 240).split(), []
    for k in range(300):
        own = prose(1000 + k, 40).split()
        # Two documents also share 12 words of their own; alone on the template they would be no near-duplicates.
        for half in range(2):
            texts.append(" ".join(template + own[:12] + prose(5000 + 2 * k + half, 22).split()))
    sets = [set(near_duplicates.shingles(near_duplicates.words(t.encode()))[0].tolist()) for t in texts]
    parent = list(range(len(texts)))
    for i, j in ((i, j) for i in range(len(texts)) for j in range(i)):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    got = near_duplicates.near_duplicate_classes(spark, docs(spark, *texts)).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == parent


def test_all_documents_that_share_a_rare_shingle_are_compared(spark):
    # Forty documents share every shingle but one, so they all stand behind the same rarest one.
    common = list(range(100, 120))
    rows = [(i, b, 21, 20 - k) for i in range(40) for k, b in enumerate([i, *common[:4]]) if k]
    classes = spark.createDataFrame([(i, 0) for i in range(10)], "node long, component long")
    shared = spark.createDataFrame(rows, "id long, bucket long, size int, after int")
    got = {(r.a, r.b) for r in near_duplicates.rare_candidates(shared, classes).collect()}
    assert got == {(a, b) for b in range(10, 40) for a in range(b)}


def test_rows_of_one_id_are_one_document(spark):
    texts = [(1, prose(1, 50)), (2, prose(2, 50)), (2, prose(2, 50)), (3, prose(1, 50)), (3, prose(3, 50)), (4, prose(3, 50)), (None, "a"), (None, "b")]
    rows = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, `a.b` string")
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(spark, rows).collect())) == [(1, 1), (2, 2), (3, 1), (4, 1)]
    kept = near_duplicates.one_of_each(spark, rows)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None", "None"] and kept.columns == rows.columns


def test_personal_data_offsets(spark):
    # Invented identifiers: example domains and a test card number.
    texts = ["é ann@example.org, +44 20 7946 0958", "bo (at) example [dot] org", "аnn@example.org and 4111 1111 1111 1111", *ODD]
    rows = personal_data.find_personal_data(docs(spark, *texts)).orderBy("doc_id").collect()

    def shown(spans, text):
        return [(s.kind, text[s.start : s.end]) for s in spans]

    assert shown(rows[0].plain_spans, texts[0]) == [("email", "ann@example.org"), ("phone", "+44 20 7946 0958")]
    assert shown(rows[1].hidden_spans, texts[1]) == [("email", texts[1])] and not rows[1].plain_spans
    assert shown(rows[2].plain_spans, texts[2]) == [("email", "nn@example.org"), ("card", "4111 1111 1111 1111")]
    assert not any(r.plain_spans or r.hidden_spans for r in rows[3:])


def hidden_in(text):
    """Kind and source text of the disguised identifiers of a text."""
    return [(h["kind"], text[h["start"] : h["end"]]) for h in personal_data.find(text.encode())[1]]


def test_disguised_identifiers_are_reported_whole():
    # Invented addresses; the first has a Cyrillic letter before its last n.
    for address in ("smiths\u043en@example.org", "john (dot) smith@example.org"):
        assert hidden_in(f"to {address}, ann@example.org") == [("email", address)]


@pytest.mark.parametrize("kind, number", [
    # Invented numbers; the card is a test number.
    ("ip", "one nine two dot one six eight dot one dot one"),
    ("ip", "192 dot one six eight dot 1 dot one"),
    ("phone", "+44 two zero 7946 0958"),
    ("phone", "plus 44 20 7946 0958"),
    ("phone", "plus four four two zero seven nine four six zero nine five eight"),
    ("card", "four one one one 1111 1111 1111"),
])
def test_spelled_digits_count_in_any_number(kind, number):
    assert hidden_in(f"reach {number}, or two@example.org") == [(kind, number)]
    assert hidden_in("one two@example.org has 25 books, one of them new") == []


def test_long_texts_full_of_hits_are_read_in_linear_time():
    # Invented addresses; each text would take hours if its hits were compared in pairs.
    mails = ("ann@example.org " * 100_000 + "bo (at) example [dot] org" + " " * 100_000).encode()
    found, hidden = personal_data.find(mails)
    assert len(found) == 100_000 and [h["start"] for h in hidden] == [1_600_000]
    n, hits = licenses.detections(b"under the mit license " * 50_000, licenses.signature_rules())
    assert n == 200_000 and sum(h["kept"] for h in hits) == 50_000 and sum(h["phrase"] for h in hits) == 50_000


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))] + [[1.0] * 8] * 60
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    got = {}
    for r in sorted(nearest_vectors.nearest(spark, table, table.where("vec_id % 20 = 0"), k=5).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = np.array(vectors, np.float32).astype(float)
    ids = np.arange(len(x))
    for q in range(0, len(x), 20):
        score = x @ x[q]
        score[q] = -np.inf
        assert got[q] == np.lexsort((ids, -score.round(9)))[:5].tolist()
    assert set(got) == set(range(0, len(x), 20))
    few = table.where("vec_id < 3")
    assert nearest_vectors.nearest(spark, few, few, k=5).count() == 6
    assert nearest_vectors.nearest(spark, few.limit(0), few, k=5).count() == 0
    assert nearest_vectors.nearest(spark, few, few.limit(0), k=5).count() == 0


def test_later_rounds_of_lists_keep_the_best(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LIST_ROWS", 20)
    monkeypatch.setattr(nearest_vectors, "FIRST_LISTS", 1)
    monkeypatch.setattr(nearest_vectors, "PROBED_SHARE", 1.0)
    x = np.random.default_rng(4).normal(size=(400, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(nearest_vectors.nearest(spark, table, table.where("vec_id % 40 = 0"), k=5).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 400, 40):
        assert got[q] == [i for i in np.argsort(-(x @ x[q])) if i != q][:5]


def test_overlapping_spans_merge():
    assert decontamination.merged([(3, 5), (1, 4), (7, 8)]) == [(1, 5), (7, 8)]
