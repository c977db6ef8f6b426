"""The corpus queries over whole tables against plain Python that follows their definitions."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from papertrail.llm import queries

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows_of(tables, name, *columns):
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns), strict=True))


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def digest(text):
    return sha256(text.encode()).hexdigest()


def same(result, columns, want):
    got = Counter(map(tuple, result.select(*columns.split()).collect()))
    want = Counter(want)
    assert want and got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_benchmark_overlap(spark, tables):
    windows = defaultdict(set)
    for item, text in rows_of(tables, "benchmark", "item_id", "text"):
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(str(item))
    sizes, want = {len(w) for w in windows}, []
    for doc_id, text in rows_of(tables, "documents", "doc_id", "text"):
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        want.append((doc_id, len(found), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    same(queries.benchmark_overlap(spark, tables), "doc_id n_words n_hit n_items items_sha256 contaminated", want)


def test_listed_url_rules(spark, tables):
    want = []
    for page_id, url in rows_of(tables, "pages", "page_id", "url"):
        host = path = ""
        if "://" in (url or ""):
            rest = re.split("[?#]", url.split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = host.translate(LOWER), slash + path
        fitting = []
        for verdict, rule in queries.URL_RULES:
            domain, slash, start = rule.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
                fitting.append((len(rule), rule, verdict))
        want.append((page_id, host, path, *(max(fitting)[1:] if fitting else (None, None))))
    result = queries.judged_pages(spark, tables)
    assert result.where("verdict IS NULL OR verdict NOT IN ('allow', 'block')").isEmpty()
    same(result.selectExpr("page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS listed"), "page_id host path rule listed", want)


def test_source_mix(spark, tables):
    sizes, largest, want = Counter(), Counter(), []
    documents = [(d, s, len(TOKEN.findall(t or ""))) for d, s, t in rows_of(tables, "documents", "doc_id", "source", "text")]
    for _, source, size in documents:
        sizes[source] += size
        largest[source] = max(largest[source], size)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: 1 + k % 3 for k, s in enumerate(order)}, {}, sum(sizes.values())
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in order if s not in targets and left * weights[s] / open_weight > 3 * sizes[s]]
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left = sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * weights[s] / open_weight for s in order if s not in targets}
    rows = queries.source_mix(spark, tables).collect()
    want = Counter((d, size, sizes[s], round(targets[s], 3)) for d, s, size in documents)
    assert Counter((r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in rows) == want
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, round(r.target, 3)] += r.taken
    for source in order:
        assert abs(taken[sizes[source], round(targets[source], 3)] - targets[source]) <= largest[source] / 2 + 1


def test_token_base_line(spark, tables):
    texts = [(d, [*TOKEN.findall((t or "").translate(LOWER)), ""]) for d, t in rows_of(tables, "documents", "doc_id", "text")]
    held = {d: d is not None and crc32(str(d).encode()) % 7 == 2 for d, _ in texts}
    counts = Counter(token for d, tokens in texts if not held[d] for token in tokens)
    total = sum(counts.values())
    want = [(d, held[d], len(tokens), sum(t in counts for t in tokens), total,
             round(sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens), 4)) for d, tokens in texts]
    result = queries.document_scores(spark, tables)
    assert result.where("score IS NULL OR score > 0 OR isnan(score)").isEmpty()
    same(result.selectExpr("*", "round(base_score, 4) AS base"), "doc_id held_out n_tokens n_known train_tokens base", want)


def test_license_phrases(spark, tables):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = []
    for doc_id, text in rows_of(tables, "documents", "doc_id", "text"):
        found = words(text)
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(found))
                if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits]
        want.append((doc_id, len(found), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))))
    result = queries.document_licenses(spark, tables)
    assert result.where("size(array_except(split(base_labels, ','), split(labels, ','))) > 0 AND base_labels <> ''").isEmpty()
    same(result, "doc_id n_words n_base first_word last_word base_labels", want)


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def test_plain_personal_data(spark, tables):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    want = []
    for doc_id, text in rows_of(tables, "documents", "doc_id", "text"):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, fits)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if fits(m.group())]
        counts = Counter(s[3] for s in spans)
        want.append((doc_id, *(counts[k] for k in kinds), digest(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)))))
    same(queries.personal_data_spans(spark, tables), "doc_id n_email n_ip n_card n_phone base_sha256", want)


def test_sizes_of_shards(spark, tables):
    want = [(d, len((t or "").encode())) for d, t in rows_of(tables, "documents", "doc_id", "text")]
    same(queries.sharded_documents(spark, tables), "doc_id n_bytes", want)


def test_near_duplicate_classes_hold_all_links(spark, tables):
    sets = defaultdict(list)
    for doc_id, text in rows_of(tables, "documents", "doc_id", "text"):
        found = words(text)
        if doc_id is not None and found:
            sets[doc_id].append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))})
    classes = dict(map(tuple, queries.near_duplicates_of_documents(spark, tables).collect()))
    flat = sorted(((len(s), d, s) for d, several in sets.items() for s in several), key=lambda x: x[:2])
    missed = linked = 0
    for k, (size, a, x) in enumerate(flat):
        for other, b, y in flat[k + 1 :]:
            if size < 0.8 * other:
                break
            if len(x & y) >= 0.8 * len(x | y):
                linked += 1
                missed += classes[a] != classes[b]
    assert linked and missed <= 0.01 * linked
