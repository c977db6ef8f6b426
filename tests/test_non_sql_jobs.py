"""Jobs without reference SQL, checked against brute force or their stated bounds."""

import os
from collections import Counter, defaultdict

from papertrail.plans import reports as RP
from papertrail.plans.common import Inputs
from papertrail.plans.registration import Registration


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _key(t):
    return " ".join(t.upper().lower().split())


def test_fuzzy_match_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    r = Registration(spark, root)
    forms = {(x.conference_id, x.title) for x in r.orphans.collect() if x.title != "N/A"}
    papers = [p for p in r.i.papers.select("conference_id", "tag", "paper_pos", "paper_title").collect() if p.paper_title is not None]
    want = set()
    for conf, title in forms:
        for p in papers:
            if p.conference_id == conf:
                d = _levenshtein(_key(title), _key(p.paper_title))
                if d <= 3:
                    want.add((conf, title, p.tag, p.paper_pos, d))
    got = {(x.conference_id, x.form_title, x.tag, x.paper_pos, x.distance) for x in RP.orphan_title_fuzzy_match(spark, root).collect()}
    assert got == want
    near = {(x.conference_id, x.form_title, x.tag, x.paper_pos) for x in RP.title_near_matches(spark, root).collect()}
    assert near == {(c, t, g, p) for c, t, g, p, d in want if _key(t) == _key([q.paper_title for q in papers if q.conference_id == c and q.tag == g and q.paper_pos == p][0])}


def _people(entries):
    """Brute-force people: union-find over signatures linked by e-mail or by name and affiliation."""
    sigs = sorted({(e.email_lc, e.full_name, e.affiliation) for e in entries}, key=repr)
    parent = {s: s for s in sigs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for s in sigs:
        if s[0] is not None:
            by_key[("e", s[0])].append(s)
        if s[1] is not None and s[2] is not None:
            by_key[("n", s[1], s[2])].append(s)
    for group in by_key.values():
        for s in group[1:]:
            parent[find(s)] = find(group[0])
    comps = defaultdict(list)
    for s in sigs:
        comps[find(s)].append(s)
    papers = defaultdict(set)
    for e in entries:
        papers[find((e.email_lc, e.full_name, e.affiliation))].add((e.conference_id, e.tag, e.paper_pos))
    want = {}
    for root_sig, members in comps.items():
        emails = sorted(m[0] for m in members if m[0] is not None)
        if emails:
            pid = emails[0]
        else:
            name, affiliation = min((m[1], m[2] or "") for m in members)
            pid = f"{name}|{affiliation}"
        for m in members:
            want[m] = (pid, len(papers[root_sig]))
    return want, comps, find


def test_identity_clusters_equal_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want, _, _ = _people(Inputs(spark, root).authors.collect())
    got = {(x.email_lc, x.full_name, x.affiliation): (x.person_id, x.papers) for x in RP.author_identity_clusters(spark, root).collect()}
    assert got == want


def test_cross_conference_authors_equal_union_find(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    entries = Inputs(spark, root).authors.collect()
    want_sig, _, find = _people(entries)
    confs, papers = defaultdict(set), defaultdict(set)
    for e in entries:
        pid = want_sig[(e.email_lc, e.full_name, e.affiliation)][0]
        confs[pid].add(e.conference_id)
        papers[pid].add((e.conference_id, e.tag, e.paper_pos))
    want = {pid: (len(c), len(papers[pid])) for pid, c in confs.items() if len(c) >= 2}
    got = {x.person_id: (x.conferences, x.papers) for x in RP.cross_conference_authors(spark, root).collect()}
    assert got == want


def test_author_directory_equals_counting_by_hand(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        entries = Inputs(spark, root).authors.collect()
        people, _, _ = _people(entries)
        of_person = defaultdict(list)
        for e in entries:
            of_person[people[(e.email_lc, e.full_name, e.affiliation)][0]].append(e)

        def usual(values):
            counts = Counter(v for v in values if v)
            return min(counts, key=lambda v: (-counts[v], v)) if counts else None

        want = {
            person: (
                usual(e.full_name for e in own), usual(e.affiliation for e in own),
                usual(e.country for e in own if e.country != "None"), sorted({e.email_lc for e in own if e.email_lc}),
                len({(e.conference_id, e.tag, e.paper_pos) for e in own}), len({e.conference_id for e in own}))
            for person, own in of_person.items()
        }
        got = RP.author_directory(spark, root).collect()
        assert {r.person_id: tuple(r)[1:] for r in got} == want
        assert len(got) == len(want)


def test_approx_distinct_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = defaultdict(set)
    for a in Inputs(spark, root).authors.collect():
        exact[a.conference_id]
        if a.email_lc is not None:
            exact[a.conference_id].add(a.email_lc)
    got = {r.conference_id: r.distinct_authors for r in RP.approx_distinct_authors(spark, root).collect()}
    assert set(got) == set(exact)
    for conf, emails in exact.items():
        assert abs(got[conf] - len(emails)) <= 0.05 * len(emails)


def test_lead_time_percentiles_are_values_with_close_rank(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    from papertrail.operators.estimates import lead_days

    i = Inputs(spark, root)
    values = defaultdict(list)
    for r in lead_days(i.forms, i.t.conferences).collect():
        values[r.conference_id].append(r.days)
    for r in RP.approx_registration_lead_time(spark, root).collect():
        v = sorted(values[r.conference_id])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            exact_rank = max(1, -(-int(q * len(v) * 1000) // 1000))
            ranks = [k + 1 for k, x in enumerate(v) if abs(x - got) < 1e-9]
            assert ranks, "the estimate is one of the values"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(v))


def test_audit_sample_counts_and_values(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    papers = {(p.conference_id, p.tag, p.paper_pos): p for p in Inputs(spark, root).papers.collect()}
    sizes = defaultdict(int)
    for k in papers:
        sizes[k[:2]] += 1
    sample = RP.audit_sample_by_track(spark, root).collect()
    counts = defaultdict(int)
    for s in sample:
        counts[(s.conference_id, s.tag)] += 1
        p = papers[(s.conference_id, s.tag, s.paper_pos)]
        assert (p.paper_title, p.paper_type) == (s.paper_title, s.paper_type)
    assert counts == {t: min(5, n) for t, n in sizes.items()}
    again = RP.audit_sample_by_track(spark, root).collect()
    assert sorted(again) == sorted(sample)


def test_risk_model_beats_majority_on_held_out_conferences(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [r for r in RP.registration_risk_model(spark, root).collect() if r.held_out]
    assert rows
    accuracy = sum(r.at_risk == r.ended_unregistered for r in rows) / len(rows)
    positives = sum(r.ended_unregistered for r in rows) / len(rows)
    assert accuracy > max(positives, 1 - positives)
    assert all(0.0 <= r.risk <= 1.0 for r in rows)


def test_risk_evaluation_counts(spark):
    from papertrail.operators.risk import risk_evaluation

    rows = [(1, True, True, True), (1, True, False, True), (1, False, True, True), (1, False, False, True),
            (2, True, True, False)]
    scores = spark.createDataFrame(rows, "conference_id long, at_risk boolean, ended_unregistered boolean, held_out boolean")
    got = risk_evaluation(scores).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.papers, r.ended_unregistered, r.predicted_at_risk) == (4, 2, 2)
    assert (r.accuracy, r.precision, r.recall) == (0.5, 0.5, 0.5)
