"""Reminders, double publications and the countdown on small invented rows."""

import datetime as dt

from papertrail.operators.countdown import conference_countdown
from papertrail.operators.double_publications import similar_titles_of_one_author
from papertrail.operators.people import author_reminders, open_tasks, unreachable_papers

PAPER = "conference_id long, tag string, paper_pos int"


def test_titles_are_compared_by_words_in_folded_case(spark):
    titles = [
        (1, "Große Straße: a survey"), (2, "SURVEY, a GROSSE strasse!"), (3, "Grosse Netze"), (3, None), (4, "..."),
        (5, "ΟΔΟΣ ılık"), (6, "οδος ILIK"), (7, "οδοσ ılık"), (8, "one two three"), (9, "one two three four five six"), (9, "one two three four five six seven")]
    papers = spark.createDataFrame([(c, "main", i, t) for i, (c, t) in enumerate(titles)], f"{PAPER}, paper_title string")
    authors = spark.createDataFrame([(c, "main", i, e) for i, (c, _) in enumerate(titles) for e in ("a@x", "a@x", None, "")], f"{PAPER}, email_lc string")
    rows = similar_titles_of_one_author(papers, authors).collect()
    assert sorted((r.first_paper_pos, r.second_paper_pos, r.shared_authors, round(r.similarity, 3)) for r in rows) == [
        (0, 1, 1, 1.0), (5, 7, 1, 1.0), (8, 9, 1, 0.5)]
    assert similar_titles_of_one_author(papers, authors.where("false")).count() == 0


def test_an_address_on_many_papers_pairs_only_similar_titles(spark):
    papers = spark.range(3000).selectExpr(
        "id % 50 as conference_id", "'main' as tag", "cast(id as int) as paper_pos",
        "concat('the art of topic', id div 2, ' and method', id div 2, ' with tool', id div 2, ' in place', id div 2) as paper_title")
    authors = papers.selectExpr("conference_id", "tag", "paper_pos", "'office@x' as email_lc")
    rows = similar_titles_of_one_author(papers, authors)
    assert rows.count() == 1500
    assert rows.where("similarity < 1").count() == 0


def test_reminders_name_each_paper_once_and_leave_out_the_publishers_tasks(spark):
    readiness = spark.createDataFrame(
        [(1, "main", 2, "B", ["no_rights", "no_doi"]), (1, "demo", 9, None, ["not_registered", "failed_check"]),
         (1, "main", 3, "C", ["no_doi"]), (1, "main", 4, "D", ["no_rights"])],
        f"{PAPER}, paper_title string, blockers array<string>")
    authors = spark.createDataFrame(
        [(1, "main", 2, "a@x"), (1, "main", 2, "a@x"), (1, "demo", 9, "a@x"), (1, "main", 3, "b@x"), (1, "main", 4, ""), (1, "main", 4, None)],
        f"{PAPER}, email_lc string")
    tasks = open_tasks(readiness)
    [row] = author_reminders(tasks, authors).collect()
    assert row.email_lc == "a@x"
    assert [tuple(p) for p in row.papers] == [("demo", 9, None, ["failed_check", "not_registered"]), ("main", 2, "B", ["no_rights"])]
    assert [r.paper_title for r in unreachable_papers(tasks, authors).collect()] == ["D"]


def test_countdown_counts_what_had_arrived_before_each_moment(spark):
    def day(n, hour=0):
        return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)

    conferences = spark.createDataFrame([(1, day(70).date()), (2, day(70).date())], "conference_id long, starts_on date")
    exports = spark.createDataFrame([(10, 1, "main", day(0)), (11, 1, "main", day(56))], "export_id long, conference_id long, tag string, exported_at timestamp")
    papers = spark.createDataFrame([(10, 1, "A"), (10, 1, None), (11, 1, "A")], "export_id long, conference_id long, paper_title string")
    rights = spark.createDataFrame(
        [(5, day(7, 1), 1, "A", "10.1/a"), (5, day(7, 1), 1, "A", "10.1/a"), (5, day(21), 1, "A", None), (6, day(28), 1, None, "10.1/b")],
        "contact_no long, exported_at timestamp, conference_id long, title string, doi string")
    forms = spark.createDataFrame([(1, None, "Ada", day(35)), (1, "A", None, day(1))], "conference_id long, title string, registrant string, received_at timestamp")
    rows = conference_countdown(conferences, exports, papers, rights, forms).orderBy("conference_id", "weeks_before").collect()
    got = {r.weeks_before: tuple(r)[2:] for r in rows if r.conference_id == 1}
    # The first export arrives ten weeks before the start, at the very moment of that count.
    assert got == {
        12: (0, 0, 0, 0), 11: (0, 0, 0, 0), 10: (0, 0, 0, 0), 9: (2, 0, 0, 0), 8: (2, 1, 0, 0), 7: (2, 1, 0, 0), 6: (2, 0, 0, 0),
        5: (2, 1, 0, 0), 4: (2, 1, 1, 1), 3: (2, 1, 1, 1), 2: (2, 1, 1, 1), 1: (1, 0, 0, 0), 0: (1, 0, 0, 0)}
    assert [tuple(r)[2:] for r in rows if r.conference_id == 2] == [(0, 0, 0, 0)] * 13
