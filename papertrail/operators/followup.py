"""Follow-up reports built on the reconciliation: reminders, checks on responses, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.text import casefold, join_aligned, strip_ws
from papertrail.operators.registration import NA


def _casefold(c):
    """Comparison key of a name: surrounding white space removed, case folded."""
    return casefold(strip_ws(c))


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def author_outreach_list(papers: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Selected papers with no registered author yet, with e-mails to remind."""
    per_title = (
        reconciled.where(F.col("p_status") == "included")
        .groupBy("conference_id", "tag", "title")
        .agg(
            F.max(F.col("r_status") == "registered").alias("_registered"),
            F.count_if("_from_form").alias("responses"),
        )
    )
    emails = F.transform("authors", lambda a: a["email_address"])
    base = papers.select(
        "conference_id", "tag", "paper_pos", "paper_title", F.get(emails, 0).alias("lead_email"),
        join_aligned(emails).alias("email"), F.coalesce(F.col("paper_title"), F.lit(NA)).alias("title"),
    )
    joined = base.join(per_title, ["conference_id", "tag", "title"], "left")
    return joined.where(~F.coalesce(F.col("_registered"), F.lit(False))).select(
        "conference_id", "tag", "paper_pos", "paper_title", "lead_email", "email",
        F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
    )


def _split_names(registrant):
    return F.split(registrant, r", | and ")


def registrant_author_match(reconciled: DataFrame) -> DataFrame:
    """Does each registered response to a paper name one of the paper's authors?"""
    rows = reconciled.where((F.col("r_status") == "registered") & (F.col("p_status") == "included"))
    names = F.filter(_split_names(F.col("registrant")), lambda n: F.length(n) > 0)
    authors = F.transform(F.split(F.col("author"), ";"), _casefold)
    matched = F.filter(names, lambda n: F.array_contains(authors, _casefold(n)))
    return rows.select(
        "conference_id", "tag", "title", "username", "registrant",
        F.size(names).cast("int").alias("names"),
        F.size(matched).cast("int").alias("matched_names"),
        (F.size(matched) > 0).alias("matches_author"),
    )


def multi_paper_registrants(forms: DataFrame, papers: DataFrame) -> DataFrame:
    """Submitters giving two or more distinct titles within one conference."""
    titles = forms.where(F.col("title").isNotNull()).select("conference_id", "username", "title").distinct()
    known = papers.where(F.col("paper_title").isNotNull()).select(
        "conference_id", F.col("paper_title").alias("title")
    ).distinct().withColumn("_known", F.lit(True))
    return (
        titles.join(known, ["conference_id", "title"], "left")
        .groupBy("conference_id", "username")
        .agg(F.count(F.lit(1)).alias("titles"), F.count_if(F.col("_known").isNotNull()).alias("matched_titles"))
        .where(F.col("titles") >= 2)
    )


def typed_paper_number(form_paper_id) -> F.Column:
    """The paper number as typed: surrounding space and one leading # removed, as an integer."""
    typed = F.regexp_replace(strip_ws(form_paper_id), r"^#", "")
    return F.when(typed.rlike(r"^[+-]?[0-9]+$"), typed.try_cast("int"))


def form_paper_id_mismatch(forms: DataFrame, papers_with_ids: DataFrame) -> DataFrame:
    """Responses whose typed paper number differs from the matched main-track paper's."""
    p = papers_with_ids.where(F.col("paper_id_int").isNotNull() & F.col("paper_title").isNotNull()).select(
        F.col("conference_id").alias("_p_conf"), "paper_title", "paper_pos", "paper_id_int"
    )
    joined = forms.where(F.col("title").isNotNull()).join(
        p, (F.col("conference_id") == F.col("_p_conf")) & (F.col("title") == F.col("paper_title"))
    )
    typed = typed_paper_number(F.col("form_paper_id"))
    return joined.where(typed.isNull() | (typed != F.col("paper_id_int"))).select(
        "conference_id", "paper_pos", "paper_id_int", "form_paper_id", "username", "title"
    )


def late_form_arrivals(forms: DataFrame, conferences: DataFrame) -> DataFrame:
    """Responses submitted after registration closed, repeats shown once."""
    conf = conferences.select("conference_id", "registration_closes")
    joined = forms.where(F.col("submitted_at").isNotNull()).join(conf, "conference_id")
    late = joined.where(F.col("submitted_at") > F.col("registration_closes"))
    hours = (F.unix_micros("submitted_at") - F.unix_micros("registration_closes")) / F.lit(3.6e9)
    return late.select(
        "conference_id", "username", "form_paper_id", "title", "registrant", "submitted_at", "received_at",
        "registration_closes", hours.cast("double").alias("hours_late"),
    ).distinct()


def registration_progress_daily(forms: DataFrame, papers: DataFrame) -> DataFrame:
    """Per conference and submission day: papers first registered that day, and the running total."""
    dated = forms.where(F.col("submitted_at").isNotNull()).withColumn("submission_day", utc_day(F.col("submitted_at")))
    days = dated.select("conference_id", "submission_day").distinct()
    registering = dated.where(F.col("registrant").isNotNull() & F.col("title").isNotNull()).groupBy(
        "conference_id", "title"
    ).agg(F.min("submission_day").alias("first_day"))
    p = papers.where(F.col("paper_title").isNotNull()).select(
        "conference_id", F.col("paper_title").alias("title"), "tag", "paper_pos"
    )
    per_paper = p.join(registering, ["conference_id", "title"])
    new = per_paper.groupBy("conference_id", F.col("first_day").alias("submission_day")).agg(
        F.count(F.lit(1)).alias("new_papers")
    )
    w = Window.partitionBy("conference_id").orderBy("submission_day").rowsBetween(Window.unboundedPreceding, 0)
    out = days.join(new, ["conference_id", "submission_day"], "left").withColumn(
        "new_papers", F.coalesce("new_papers", F.lit(0)).cast("long")
    )
    return out.select(
        "conference_id", "submission_day", "new_papers", F.sum("new_papers").over(w).cast("long").alias("cumulative_papers")
    )


def form_type_crosswalk(reconciled: DataFrame) -> DataFrame:
    """How the form's own paper-type words map to TOC paper types, per conference.

    Counts the responses matched to a selected paper by (form_type, paper_type),
    both as written (``N/A`` where missing), so the chair can see which
    wordings the form uses for each TOC type and spot responses that chose
    the wrong type.
    """
    matched = reconciled.where(F.col("_from_form") & (F.col("p_status") == "included"))
    return matched.groupBy("conference_id", "form_type", "paper_type").agg(F.count(F.lit(1)).alias("responses"))
