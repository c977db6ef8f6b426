"""Histories of records that are delivered again and again: papers over exports, DOIs over rights forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papertrail.functions.text import strip_ws

CONTENT = ["paper_type", "paper_title", "authors"]
PAPER = ["conference_id", "tag", "event_tracking_number"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def paper_history(papers: DataFrame, exports: DataFrame) -> DataFrame:
    """Every version of every paper, with the time it was valid.

    ``exports`` lists the readable exports of each track (``export_id,
    conference_id, tag, exported_at``), ``papers`` their papers. A paper is known by
    its tracking number; of several with one number in an export, the first
    counts. A version lasts while successive exports hold the paper unchanged and
    ends with the track's next export. The windows run over the exports of one
    track and over those of one paper, so no group grows with the corpus.
    """
    track = Window.partitionBy("conference_id", "tag").orderBy("exported_at", "export_id")
    order = exports.distinct().select(
        "export_id", "conference_id", "tag", "exported_at", F.row_number().over(track).alias("place"),
        F.lead("exported_at").over(track).alias("next_at"))
    held = papers.where("event_tracking_number IS NOT NULL").drop("conference_id", "tag").join(order, "export_id")
    held = held.groupBy(*PAPER, "place", "exported_at", "next_at").agg(F.min_by(F.struct(*CONTENT), "paper_pos").alias("content"))
    past = Window.partitionBy(*PAPER).orderBy("place")
    same = (F.lag("place").over(past) == F.col("place") - 1) & F.lag("content").over(past).eqNullSafe(F.col("content"))
    held = held.withColumn("is_new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("is_new").over(past).cast("int"))
    versions = held.groupBy(*PAPER, "version").agg(
        F.min_by("exported_at", "place").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"),
        F.min_by("content", "place").alias("content"))
    return versions.select(*PAPER, "version", "valid_from", "valid_to", "content.*")


def doi_audit(rights: DataFrame) -> DataFrame:
    """Current rights forms whose DOI another paper has too, or whose paper has another DOI as well.

    A form's paper is its conference and title; a form without a title is a
    paper of its own. DOIs are compared from their ``10.`` on, without the case of
    A-Z. Forms are first counted by paper and DOI, so a DOI or title that very many
    forms share is a few counts by the time they meet.
    """
    forms = rights.where(strip_ws("doi") != "")
    text = F.translate(F.col("doi"), UPPER, LOWER)
    text = strip_ws(F.when(F.contains(text, F.lit("10.")), F.substr(text, F.locate("10.", text))).otherwise(text))
    paper = F.when(F.col("title").isNull(), F.struct("conference_id", "contact_no", F.lit("").alias("title"))).otherwise(
        F.struct("conference_id", F.lit(0).cast("long").alias("contact_no"), "title"))
    forms = forms.select("contact_no", "conference_id", "title", "doi", text.alias("key"), paper.alias("paper"))
    pairs = forms.groupBy("paper", "key").agg(F.count("*").alias("own"))
    with_doi = pairs.groupBy("key").agg(F.sum("own").alias("with_doi"))
    of_paper = pairs.groupBy("paper").agg(F.sum("own").alias("of_paper"))
    counts = pairs.join(with_doi, "key").join(of_paper, "paper")
    problems = F.array(
        F.struct(F.lit("shared_doi").alias("problem"), (F.col("with_doi") - F.col("own")).alias("other_forms")),
        F.struct(F.lit("several_dois").alias("problem"), (F.col("of_paper") - F.col("own")).alias("other_forms")))
    found = counts.select("paper", "key", F.explode(F.filter(problems, lambda p: p["other_forms"] > 0)).alias("p"))
    return forms.join(found, ["paper", "key"]).select(
        "contact_no", "p.problem", "conference_id", "title", "doi", "p.other_forms")
