"""How far each conference had come in every week before its start.

Each input row is marked with the weeks in which it was the current one, as bits
of a number. Papers and titles then carry these numbers, so the weeks multiply
neither papers nor responses, and one pass gives all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrail.operators.joins import title_condition

WEEKS = 12
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def _weeks_current(since: str, until: Column | None = None) -> Column:
    """Bit w is set if the row had arrived by w weeks before the start, and its successor had not.

    What arrives at the very moment comes too late for it.
    """
    def weeks(time: Column) -> Column:
        moments = (F.col("_start") - w * WEEK_MICROS for w in range(WEEKS + 1))
        bits = (F.when(F.unix_micros(time) < moment, 1 << w).otherwise(0) for w, moment in enumerate(moments))
        return reduce(Column.bitwiseOR, bits)

    arrived = weeks(F.col(since))
    return arrived if until is None else arrived.bitwiseAND(F.bitwise_not(weeks(until)))


def conference_countdown(
    conferences: DataFrame, exports: DataFrame, papers: DataFrame, rights: DataFrame, forms: DataFrame
) -> DataFrame:
    """Papers, and those with a DOI and a registered author, per conference and week before its start.

    ``exports`` lists the readable exports (``export_id, conference_id, tag,
    exported_at``) and ``papers`` their papers; of each track, the newest export by
    then counts. ``rights`` are all deliveries of rights forms; of each form, the
    latest by then counts. Null titles are equal. The windows run over the exports
    of one track and over the deliveries of one form.
    """
    start = (F.unix_date("starts_on").cast("long") * (WEEK_MICROS // 7)).alias("_start")
    starts = conferences.select("conference_id", start)

    track = Window.partitionBy("conference_id", "tag").orderBy("exported_at", "export_id")
    chosen = exports.withColumn("_next", F.lead("exported_at").over(track)).join(starts, "conference_id")
    chosen = chosen.select("export_id", _weeks_current("exported_at", F.col("_next")).alias("listed")).where("listed > 0")
    papers = papers.select("export_id", "conference_id", "paper_title").join(chosen, "export_id")

    form = Window.partitionBy("contact_no").orderBy("exported_at")
    delivered = rights.select("contact_no", "exported_at", "conference_id", "title", "doi").distinct()
    delivered = delivered.withColumn("_next", F.lead("exported_at").over(form)).where("doi IS NOT NULL").join(starts, "conference_id")
    named = forms.where("registrant IS NOT NULL").join(starts, "conference_id")
    facts = delivered.select(
        F.col("conference_id").alias("_conf"), F.col("title").alias("_title"),
        _weeks_current("exported_at", F.col("_next")).alias("doi"), F.lit(0).alias("registered")
    ).unionByName(named.select(
        F.col("conference_id").alias("_conf"), F.col("title").alias("_title"),
        F.lit(0).alias("doi"), _weeks_current("received_at").alias("registered")))
    facts = facts.groupBy("_conf", "_title").agg(F.bit_or("doi").alias("doi"), F.bit_or("registered").alias("registered"))

    known = papers.join(facts, title_condition("conference_id", "paper_title", "_conf", "_title"), "left")
    kinds = known.groupBy(
        "conference_id", "listed", F.coalesce("doi", F.lit(0)).alias("doi"), F.coalesce("registered", F.lit(0)).alias("registered")
    ).agg(F.count("*").alias("n"))

    week = F.explode(F.sequence(F.lit(WEEKS), F.lit(0))).alias("weeks_before")
    columns = {
        "papers": F.col("listed"),
        "with_doi": F.col("listed").bitwiseAND(F.col("doi")),
        "registered": F.col("listed").bitwiseAND(F.col("registered")),
        "complete": F.col("listed").bitwiseAND(F.col("doi")).bitwiseAND(F.col("registered")),
    }
    masks = kinds.select("conference_id", "n", *[c.alias(name) for name, c in columns.items()])
    counts = masks.select("*", week).groupBy("conference_id", "weeks_before").agg(
        *[F.sum(F.when(F.getbit(name, F.col("weeks_before")) == 1, F.col("n"))).alias(name) for name in columns])
    return conferences.select("conference_id", week).join(counts, ["conference_id", "weeks_before"], "left").select(
        "conference_id", "weeks_before", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])
