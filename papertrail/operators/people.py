"""What authors need to know or are known by: reminders of open tasks, and the author directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.operators.identity import person_of_entries
from papertrail.operators.papers import PAPER_KEY

# A blocker that the publisher settles, not the authors.
NOT_FOR_AUTHORS = "no_doi"


def open_tasks(readiness: DataFrame) -> DataFrame:
    """The papers that need something from their authors, with their sorted ``tasks``."""
    tasks = F.array_sort(F.filter("blockers", lambda b: b != NOT_FOR_AUTHORS))
    return readiness.select(*PAPER_KEY, "paper_title", tasks.alias("tasks")).where(F.size("tasks") > 0)


def _addresses(authors: DataFrame) -> DataFrame:
    """The distinct addresses of each paper's authors."""
    return authors.where("email_lc <> ''").select(*PAPER_KEY, "email_lc").distinct()


def author_reminders(tasks: DataFrame, authors: DataFrame) -> DataFrame:
    """One reminder per conference and address, listing all its papers with tasks in order of track and position."""
    paper = F.struct("tag", "paper_pos", "paper_title", "tasks")
    return tasks.join(_addresses(authors), PAPER_KEY).groupBy("conference_id", "email_lc").agg(
        F.array_sort(F.collect_list(paper)).alias("papers"))


def unreachable_papers(tasks: DataFrame, authors: DataFrame) -> DataFrame:
    """Papers with tasks none of whose authors has an address."""
    return tasks.join(_addresses(authors), PAPER_KEY, "left_anti")


def author_directory(authors: DataFrame) -> DataFrame:
    """One entry per person: the usual name, affiliation and country, all addresses, and counts.

    The usual value is the one in most of the person's author entries, of equally
    frequent ones the smallest. Empty values and the country ``None`` don't count.
    Values are counted before they meet in one row, so a person with very many
    entries never gathers in one task.
    """
    entries = person_of_entries(authors)
    country = F.when(F.col("country") != "None", F.col("country"))
    fields = {"full_name": F.col("full_name"), "affiliation": F.col("affiliation"), "country": country, "email": F.col("email_lc")}
    values = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in fields.items()])
    counts = (
        entries.select("person_id", F.explode(values).alias("v")).where("v.value <> ''")
        .groupBy("person_id", "v.field", "v.value").agg(F.count("*").alias("n"))
    )

    def usual(field):
        order = F.when(F.col("field") == field, F.struct(-F.col("n"), "value"))
        return F.min_by("value", order).alias(field)

    emails = F.array_sort(F.collect_list(F.when(F.col("field") == "email", F.col("value"))))
    known = counts.groupBy("person_id").agg(usual("full_name"), usual("affiliation"), usual("country"), emails.alias("emails"))
    papers = entries.select("person_id", *PAPER_KEY).distinct().groupBy("person_id").agg(
        F.count("*").alias("papers"), F.count_distinct("conference_id").alias("conferences"))
    # An entry without any name or address has a null person_id.
    joined = papers.join(known.withColumnRenamed("person_id", "_person"), F.col("person_id").eqNullSafe(F.col("_person")), "left")
    no_emails = F.array().cast("array<string>")
    return joined.select(
        "person_id", "full_name", "affiliation", "country", F.coalesce("emails", no_emails).alias("emails"), "papers", "conferences")
