"""Papers that may appear twice: similar titles in two conferences, with an author in common.

Two titles with half of their words in common share one of their rarest words.
Papers therefore meet on an author's address together with a rare title word,
not on the address alone, so an address on very many papers (an office, a
mailing list) does not pair them all. Every pair found is then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import casefold
from papertrail.operators.papers import PAPER_KEY

LEAST_SIMILARITY = 0.5
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def title_words(title: str) -> Column:
    """The distinct words of a title: runs of letters, combining marks and digits, in folded case."""
    return F.array_distinct(F.regexp_extract_all(casefold(title), F.lit(WORD), F.lit(0)))


def _paper(prefix: str) -> Column:
    return F.struct(*PAPER_KEY).alias(prefix)


def similar_titles_of_one_author(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Pairs of papers of different conferences with a common address and a title similarity of at least 0.5.

    Similarity is the share of the words of both titles that are in both. Titles
    without a word have no pairs. The paper of the smaller conference comes first.
    ``papers`` and ``authors`` are used several times and should be written tables.
    """
    worded = papers.select(_paper("paper"), "paper_title", title_words("paper_title").alias("words")).where(F.size("words") > 0)
    addresses = authors.where("email_lc <> ''").groupBy(_paper("paper")).agg(F.collect_set("email_lc").alias("emails"))
    known = worded.join(addresses, "paper")

    words = known.select("paper", F.explode("words").alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("n"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n", "word")))
    rarest = words.join(frequency, "word").groupBy("paper").agg(by_rarity.alias("ranked")).select(
        "paper", F.size("ranked").alias("size"), F.explode(F.expr("slice(ranked, 1, size(ranked) div 2 + 1)")).alias("rare"))
    keys = rarest.select("paper", "size", F.col("rare.word").alias("word")).join(
        known.select("paper", F.explode("emails").alias("email")), "paper")

    first = keys.select("email", "word", F.col("paper").alias("first"), F.col("size").alias("first_size"))
    second = keys.select("email", "word", F.col("paper").alias("second"), F.col("size").alias("second_size"))
    smaller, larger = F.least("first_size", "second_size"), F.greatest("first_size", "second_size")
    candidates = (
        first.join(second, ["email", "word"])
        .where((F.col("first.conference_id") < F.col("second.conference_id")) & (smaller >= LEAST_SIMILARITY * larger))
        .select("first", "second").distinct()
    )

    def side(name: str) -> DataFrame:
        return known.select(*[F.col(c).alias(name if c == "paper" else f"{name}_{c}") for c in known.columns])

    pairs = candidates.join(side("first"), "first").join(side("second"), "second")
    common = F.size(F.array_intersect("first_words", "second_words"))
    similarity = common / (F.size("first_words") + F.size("second_words") - common)
    shared = F.size(F.array_intersect("first_emails", "second_emails")).cast("long")
    columns = [
        column for name in ("first", "second")
        for column in (*[F.col(f"{name}.{c}").alias(f"{name}_{c}") for c in PAPER_KEY], F.col(f"{name}_paper_title").alias(f"{name}_title"))
    ]
    return pairs.select(*columns, shared.alias("shared_authors"), similarity.alias("similarity")).where(
        F.col("similarity") >= LEAST_SIMILARITY)
