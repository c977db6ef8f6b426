"""Registration risk: which selected papers are likely to end without a registered author.

Features of each paper are taken as of a cutoff some weeks before its
conference starts, using only responses submitted by then; the label is
whether the paper ended with no named response at all. A logistic regression
(Spark ML) is trained on the papers of part of the conferences and scored on
every paper; conferences are split by a hash of their id, so the held-out
papers belong to conferences the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "responses_so_far", "named_so_far", "authors", "has_lead_email", "is_main", "conference_named_share",
]


def paper_features(papers: DataFrame, forms: DataFrame, conferences: DataFrame, weeks_before: int = 4) -> DataFrame:
    """One row per selected paper with features at the cutoff and the final outcome."""
    conf = conferences.select(
        "conference_id", "starts_on",
        (F.unix_date("starts_on").cast("long") * 86400 - weeks_before * 7 * 86400).alias("_cutoff_s"),
    )
    titled = forms.where(F.col("title").isNotNull()).join(conf, "conference_id")
    named = F.col("registrant").isNotNull()
    early = F.col("submitted_at").isNotNull() & (F.unix_seconds("submitted_at") <= F.col("_cutoff_s"))
    per_title = titled.groupBy("conference_id", "title").agg(
        F.count_if(early).alias("responses_so_far"),
        F.count_if(early & named).alias("named_so_far"),
        F.count_if(named).alias("_named_total"),
    )
    p = papers.select(
        "conference_id", "tag", "paper_pos", "paper_title",
        F.size("authors").cast("double").alias("authors"),
        F.get(F.transform("authors", lambda a: a["email_address"]), 0).isNotNull().cast("double").alias("has_lead_email"),
        (F.col("tag") == "main").cast("double").alias("is_main"),
    ).join(conf, "conference_id", "left")
    joined = p.join(
        per_title, (p["conference_id"] == per_title["conference_id"]) & (F.col("paper_title") == F.col("title")), "left"
    ).drop(per_title["conference_id"])
    filled = joined.select(
        "conference_id", "tag", "paper_pos", "paper_title", "authors", "has_lead_email", "is_main",
        F.coalesce("responses_so_far", F.lit(0)).cast("double").alias("responses_so_far"),
        F.coalesce("named_so_far", F.lit(0)).cast("double").alias("named_so_far"),
        (F.coalesce("_named_total", F.lit(0)) == 0).cast("double").alias("label"),
    )
    share = filled.groupBy("conference_id").agg(
        F.avg((F.col("named_so_far") > 0).cast("double")).alias("conference_named_share")
    )
    return filled.join(share, "conference_id")


def holdout(df: DataFrame, test_share: float = 0.3, seed: int = 11) -> F.Column:
    """True for rows of held-out conferences (by a seeded hash of the conference id)."""
    return F.pmod(F.xxhash64(F.lit(seed), "conference_id"), F.lit(1000)) < int(test_share * 1000)


def risk_scores(features: DataFrame, test_share: float = 0.3, seed: int = 11) -> DataFrame:
    """Train on the training conferences and score every paper.

    Returns the paper key, ``risk`` (probability of ending unregistered),
    ``at_risk`` (risk above one half), ``held_out`` and the final ``label``.
    """
    df = features.withColumn("held_out", holdout(features, test_share, seed))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(df.where(~F.col("held_out")))
    scored = model.transform(df)
    risk = vector_to_array("probability")[1]
    return scored.select(
        "conference_id", "tag", "paper_pos", "paper_title", risk.alias("risk"),
        (risk > 0.5).alias("at_risk"), "held_out", F.col("label").cast("boolean").alias("ended_unregistered"),
    )


def risk_evaluation(scores: DataFrame) -> DataFrame:
    """Held-out quality of the risk scores, per held-out conference.

    ``accuracy`` compares ``at_risk`` with the outcome; ``precision`` and
    ``recall`` are for the at-risk class (null when undefined).
    """
    held = scores.where("held_out")
    hit = F.col("at_risk") & F.col("ended_unregistered")
    return held.groupBy("conference_id").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count_if("ended_unregistered").alias("ended_unregistered"),
        F.count_if("at_risk").alias("predicted_at_risk"),
        F.avg((F.col("at_risk") == F.col("ended_unregistered")).cast("double")).alias("accuracy"),
        (F.count_if(hit) / F.nullif(F.count_if("at_risk"), F.lit(0))).alias("precision"),
        (F.count_if(hit) / F.nullif(F.count_if("ended_unregistered"), F.lit(0))).alias("recall"),
    )
