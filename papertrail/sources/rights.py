"""Publisher's rights export: cleaning, and the current row per rights form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import clean_title, missing_to_null, rights_type

RIGHTS_COLUMNS = ["contact_no", "conference_id", "exported_at", "raw_title", "title", "rights_type", "doi"]


def clean_rights(rights_records: DataFrame) -> DataFrame:
    """One row per delivered rights row (repeats stay) with the join title.

    String cells pass the missing-value rule first; ``title`` is the cleaned
    join title, ``rights_type`` the type written before ``pdf``.
    """
    raw_title = missing_to_null("title")
    return rights_records.select(
        "contact_no",
        "conference_id",
        "exported_at",
        raw_title.alias("raw_title"),
        clean_title(raw_title).alias("title"),
        rights_type(missing_to_null("rights_granted")).alias("rights_type"),
        missing_to_null("doi").alias("doi"),
    )


def latest_per_form(cleaned: DataFrame) -> DataFrame:
    """The current rights table: per contact_no, the row of the latest delivery.

    Rows of one delivery are identical, so ``max_by`` over a struct of all
    columns is deterministic. It is a hash aggregate with a map-side partial
    step, so repeated deliveries collapse before the shuffle and a form
    delivered many times never concentrates in one task's memory.
    """
    payload = F.struct(*[c for c in RIGHTS_COLUMNS if c != "contact_no"])
    return (
        cleaned.groupBy("contact_no")
        .agg(F.max_by(payload, F.col("exported_at")).alias("r"))
        .select("contact_no", "r.*")
        .select(*RIGHTS_COLUMNS)
    )


def merge_deliveries(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert cleaned deliveries into a current rights table.

    The latest ``exported_at`` per contact_no wins whatever the order in which
    batches arrive; applying the same batch twice changes nothing.
    """
    stacked = delivery.select(*RIGHTS_COLUMNS)
    if current is not None:
        stacked = current.select(*RIGHTS_COLUMNS).unionByName(stacked)
    return latest_per_form(stacked)


def rights_upsert(rights_records: DataFrame) -> DataFrame:
    return latest_per_form(clean_rights(rights_records))
