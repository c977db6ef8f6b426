"""Reviewers' check sheets: the current saved row per paper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papertrail.schemas import CHECK_COLUMNS

SHEET_COLUMNS = ["conference_id", "paper_id", "title", "doi", *CHECK_COLUMNS, "reviewer", "saved_at"]
SHEET_KEY = ["conference_id", "title", "doi"]


def latest_save(saves: DataFrame) -> DataFrame:
    """Per (conference, title, doi), nulls equal, the latest save.

    Ties on saved_at go to the greatest reviewer, then the greatest paper_id
    (nulls lowest). Grouping treats null keys as one group, which is the rule.
    """
    order = F.struct(
        "saved_at",
        F.col("reviewer").isNotNull(), "reviewer",
        F.col("paper_id").isNotNull(), "paper_id",
    )
    payload = F.struct(*[c for c in SHEET_COLUMNS if c not in SHEET_KEY])
    return (
        saves.groupBy(*SHEET_KEY)
        .agg(F.max_by(payload, order).alias("s"))
        .select(*SHEET_KEY, "s.*")
        .select(*SHEET_COLUMNS)
    )


def check_sheet_upsert(check_sheets: DataFrame) -> DataFrame:
    return latest_save(check_sheets.select(*SHEET_COLUMNS))


def merge_saves(current: DataFrame | None, saves: DataFrame) -> DataFrame:
    """Merge new saves into the current sheet; order and repeats do not matter."""
    stacked = saves.select(*SHEET_COLUMNS)
    if current is not None:
        stacked = current.select(*SHEET_COLUMNS).unionByName(stacked)
    return latest_save(stacked)
