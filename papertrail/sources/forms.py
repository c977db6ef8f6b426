"""Registration form responses: missing values and the form's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrail.functions.text import missing_to_null

FORM_COLUMNS = [
    "conference_id", "submitted_text", "submitted_at", "username", "form_paper_id",
    "title", "form_type", "registrant", "received_at",
]

# Timestamp layouts of the form export: the form's own day-first layout, and
# the ISO layout a few rows carry. Both are read as UTC.
SUBMITTED_FORMATS = ["d/M/yy H:mm", "yyyy-MM-dd HH:mm:ss"]


def parse_submitted(text: Column) -> Column:
    """Read the form timestamp as UTC, whatever the session time zone."""
    utc = F.concat(text, F.lit(" +0000"))
    return F.coalesce(*[F.try_to_timestamp(utc, F.lit(f + " Z")) for f in SUBMITTED_FORMATS])


def scan_registration_forms(registration_forms: DataFrame) -> DataFrame:
    """One row per response (repeats stay) with typed timestamp and nulls."""
    text = missing_to_null("submitted_at")
    return registration_forms.select(
        "conference_id",
        text.alias("submitted_text"),
        parse_submitted(text).alias("submitted_at"),
        *[missing_to_null(c).alias(c) for c in ("username", "form_paper_id", "title", "form_type", "registrant")],
        "received_at",
    )
