"""Declared schemas of the inputs and of the shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

AUTHOR_FIELDS = ["first_name", "middle_name", "last_name", "affiliation", "country", "email_address"]

AUTHOR = T.StructType([T.StructField(n, S) for n in AUTHOR_FIELDS])

# One paper element of a TOC document, narrowed to the fields the reports
# read; other elements of the document are skipped by the parser. A paper may
# carry several <authors> blocks, hence the array.
TOC_PAPER = T.StructType([
    T.StructField("paper_type", S),
    T.StructField("paper_title", S),
    T.StructField("event_tracking_number", S),
    T.StructField("authors", T.ArrayType(T.StructType([T.StructField("author", T.ArrayType(AUTHOR))]))),
])

CORRUPT_COLUMN = "_corrupt_record"

# The whole TOC document, read with its root element as the row.
TOC_DOCUMENT = T.StructType([
    T.StructField("paper", T.ArrayType(TOC_PAPER)),
    T.StructField(CORRUPT_COLUMN, S),
])

AUTHORS = T.ArrayType(AUTHOR)

PAPER_COLUMNS = ["paper_type", "paper_title", "event_tracking_number", "authors"]

CHECK_COLUMNS = [
    "doi_check",
    "template_check",
    "ccs_keyword_check",
    "email_affiliation_check",
    "ref_check",
    "author_header_check",
    "track_title_check",
]

RIGHTS_RECORDS = T.StructType([
    T.StructField("contact_no", T.LongType()),
    T.StructField("conference_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    *[T.StructField(n, S) for n in [
        "title", "author", "email", "rights_granted", "third_party", "aux_material",
        "video_recording", "artistic_images", "govt_employees", "open_access", "doi",
        "authorizer", "statement", "cc_license", "other_copyright",
    ]],
])

REGISTRATION_FORMS = T.StructType([
    T.StructField("conference_id", T.LongType()),
    T.StructField("submitted_at", S),
    T.StructField("username", S),
    T.StructField("form_paper_id", S),
    T.StructField("title", S),
    T.StructField("form_type", S),
    T.StructField("registrant", S),
    T.StructField("received_at", T.TimestampType()),
])

TOC_FILES = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("conference_id", T.LongType()),
    T.StructField("file_path", S),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("xml", S),
])
