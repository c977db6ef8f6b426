"""Column helpers shared by the readers and the reports."""

from papertrail.functions.text import (
    MISSING_VALUE_TOKENS,
    clean_title,
    full_name,
    join_aligned,
    missing_to_null,
    rights_type,
    rstrip_ws,
    strip_ws,
    title_key,
)
