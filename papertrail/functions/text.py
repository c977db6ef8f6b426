"""String rules of the publication records, all as built-in Column expressions.

Everything here stays inside the JVM (no Python UDF), so it takes part in
whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the spreadsheet exports mean as "no value". They are the
# default missing-value tokens of pandas' CSV reader, which the rights and
# form exports were written for; an empty cell is missing too.
MISSING_VALUE_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Marker that starts the publisher's trailing notes in a rights title.
TITLE_NOTES_MARKER = "full strip notes"

# Separator between a rights type and the rest of the rights cell.
RIGHTS_TYPE_MARKER = "pdf"

# Any Unicode white space, plus the ASCII separators Python treats as space.
_WS = r"(?U)[\s\x1c-\x1f]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c) -> Column:
    """Null for an empty cell or a missing-value token, compared exactly."""
    c = col_(c)
    return F.when((c == "") | c.isin(*MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(c)


def rstrip_ws(c) -> Column:
    """Remove trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_(c), _WS + r"+\z", "")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), r"\A" + _WS + r"+|" + _WS + r"+\z", "")


def clean_title(raw) -> Column:
    """The join title of a rights row.

    Cut before the first backslash (where the publisher's markup starts), then
    before the notes marker, then strip trailing white space. Empty gives null.
    """
    cut = F.substring_index(col_(raw), "\\", 1)
    cut = F.substring_index(cut, TITLE_NOTES_MARKER, 1)
    return F.nullif(rstrip_ws(cut), F.lit(""))


def rights_type(granted) -> Column:
    """Paper type written in the rights cell: the text before ``pdf``."""
    return rstrip_ws(F.substring_index(col_(granted), RIGHTS_TYPE_MARKER, 1))


def full_name(author: Column) -> Column:
    """First, middle and last name joined by single spaces, skipping null or empty parts."""
    parts = [F.nullif(author[p], F.lit("")) for p in ("first_name", "middle_name", "last_name")]
    return F.concat_ws(" ", *parts)


def join_aligned(values: Column, sep: str = ";") -> Column:
    """Join an array keeping positions: a null element becomes empty text."""
    return F.array_join(values, sep, "")


# Lower-case letters whose case-folded form is another single letter, and those that fold to several.
_FOLDED = {
    c: c.casefold() for c in map(chr, [*range(0x80, 0x2000), *range(0xFB00, 0xFB18)]) if c == c.lower() != c.casefold()
}
_FOLD_ONE = {c: f for c, f in _FOLDED.items() if len(f) == 1}
_FOLD_MANY = {c: f for c, f in _FOLDED.items() if len(f) > 1}


def casefold(c) -> Column:
    """Unicode case folding: equal for texts that differ in case only."""
    low = F.translate(F.lower(col_(c)), "".join(_FOLD_ONE), "".join(_FOLD_ONE.values()))
    many = F.create_map(*(F.lit(x) for pair in _FOLD_MANY.items() for x in pair))
    letters = F.transform(F.split(low, ""), lambda x: F.coalesce(many[x], x))
    return F.when(low.rlike("[" + "".join(_FOLD_MANY) + "]"), F.array_join(letters, "")).otherwise(low)


def title_key(c) -> Column:
    """Loose title key: case folded, outer white space removed, inner runs collapsed."""
    folded = casefold(c)
    return F.regexp_replace(strip_ws(folded), _WS + "+", " ")
