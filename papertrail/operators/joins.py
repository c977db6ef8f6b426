"""Title joins that stay balanced when one title holds a large share of a side.

Reports join on (conference_id, title) with null-safe title equality. Junk
titles (``TBD``, null) can gather a large part of one conference's responses or
rights forms. Adaptive execution splits such a title in an inner join and on
the preserved side of an outer join, but not in a full outer join. So the side
that piles up is always the preserved one, and rows of the other side that
match nothing are added by an anti join against distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_condition(left_conf: str, left_title: str, right_conf: str, right_title: str) -> Column:
    return (F.col(left_conf) == F.col(right_conf)) & F.col(left_title).eqNullSafe(F.col(right_title))


def title_join(
    left: DataFrame, right: DataFrame, left_keys: tuple[str, str], right_keys: tuple[str, str], how: str
) -> DataFrame:
    """``left.join(right, conference and title, how)`` in one form for every size.

    ``right`` is the side that may hold many rows per title (responses, rights
    forms); ``left`` holds few (papers). ``how`` is inner, left, right or full.
    Returns ``left.columns + right.columns``.
    """
    cond = title_condition(*left_keys, *right_keys)
    columns = [*left.columns, *right.columns]
    joined = right.join(left, cond, "left" if how in ("right", "full") else "inner").select(*columns)
    if how in ("inner", "right"):
        return joined
    keys = right.select(*right_keys).distinct()
    return joined.unionByName(left.join(keys, cond, "left_anti"), allowMissingColumns=True).select(*columns)
