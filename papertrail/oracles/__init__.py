"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

``_common.sql`` turns the raw tables into the clean inputs (it reads the TOC
XML with regular expressions, independently of the Spark parser); each
``<job>.sql`` file beside it is one job's result over those definitions.
The tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources

COMMON = "_common.sql"


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    here = resources.files(__package__)
    common = here.joinpath(COMMON).read_text(encoding="utf-8")
    out = {}
    for item in here.iterdir():
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[:-4]] = common + "\n" + item.read_text(encoding="utf-8")
    return out
