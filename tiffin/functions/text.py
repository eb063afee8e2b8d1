"""Text expressions: Unicode-aware stripping and title-casing of item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string (tabs and newlines too).
EDGE_SPACE = r"(?U)^\s+|\s+\z"
# Runs of cased letters (upper, lower or title case) and runs of anything else.
CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
CASED_START = r"^[\p{Lu}\p{Ll}\p{Lt}]"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def title_case(col: Column) -> Column:
    """Title-case item names so that spelling variants group together.

    Every maximal run of cased letters starts upper case and continues
    lower case; digits, apostrophes, hyphens, spaces and uncased scripts
    end a run, so ``chef's special`` becomes ``Chef'S Special`` and
    ``7up can`` becomes ``7Up Can``.  ``initcap`` alone only breaks words
    at spaces, so the string is cut into runs first.
    """
    runs = F.regexp_extract_all(col, F.lit(CASED_RUNS), 0)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(CASED_START), F.initcap(r)).otherwise(r),
    )
    return F.array_join(cased, "")


# Names made only of ASCII letters and inner spaces, with ASCII white space
# at the edges: trimming those and ``initcap`` alone give the exact result.
ASCII_EDGES = " \t\n\r\f\v"
PLAIN_NAME = r"^[ \t\n\r\f\x0B]*[A-Za-z]+( +[A-Za-z]+)*[ \t\n\r\f\x0B]*$"


def clean_item_name(col: Column) -> Column:
    """The grouping name of an item: null becomes '', edges stripped, title-cased.

    Most names are plain ASCII words, for which ``initcap`` gives the same
    result; only the others go through the run-by-run title case.
    """
    name = F.coalesce(col, F.lit(""))
    return F.when(name.rlike(PLAIN_NAME), F.initcap(F.btrim(name, F.lit(ASCII_EDGES)))) \
        .otherwise(title_case(strip_space(name)))


def is_blank(col: Column) -> Column:
    """True for null or empty text (white space alone is not blank)."""
    return col.isNull() | (col == "")

