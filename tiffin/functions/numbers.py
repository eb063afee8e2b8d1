"""Number expressions: reading amounts stored as text, exact ratios and rounding.

Money is summed in decimal so results never depend on partitioning or
summation order; report doubles are rounded from the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.text import strip_space
from tiffin.schemas import MONEY

WIDE = "decimal(38,10)"


def read_number(text: Column) -> Column:
    """The finite decimal value of text (edge white space allowed), else null.

    The cast already ignores ASCII white space at the edges; the Unicode
    strip (a regular expression) runs only for the rare text it rejects.
    """
    return F.coalesce(text.try_cast(WIDE), strip_space(text).try_cast(WIDE))


def read_money(text: Column) -> Column:
    return read_number(text).try_cast(MONEY)


def read_count(text: Column) -> Column:
    """Integer value of numeric text, truncated toward zero ('2.7' gives 2)."""
    return read_number(text).try_cast("int")


def is_bad_money(text: Column) -> Column:
    """True when text is present but is not an amount that a money column holds ('' is bad)."""
    return text.isNotNull() & read_money(text).isNull()


def is_bad_count(text: Column) -> Column:
    """True when text is present but is not a number that a count column holds ('' is bad)."""
    return text.isNotNull() & read_count(text).isNull()


def round_even(col: Column, places: int = 2) -> Column:
    """Half-even rounding of an exact decimal, returned as a double."""
    return F.bround(col, places).cast("double")


def round_up(col: Column, places: int = 2) -> Column:
    """Half-up rounding of an exact decimal (a receipt's ``toFixed``)."""
    return F.round(col, places)
