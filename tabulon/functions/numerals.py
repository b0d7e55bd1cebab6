"""Strict parsing of numbers written as text.

Raw inputs hold quantities, prices and weights as text ("16", "8.91", "2.7", "dos", "12,50", "1250 lb").
A value counts only when the whole text is a numeral of the expected shape; everything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: $ would let a line break follow the numeral.
# An optionally signed run of digits.
INTEGER_NUMERAL = r"^[+-]?[0-9]+\z"
# An optionally signed decimal numeral with a dot as separator: "16", "8.91", ".5", "5.".
DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-MM-dd, the day prefix of date-time text.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_numeral(c, to: str = "int") -> Column:
    """The integer written as an optionally signed run of digits; null for any other text or overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_NUMERAL), c.try_cast(to))


def decimal_numeral(c, to: str = "double") -> Column:
    """The number written as a plain decimal numeral with a dot; null for any other text."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMERAL), c.try_cast(to))


def day_prefix(c) -> Column:
    """The date written as yyyy-MM-dd in the first ten characters of a text, else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))
