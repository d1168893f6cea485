"""Lenient parsing of free-text numbers, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional fraction; surrounding white space allowed.
_INT_WITH_FRACTION = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# An optional sign and a fraction with no integer digits, such as ".5".
_FRACTION_ONLY = r"^\s*[+-]?\.[0-9]+\s*$"
# An optional sign and digits only.
_WHOLE_INT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_population(text) -> Column:
    """Integer part of a population tag, or NULL.

    ``' 42 '`` -> 42, ``'12.7'`` -> 12, ``'12.'`` -> 12, ``'.5'`` -> 0;
    ``'1e3'``, ``'1,234'``, ``'ca. 500'``, ``''`` and values outside the 32-bit
    range give NULL.  This is what a non-ANSI string-to-int cast does, written
    so that it gives the same answer with ANSI mode on.
    """
    t = _col(text)
    digits = F.regexp_extract(t, _INT_WITH_FRACTION, 1)
    return (
        F.when(t.rlike(_INT_WITH_FRACTION), digits.try_cast("int"))
        .when(t.rlike(_FRACTION_ONLY), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_whole_int(text) -> Column:
    """A whole 32-bit integer with an optional sign after trimming white space,
    else NULL (decimals, words, exponents and out-of-range values included)."""
    t = _col(text)
    return F.when(t.rlike(_WHOLE_INT), F.regexp_extract(t, _WHOLE_INT, 1).try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )
