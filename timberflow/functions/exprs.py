"""Column expressions shared by the trade jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments of ISO codes that are not countries: 'XX' and '_X' groupings
# and any code containing a digit.
DEFAULT_EXCLUDED_ISO = ("XX", "_X", r"\d")

ROUGH_WOOD_PREFIX = "4403"


def iso_excluded(col: Column, fragments: Sequence[str]) -> Column:
    """True when ``col`` contains any of the regex ``fragments`` anywhere.

    An empty fragment list excludes nothing (an empty regex would match all).
    """
    if not fragments:
        return F.lit(False)
    return col.rlike("|".join(f"(?:{frag})" for frag in fragments))


def normalized_difference(a: Column, b: Column, on_zero: str = "nan") -> Column:
    """(a - b) / (a + b) with nulls read as 0.

    ``on_zero='nan'`` yields NaN when a + b = 0, so any mean over it is NaN;
    ``on_zero='skip'`` yields null, which averages skip.
    """
    a0 = F.coalesce(a, F.lit(0.0))
    b0 = F.coalesce(b, F.lit(0.0))
    total = a0 + b0
    zero_value = F.lit(float("nan")) if on_zero == "nan" else F.lit(None).cast("double")
    if on_zero not in ("nan", "skip"):
        raise ValueError(f"on_zero must be 'nan' or 'skip', not {on_zero!r}")
    return F.when(total == 0, zero_value).otherwise(F.try_divide(a0 - b0, total))


def period_int(col: Column) -> Column:
    """A 4-digit period string as an integer (null when not a number)."""
    return col.try_cast("int")
