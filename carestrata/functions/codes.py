"""Diagnosis-code prefixes and chronic-condition families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.config import CHRONIC_FAMILIES


def code_prefix(col: str | Column) -> Column:
    """Leading three ASCII digits after optional leading white space, as an integer.

    ``25000``, ``250.00`` and `` 4280`` give 250, 250 and 428; ``0389`` gives 38; V and E codes
    and codes shorter than three digits give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^\s*([0-9]{3})", 1)
    return F.when(digits != "", digits.try_cast("int"))


def code_family(prefix: str | Column, families=CHRONIC_FAMILIES) -> Column:
    """Name of the family whose inclusive prefix range holds ``prefix``; null when none does."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    expr = None
    for name, lo, hi in families:
        cond = p.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
