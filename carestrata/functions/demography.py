"""Member attributes derived from the person table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.config import GENDER_LABELS, UNKNOWN_GENDER


def age_band(age: str | Column) -> Column:
    """Right-closed age bands: <=64 '<65', 65-74, 75-84, >=85 '85+'; null age gives null."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a <= 64, "<65")
        .when(a <= 74, "65-74")
        .when(a <= 84, "75-84")
        .when(a.isNotNull(), "85+")
    )


def gender_label(concept: str | Column) -> Column:
    """Gender concept id to label; any other value or null is 'Unknown'."""
    c = F.col(concept) if isinstance(concept, str) else concept
    expr = None
    for code, label in GENDER_LABELS.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr.otherwise(UNKNOWN_GENDER)
