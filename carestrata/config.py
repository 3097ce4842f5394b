"""Study constants: windows, code families, label and split rules, feature columns.

Every value here is a default; jobs take the dataclass as an argument so a study with other
windows or families reuses the same code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Days in an average month (365.25 / 12); coverage spans are divided by it.
DAYS_PER_MONTH = 30.4375


@dataclass(frozen=True)
class DateWindow:
    """Inclusive calendar window on an event's start date."""

    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class StudyWindows:
    """History year for features, later outcome years for labels, overall claims span."""

    history: DateWindow = DateWindow(dt.date(2008, 1, 1), dt.date(2008, 12, 31))
    outcome: DateWindow = DateWindow(dt.date(2009, 1, 1), dt.date(2010, 12, 31))
    span: DateWindow = DateWindow(dt.date(2008, 1, 1), dt.date(2010, 12, 31))
    # Age is measured in this calendar year.
    reference_year: int = 2008


WINDOWS = StudyWindows()

# Chronic-condition families as inclusive ranges of the three-digit ICD-9 prefix.
CHRONIC_FAMILIES: tuple[tuple[str, int, int], ...] = (
    ("diabetes", 250, 250),
    ("chf", 428, 428),
    ("copd", 491, 496),
    ("stroke", 430, 438),
    ("cancer", 140, 209),
    ("renal_disease", 580, 589),
)
FLAG_COLUMNS: tuple[str, ...] = tuple(name for name, _, _ in CHRONIC_FAMILIES)

# Visit type concept ids.
INPATIENT, OUTPATIENT, ER = 9201, 9202, 9203
VISIT_TYPE_LABELS = {INPATIENT: "Inpatient", OUTPATIENT: "Outpatient", ER: "ER"}

# Gender concept ids and their labels; anything else is "Unknown".
GENDER_LABELS = {8507: "Male", 8532: "Female"}
UNKNOWN_GENDER = "Unknown"
MISSING_STATE = "Missing"

# Risk classes in their fixed order (index 0, 1, 2).
CLASSES: tuple[str, ...] = ("Low", "Medium", "High")

# Outcome score: total_visits + 3 * inpatient_visits + drug_eras over the outcome window.
INPATIENT_WEIGHT = 3
LABEL_RULE_VERSION = (
    "outcome_score_v1: score = total_visits + 3*inpatient_visits + drug_eras over 2009-2010; "
    "rank-based terciles (tie-safe) -> Low/Medium/High"
)


@dataclass(frozen=True)
class SplitSpec:
    """Exact per-class shares; the remainder of each class is the last split."""

    seed: int = 42
    shares: tuple[tuple[str, float], ...] = (("train", 0.4), ("validation", 0.1), ("test", 0.1))
    rest: str = "production"

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.shares) + (self.rest,)

    @property
    def targets(self) -> dict[str, float]:
        out = dict(self.shares)
        out[self.rest] = 1.0 - sum(out.values())
        return out


SPLITS = SplitSpec()

# Member feature table columns, in order.
MEMBER_FEATURE_COLUMNS: tuple[str, ...] = (
    "person_id", "age", "age_band", "gender", "race", "ethnicity", "state",
    "inpatient_visits", "outpatient_visits", "er_visits", "total_visits", "distinct_care_sites",
    "observation_months", *FLAG_COLUMNS,
    "drug_exposures", "distinct_drugs", "drug_eras", "distinct_conditions", "distinct_procedures",
)

# Training table columns, in order.
TRAINING_COLUMNS: tuple[str, ...] = (
    "person_id", "age", "age_band", "gender", "race", "state", "observation_months",
    "inpatient_visits", "outpatient_visits", "total_visits", "distinct_care_sites", *FLAG_COLUMNS,
    "drug_exposures", "distinct_drugs", "drug_eras", "distinct_conditions", "distinct_procedures",
    "risk_class", "split", "label_rule_version",
)

# The 17 numeric model inputs, in order; one-hot groups follow them.
NUMERIC_FEATURES: tuple[str, ...] = (
    "age", "observation_months", "inpatient_visits", "outpatient_visits", "total_visits",
    "distinct_care_sites", *FLAG_COLUMNS,
    "drug_exposures", "distinct_drugs", "drug_eras", "distinct_conditions", "distinct_procedures",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("age_band", "gender", "state")

# Count columns of the member feature table (histograms, event profiles).
COUNT_COLUMNS: tuple[str, ...] = (
    "inpatient_visits", "outpatient_visits", "er_visits", "total_visits", "distinct_care_sites",
    "observation_months", "drug_exposures", "distinct_drugs", "drug_eras", "distinct_conditions",
    "distinct_procedures",
)

# Count and flag columns in table order, inpatient_visits through distinct_procedures.
COUNT_AND_FLAG_COLUMNS: tuple[str, ...] = MEMBER_FEATURE_COLUMNS[7:]

# Features of the class profile and member z-scores.
PROFILE_FEATURES: tuple[str, ...] = (
    "total_visits", "inpatient_visits", "drug_eras", "observation_months", "age", "distinct_conditions",
)

# Features summarised per utilisation tier.
TIER_FEATURES: tuple[str, ...] = (
    "age", "observation_months", "total_visits", "inpatient_visits", "outpatient_visits",
    "distinct_care_sites", "distinct_conditions", "drug_exposures", "drug_eras", "distinct_procedures",
)
