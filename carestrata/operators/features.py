"""Per-member features from the person table and the dated event tables.

Every aggregate follows the same shape: prune the event table to the columns it needs, parse
the start date and apply the optional window, aggregate by ``person_id`` (partial aggregation
runs before the shuffle, so a member holding a third of all rows costs one row per map task),
then left-join the one-row-per-member results onto the member spine and zero-fill.  Events of
people outside the spine drop out in that join, after aggregation, so raw event rows are never
joined.  Distinct counts run on de-duplicated (member, value) pairs rather than with several
``countDistinct`` columns in one aggregate, which would multiply the input with an ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.config import (
    CHRONIC_FAMILIES,
    ER,
    FLAG_COLUMNS,
    INPATIENT,
    INPATIENT_WEIGHT,
    MEMBER_FEATURE_COLUMNS,
    MISSING_STATE,
    OUTPATIENT,
    WINDOWS,
    DateWindow,
)
from carestrata.functions import (
    age_band,
    code_family,
    code_prefix,
    gender_label,
    in_window,
    parse_date_text,
    period_months,
)

LONG = "long"


def members(person: DataFrame) -> DataFrame:
    """Distinct member keys; repeated person rows are copies and give one member."""
    return person.select("person_id").where(F.col("person_id").isNotNull()).distinct()


def demographics(person: DataFrame, locations: DataFrame, reference_year: int = WINDOWS.reference_year) -> DataFrame:
    """age, age_band, gender, race, ethnicity and state for every member.

    ``locations`` is a small dimension; Spark broadcasts it when its size estimate is under the
    broadcast threshold and shuffles otherwise, so no hint is forced here.
    """
    p = (
        person.select("person_id", "gender_concept_id", "year_of_birth", "race_source_value",
                      "ethnicity_source_value", "location_id")
        .where(F.col("person_id").isNotNull())
        .dropDuplicates(["person_id"])
    )
    loc = locations.select("location_id", "state").dropDuplicates(["location_id"])
    age = (F.lit(reference_year) - F.col("year_of_birth")).cast(LONG)
    return (
        p.join(loc, "location_id", "left")
        .select(
            "person_id",
            age.alias("age"),
            age_band(age).alias("age_band"),
            gender_label("gender_concept_id").alias("gender"),
            F.col("race_source_value").cast("int").alias("race"),
            F.col("ethnicity_source_value").cast("int").alias("ethnicity"),
            F.coalesce(F.col("state"), F.lit(MISSING_STATE)).alias("state"),
        )
    )


def _zero_fill(spine: DataFrame, parts: list[DataFrame], columns: list[str]) -> DataFrame:
    out = spine
    for part in parts:
        out = out.join(part, "person_id", "left")
    return out.fillna(0, subset=columns).select(*spine.columns, *[F.col(c).cast(LONG) for c in columns])


def visit_counts(visits: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Visit counts by type and distinct care sites per person_id (people with visits only).

    A visit is a distinct ``visit_occurrence_id``: repeated rows are exact copies, so the first
    aggregate collapses them and keeps the visit's type and site.
    """
    v = visits.select("person_id", "visit_occurrence_id", "visit_concept_id", "care_site_id",
                      parse_date_text("visit_start_date").alias("start"))
    if window is not None:
        v = v.where(in_window("start", window))
    per_visit = v.groupBy("person_id", "visit_occurrence_id").agg(
        F.max("visit_concept_id").alias("visit_concept_id"), F.max("care_site_id").alias("care_site_id"))
    t = F.col("visit_concept_id")
    return per_visit.groupBy("person_id").agg(
        F.count_if(t == INPATIENT).alias("inpatient_visits"),
        F.count_if(t == OUTPATIENT).alias("outpatient_visits"),
        F.count_if(t == ER).alias("er_visits"),
        F.count(F.lit(1)).alias("total_visits"),
        F.countDistinct("care_site_id").alias("distinct_care_sites"),
    )


VISIT_COLUMNS = ["inpatient_visits", "outpatient_visits", "er_visits", "total_visits", "distinct_care_sites"]


def visit_features(spine: DataFrame, visits: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Visits by type and distinct care sites per member, 0 for members without visits."""
    return _zero_fill(spine.select("person_id"), [visit_counts(visits, window)], VISIT_COLUMNS)


def _period_dates(periods: DataFrame) -> DataFrame:
    return periods.select(
        "person_id",
        parse_date_text("observation_period_start_date").alias("start"),
        parse_date_text("observation_period_end_date").alias("end"),
    )


def observation_months(spine: DataFrame, periods: DataFrame, clip: DateWindow | None = None,
                       name: str = "observation_months") -> DataFrame:
    """Sum over a member's periods of round(max(days, 0) / 30.4375), each period rounded alone.

    With ``clip`` both ends are first clipped to the window (history months).  Periods with a
    null or invalid date add 0; overlapping periods are not merged.
    """
    per = _period_dates(periods).select(
        "person_id", period_months(F.col("start"), F.col("end"), clip).alias("m"))
    agg = per.groupBy("person_id").agg(F.sum("m").alias(name))
    return _zero_fill(spine.select("person_id"), [agg], [name])


def history_months(spine: DataFrame, periods: DataFrame, window: DateWindow = WINDOWS.history) -> DataFrame:
    """Observed months inside the history window, periods clipped to it."""
    return observation_months(spine, periods, clip=window, name="history_months")


def condition_flags(conditions: DataFrame, window: DateWindow | None = None, families=CHRONIC_FAMILIES) -> DataFrame:
    """Chronic-family flags and distinct codes per person_id (people with codes only).

    The (member, code) pairs are made distinct first, so the code prefix and family are
    computed once per pair rather than once per claim line.
    """
    c = conditions.select("person_id", "condition_source_value",
                          parse_date_text("condition_start_date").alias("start"))
    if window is not None:
        c = c.where(in_window("start", window))
    pairs = c.where(F.col("condition_source_value").isNotNull()).select(
        "person_id", F.col("condition_source_value").alias("code")).distinct()
    fam = code_family(code_prefix("code"), families)
    names = [n for n, _, _ in families]
    return pairs.withColumn("family", fam).groupBy("person_id").agg(
        *[F.max(F.when(F.col("family") == n, 1).otherwise(0)).cast(LONG).alias(n) for n in names],
        F.count(F.lit(1)).alias("distinct_conditions"),
    )


def condition_features(spine: DataFrame, conditions: DataFrame, window: DateWindow | None = None,
                       families=CHRONIC_FAMILIES) -> DataFrame:
    """Six chronic-family flags and distinct diagnosis codes per member, 0 without rows."""
    names = [n for n, _, _ in families]
    return _zero_fill(spine.select("person_id"), [condition_flags(conditions, window, families)],
                      names + ["distinct_conditions"])


def exposure_counts(exposures: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Distinct exposures and distinct drugs per person_id.

    An exposure id names one drug (repeated rows are copies), so distinct exposures per
    (member, drug) summed over drugs is the member's distinct exposures; one shuffle key at a
    time and no ``Expand``.
    """
    e = exposures.select("person_id", "drug_exposure_id", "drug_concept_id",
                         parse_date_text("drug_exposure_start_date").alias("start"))
    if window is not None:
        e = e.where(in_window("start", window))
    per_drug = (e.select("person_id", "drug_concept_id", "drug_exposure_id").distinct()
                .groupBy("person_id", "drug_concept_id").agg(F.count(F.lit(1)).alias("n")))
    return per_drug.groupBy("person_id").agg(
        F.sum("n").cast(LONG).alias("drug_exposures"), F.count(F.lit(1)).alias("distinct_drugs"))


def era_counts(eras: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Drug era rows per person_id."""
    r = eras.select("person_id", parse_date_text("drug_era_start_date").alias("start"))
    if window is not None:
        r = r.where(in_window("start", window))
    return r.groupBy("person_id").agg(F.count(F.lit(1)).alias("drug_eras"))


PHARMACY_COLUMNS = ["drug_exposures", "distinct_drugs", "drug_eras"]


def pharmacy_features(spine: DataFrame, exposures: DataFrame, eras: DataFrame,
                      window: DateWindow | None = None) -> DataFrame:
    """Drug exposures, distinct drugs and drug eras per member; each side may be missing."""
    return _zero_fill(spine.select("person_id"), [exposure_counts(exposures, window), era_counts(eras, window)],
                      PHARMACY_COLUMNS)


def procedure_counts(procedures: DataFrame, window: DateWindow | None = None) -> DataFrame:
    p = procedures.select("person_id", "procedure_source_value", parse_date_text("procedure_date").alias("d"))
    if window is not None:
        p = p.where(in_window("d", window))
    return p.groupBy("person_id").agg(F.countDistinct("procedure_source_value").alias("distinct_procedures"))


def procedure_features(spine: DataFrame, procedures: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Distinct procedure codes (exact text, leading zeros kept) per member."""
    return _zero_fill(spine.select("person_id"), [procedure_counts(procedures, window)], ["distinct_procedures"])


def code_families(conditions: DataFrame, families=CHRONIC_FAMILIES) -> DataFrame:
    """Every distinct raw diagnosis code with its numeric prefix, family and row count."""
    by_code = (conditions.where(F.col("condition_source_value").isNotNull())
               .groupBy(F.col("condition_source_value").alias("code")).agg(F.count(F.lit(1)).alias("rows")))
    return by_code.select("code", code_prefix("code").alias("prefix"),
                          code_family(code_prefix("code"), families).alias("family"), "rows")


def member_features(t: dict[str, DataFrame], reference_year: int = WINDOWS.reference_year) -> DataFrame:
    """The all-time member feature table: one row per member, 24 columns, no nulls in counts."""
    spine = demographics(t["person"], t["locations"], reference_year)
    parts = [
        visit_counts(t["visit_occurrence"]),
        _period_dates(t["observation_period"])
        .select("person_id", period_months(F.col("start"), F.col("end")).alias("m"))
        .groupBy("person_id").agg(F.sum("m").alias("observation_months")),
        condition_flags(t["condition_occurrence"]),
        exposure_counts(t["drug_exposure"]),
        era_counts(t["drug_era"]),
        procedure_counts(t["procedure_occurrence"]),
    ]
    counts = [c for c in MEMBER_FEATURE_COLUMNS if c not in spine.columns]
    return _zero_fill(spine, parts, counts).select(*MEMBER_FEATURE_COLUMNS)


def outcome_scores(cohort: DataFrame, visits: DataFrame, eras: DataFrame,
                   window: DateWindow = WINDOWS.outcome, eras_require_visit: bool = False) -> DataFrame:
    """Outcome-window utilisation score per cohort member: visits + 3 * inpatient + eras.

    With ``eras_require_visit`` a member without an outcome visit scores 0 even with eras.
    """
    v = visit_counts(visits, window).select("person_id", "total_visits", "inpatient_visits")
    scored = _zero_fill(cohort.select("person_id"), [v, era_counts(eras, window)],
                        ["total_visits", "inpatient_visits", "drug_eras"])
    score = F.col("total_visits") + INPATIENT_WEIGHT * F.col("inpatient_visits") + F.col("drug_eras")
    if eras_require_visit:
        score = F.when(F.col("total_visits") > 0, score).otherwise(F.lit(0))
    return scored.withColumn("score", score.cast(LONG))


def flag_count(flags=FLAG_COLUMNS):
    """Number of flags set, as a column expression."""
    expr = F.lit(0)
    for f in flags:
        expr = expr + F.coalesce(F.col(f), F.lit(0))
    return expr.cast(LONG)
