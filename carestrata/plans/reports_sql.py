"""Reference SQL (DuckDB dialect) for the profiling reports and the SQL sanity queries.

The reports over the member feature table and the training table start from the claims SQL of
those tables, so each constant states the whole computation from the raw tables.
"""

from __future__ import annotations

from carestrata.plans.claims_sql import MEMBER_FEATURES_SQL, TRAINING_TABLE_SQL, _date

_FLAGS = ["diabetes", "chf", "copd", "stroke", "cancer", "renal_disease"]
_N_FLAGS = " + ".join(f"coalesce({f}, 0)" for f in _FLAGS)

CHRONIC_PREVALENCE_SQL = f"""
WITH f AS ({MEMBER_FEATURES_SQL})
{" UNION ALL ".join(
    f"SELECT '{x}' AS flag, CAST(count(*) FILTER (WHERE {x} = 1) AS BIGINT) AS members_with, "
    f"count(*) FILTER (WHERE {x} = 1) / count(*) AS prevalence FROM f" for x in _FLAGS)}
UNION ALL
SELECT 'any', CAST(count(*) FILTER (WHERE {_N_FLAGS} > 0) AS BIGINT),
       count(*) FILTER (WHERE {_N_FLAGS} > 0) / count(*) FROM f
"""

COMORBIDITY_COUNTS_SQL = f"""
WITH f AS (SELECT CAST({_N_FLAGS} AS BIGINT) AS n_flags FROM ({MEMBER_FEATURES_SQL}))
SELECT n_flags, CAST(count(*) AS BIGINT) AS members, count(*) / (SELECT count(*) FROM f) AS share,
       (SELECT avg(n_flags) FROM f) AS mean_flags
FROM f GROUP BY n_flags
"""

_ZERO_COLUMNS = ["inpatient_visits", "outpatient_visits", "er_visits", "total_visits", "distinct_care_sites",
                 "observation_months", *_FLAGS, "drug_exposures", "distinct_drugs", "drug_eras",
                 "distinct_conditions", "distinct_procedures"]

ZERO_SHARE_SQL = f"""
WITH f AS ({MEMBER_FEATURES_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_share FROM f"
    for c in _ZERO_COLUMNS)}
"""

UTILIZATION_BY_BAND_SQL = f"""
WITH f AS ({MEMBER_FEATURES_SQL})
SELECT age_band, CAST(count(*) AS BIGINT) AS members, avg(total_visits) AS mean_total_visits,
       avg(inpatient_visits) AS mean_inpatient_visits, avg(distinct_conditions) AS mean_distinct_conditions
FROM f GROUP BY age_band
"""

VISIT_TYPE_MIX_SQL = """
SELECT CASE visit_concept_id WHEN 9201 THEN 'Inpatient' WHEN 9202 THEN 'Outpatient' WHEN 9203 THEN 'ER'
            ELSE CAST(visit_concept_id AS VARCHAR) END AS visit_type,
       CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM visit_occurrence) AS share,
       (SELECT count(*) FILTER (WHERE visit_concept_id IN (9201, 9202, 9203)) / count(*) FROM visit_occurrence)
           AS typed_share
FROM visit_occurrence GROUP BY visit_concept_id
"""

# A member's death is their earliest parsed death date; rows of non-members are ignored.
MORTALITY_PROFILE_SQL = f"""
WITH m AS (SELECT person_id, min(year_of_birth) AS yob FROM person WHERE person_id IS NOT NULL GROUP BY person_id),
d AS (SELECT person_id, min({_date("death_date")}) AS dd FROM death GROUP BY person_id),
j AS (SELECT m.person_id, m.yob, d.dd FROM m JOIN d USING (person_id) WHERE d.dd IS NOT NULL)
SELECT CAST(year(dd) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS deaths,
       count(*) / (SELECT count(*) FROM m) AS death_rate,
       avg(year(dd) - yob) AS mean_age_at_death
FROM j GROUP BY year(dd)
"""

LENGTH_OF_STAY_SQL = f"""
WITH v AS (
    SELECT visit_occurrence_id, any_value(person_id) AS person_id,
           any_value({_date("visit_start_date")}) AS s, any_value({_date("visit_end_date")}) AS e
    FROM visit_occurrence WHERE visit_concept_id = 9201 GROUP BY visit_occurrence_id
), stays AS (SELECT person_id, CAST(e - s AS BIGINT) AS los FROM v WHERE s IS NOT NULL AND e IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS stays, CAST(count(DISTINCT person_id) AS BIGINT) AS members,
       CASE WHEN count(DISTINCT person_id) > 0 THEN count(*) / count(DISTINCT person_id) END AS stays_per_member,
       quantile_cont(los, 0.5) AS median_los, avg(los) AS mean_los, max(los) AS max_los
FROM stays
"""

SQL_MEMBER_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT person_id) AS BIGINT) AS members
FROM ({TRAINING_TABLE_SQL})
"""

SQL_CLASS_COUNTS_SQL = f"""
SELECT split, risk_class, CAST(count(*) AS BIGINT) AS members FROM ({TRAINING_TABLE_SQL})
GROUP BY split, risk_class
"""

SQL_BAND_BY_CLASS_SQL = f"""
SELECT age_band, risk_class, CAST(count(*) AS BIGINT) AS members FROM ({TRAINING_TABLE_SQL})
GROUP BY age_band, risk_class
"""

SQL_CHRONIC_BY_CLASS_SQL = f"""
WITH c AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) t(risk_class)),
t AS ({TRAINING_TABLE_SQL})
SELECT c.risk_class, CAST(count(t.person_id) AS BIGINT) AS members, avg(t.chf) AS chf_rate,
       avg(t.diabetes) AS diabetes_rate, avg(t.total_visits) AS mean_visits
FROM c LEFT JOIN t USING (risk_class) GROUP BY c.risk_class
"""

REFERENCE_SQL: dict[str, str] = {
    "chronic_prevalence": CHRONIC_PREVALENCE_SQL,
    "comorbidity_counts": COMORBIDITY_COUNTS_SQL,
    "zero_share": ZERO_SHARE_SQL,
    "utilization_by_band": UTILIZATION_BY_BAND_SQL,
    "visit_type_mix": VISIT_TYPE_MIX_SQL,
    "mortality_profile": MORTALITY_PROFILE_SQL,
    "length_of_stay": LENGTH_OF_STAY_SQL,
    "sql_member_count": SQL_MEMBER_COUNT_SQL,
    "sql_class_counts": SQL_CLASS_COUNTS_SQL,
    "sql_band_by_class": SQL_BAND_BY_CLASS_SQL,
    "sql_chronic_by_class": SQL_CHRONIC_BY_CLASS_SQL,
}
