"""Reference SQL (DuckDB dialect) for the jobs in :mod:`carestrata.plans.care`, over views named after the tables."""

from __future__ import annotations

from carestrata.plans.claims_sql import MEMBERS, _date

_TIMELINE_PARTS = "\nUNION\n".join(
    f"SELECT '{table}' AS event_type, {key} AS event_id, person_id, {_date(date)} AS event_date, "
    f"nullif(trim(CAST({code} AS VARCHAR), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS code FROM {table}"
    for table, key, date, code in (
        ("visit_occurrence", "visit_occurrence_id", "visit_start_date", "visit_concept_id"),
        ("condition_occurrence", "condition_occurrence_id", "condition_start_date", "condition_source_value"),
        ("drug_exposure", "drug_exposure_id", "drug_exposure_start_date", "drug_concept_id"),
        ("drug_era", "drug_era_id", "drug_era_start_date", "drug_concept_id"),
        ("procedure_occurrence", "procedure_occurrence_id", "procedure_date", "procedure_source_value")))

MEMBER_TIMELINE_SQL = f"SELECT * FROM ({_TIMELINE_PARTS}) WHERE event_date IS NOT NULL AND person_id IN ({MEMBERS})"

# Every covered day of every member, then runs of consecutive days.
_PERIODS = f"""
SELECT person_id, {_date('observation_period_start_date')} AS s, {_date('observation_period_end_date')} AS e
FROM observation_period WHERE person_id IN ({MEMBERS})
"""
COVERAGE_SPANS_SQL = f"""
WITH p AS (SELECT * FROM ({_PERIODS}) WHERE e >= s),
days AS (SELECT DISTINCT person_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d FROM p),
runs AS (SELECT person_id, d, d - CAST(row_number() OVER (PARTITION BY person_id ORDER BY d) AS INTEGER) AS run FROM days),
spans AS (SELECT person_id, min(d) AS span_start, max(d) AS span_end FROM runs GROUP BY person_id, run)
SELECT x.person_id, span_start, span_end,
       (SELECT count(*) FROM p WHERE p.person_id = x.person_id AND p.s BETWEEN x.span_start AND x.span_end) AS periods,
       date_diff('day', span_start, span_end) + 1 AS days,
       date_diff('day', lag(span_end) OVER (PARTITION BY x.person_id ORDER BY span_start), span_start) - 1 AS gap_days
FROM spans x
"""

UTILIZATION_PER_THOUSAND_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2008-01-01', DATE '2010-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
c AS (SELECT DISTINCT m.month, p.person_id FROM m JOIN ({_PERIODS}) p
      ON p.e >= p.s AND p.s < m.month + INTERVAL 1 MONTH AND p.e >= m.month),
v AS (SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, date_trunc('month', {_date('visit_start_date')}) AS month FROM visit_occurrence),
d AS (SELECT DISTINCT drug_exposure_id, person_id, date_trunc('month', {_date('drug_exposure_start_date')}) AS month FROM drug_exposure),
n AS (SELECT m.month, (SELECT count(*) FROM c WHERE c.month = m.month) AS members,
             (SELECT count(*) FROM v JOIN c USING (person_id, month) WHERE v.month = m.month) AS visits,
             (SELECT count(*) FROM v JOIN c USING (person_id, month) WHERE v.month = m.month AND visit_concept_id = 9201) AS inpatient_visits,
             (SELECT count(*) FROM d JOIN c USING (person_id, month) WHERE d.month = m.month) AS drug_exposures FROM m)
SELECT *, 1000.0 * visits / nullif(members, 0) AS visits_per_1000, 1000.0 * inpatient_visits / nullif(members, 0) AS inpatient_per_1000,
       1000.0 * drug_exposures / nullif(members, 0) AS drugs_per_1000
FROM n
"""

READMISSIONS_SQL = f"""
WITH stays AS (
    SELECT * FROM (SELECT DISTINCT visit_occurrence_id, person_id, care_site_id, {_date('visit_start_date')} AS s, {_date('visit_end_date')} AS e
                   FROM visit_occurrence WHERE visit_concept_id = 9201) WHERE e >= s
), next AS (
    SELECT a.visit_occurrence_id, a.care_site_id, min(date_diff('day', a.e, b.s)) AS wait
    FROM stays a LEFT JOIN stays b ON a.person_id = b.person_id AND date_diff('day', a.e, b.s) BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT care_site_id, count(*) AS stays, count(wait) AS readmitted, count(wait) / count(*) AS readmission_rate, avg(wait) AS mean_days
FROM next GROUP BY care_site_id
"""
