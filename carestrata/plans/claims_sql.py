"""Reference SQL (DuckDB dialect) for the claims jobs, over views named after the raw tables.

Each constant states, in plain SQL, what the matching job in :mod:`carestrata.plans.claims`
returns; the tests run both and compare.  Shared fragments (date parsing, code prefixes, the
cohort) are composed into the constants once, at import.
"""

from __future__ import annotations


def _date(c: str) -> str:
    """Trimmed ISO or compact date text to DATE; anything else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d') "
            f"WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') THEN try_strptime(trim({c}), '%Y%m%d') END)::DATE")


def _prefix(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^\\s*[0-9]{{3}}') "
            f"THEN CAST(regexp_extract({c}, '^\\s*([0-9]{{3}})', 1) AS INTEGER) END)")


def _family(p: str) -> str:
    return (f"(CASE WHEN {p} = 250 THEN 'diabetes' WHEN {p} = 428 THEN 'chf' "
            f"WHEN {p} BETWEEN 491 AND 496 THEN 'copd' WHEN {p} BETWEEN 430 AND 438 THEN 'stroke' "
            f"WHEN {p} BETWEEN 140 AND 209 THEN 'cancer' WHEN {p} BETWEEN 580 AND 589 THEN 'renal_disease' END)")


def _win(d: str, window: tuple[str, str] | None) -> str:
    if window is None:
        return "TRUE"
    return f"{d} BETWEEN DATE '{window[0]}' AND DATE '{window[1]}'"


HISTORY = ("2008-01-01", "2008-12-31")
OUTCOME = ("2009-01-01", "2010-12-31")
SPAN = ("2008-01-01", "2010-12-31")

MEMBERS = "SELECT DISTINCT person_id FROM person WHERE person_id IS NOT NULL"

DEMOGRAPHICS_SQL = f"""
WITH p AS (
  SELECT DISTINCT person_id, gender_concept_id, year_of_birth, race_source_value, ethnicity_source_value,
         location_id
  FROM person WHERE person_id IS NOT NULL
), a AS (
  SELECT p.*, CAST(2008 - year_of_birth AS BIGINT) AS age, l.state AS loc_state
  FROM p LEFT JOIN locations l ON l.location_id = p.location_id
)
SELECT person_id, age,
       CASE WHEN age <= 64 THEN '<65' WHEN age <= 74 THEN '65-74' WHEN age <= 84 THEN '75-84'
            WHEN age IS NOT NULL THEN '85+' END AS age_band,
       CASE WHEN gender_concept_id = 8507 THEN 'Male' WHEN gender_concept_id = 8532 THEN 'Female'
            ELSE 'Unknown' END AS gender,
       CAST(race_source_value AS INTEGER) AS race, CAST(ethnicity_source_value AS INTEGER) AS ethnicity,
       coalesce(loc_state, 'Missing') AS state
FROM a
"""


def _visit_agg(window) -> str:
    return f"""
  SELECT person_id,
         count(*) FILTER (WHERE visit_concept_id = 9201) AS inpatient_visits,
         count(*) FILTER (WHERE visit_concept_id = 9202) AS outpatient_visits,
         count(*) FILTER (WHERE visit_concept_id = 9203) AS er_visits,
         count(*) AS total_visits,
         count(DISTINCT care_site_id) AS distinct_care_sites
  FROM (SELECT DISTINCT visit_occurrence_id, person_id, visit_concept_id, care_site_id
        FROM visit_occurrence WHERE {_win(_date('visit_start_date'), window)})
  GROUP BY person_id"""


def _cond_agg(window) -> str:
    fam = _family(_prefix("code"))
    return f"""
  SELECT person_id,
         max(CASE WHEN fam = 'diabetes' THEN 1 ELSE 0 END) AS diabetes,
         max(CASE WHEN fam = 'chf' THEN 1 ELSE 0 END) AS chf,
         max(CASE WHEN fam = 'copd' THEN 1 ELSE 0 END) AS copd,
         max(CASE WHEN fam = 'stroke' THEN 1 ELSE 0 END) AS stroke,
         max(CASE WHEN fam = 'cancer' THEN 1 ELSE 0 END) AS cancer,
         max(CASE WHEN fam = 'renal_disease' THEN 1 ELSE 0 END) AS renal_disease,
         count(*) AS distinct_conditions
  FROM (SELECT person_id, code, {fam} AS fam
        FROM (SELECT DISTINCT person_id, condition_source_value AS code FROM condition_occurrence
              WHERE condition_source_value IS NOT NULL AND {_win(_date('condition_start_date'), window)}))
  GROUP BY person_id"""


def _exposure_agg(window) -> str:
    return f"""
  SELECT person_id, count(DISTINCT drug_exposure_id) AS drug_exposures,
         count(DISTINCT drug_concept_id) AS distinct_drugs
  FROM drug_exposure WHERE {_win(_date('drug_exposure_start_date'), window)} GROUP BY person_id"""


def _era_agg(window) -> str:
    return f"""
  SELECT person_id, count(*) AS drug_eras
  FROM drug_era WHERE {_win(_date('drug_era_start_date'), window)} GROUP BY person_id"""


def _proc_agg(window) -> str:
    return f"""
  SELECT person_id, count(DISTINCT procedure_source_value) AS distinct_procedures
  FROM procedure_occurrence WHERE {_win(_date('procedure_date'), window)} GROUP BY person_id"""


def _months_agg(clip) -> str:
    s, e = _date("observation_period_start_date"), _date("observation_period_end_date")
    if clip is None:
        days = f"(e - s)"
    else:
        days = f"(least(e, DATE '{clip[1]}') - greatest(s, DATE '{clip[0]}'))"
    return f"""
  SELECT person_id,
         sum(CASE WHEN s IS NOT NULL AND e IS NOT NULL
                  THEN CAST(round(greatest({days}, 0) / 30.4375) AS BIGINT) ELSE 0 END) AS months
  FROM (SELECT person_id, {s} AS s, {e} AS e FROM observation_period)
  GROUP BY person_id"""


def _zero(cols: list[str], alias: str) -> str:
    return ", ".join(f"CAST(coalesce({alias}.{c}, 0) AS BIGINT) AS {c}" for c in cols)


_VISIT_COLS = ["inpatient_visits", "outpatient_visits", "er_visits", "total_visits", "distinct_care_sites"]
_FLAGS = ["diabetes", "chf", "copd", "stroke", "cancer", "renal_disease"]

VISIT_FEATURES_SQL = f"""
WITH m AS ({MEMBERS}), a AS ({_visit_agg(None)})
SELECT m.person_id, {_zero(_VISIT_COLS, 'a')} FROM m LEFT JOIN a USING (person_id)
"""

OBSERVATION_MONTHS_SQL = f"""
WITH m AS ({MEMBERS}), a AS ({_months_agg(None)})
SELECT m.person_id, CAST(coalesce(a.months, 0) AS BIGINT) AS observation_months FROM m LEFT JOIN a USING (person_id)
"""

HISTORY_MONTHS_SQL = f"""
WITH m AS ({MEMBERS}), a AS ({_months_agg(HISTORY)})
SELECT m.person_id, CAST(coalesce(a.months, 0) AS BIGINT) AS history_months FROM m LEFT JOIN a USING (person_id)
"""

CONDITION_FEATURES_SQL = f"""
WITH m AS ({MEMBERS}), a AS ({_cond_agg(None)})
SELECT m.person_id, {_zero(_FLAGS + ['distinct_conditions'], 'a')} FROM m LEFT JOIN a USING (person_id)
"""

PHARMACY_FEATURES_SQL = f"""
WITH m AS ({MEMBERS}), x AS ({_exposure_agg(None)}), r AS ({_era_agg(None)})
SELECT m.person_id, {_zero(['drug_exposures', 'distinct_drugs'], 'x')}, {_zero(['drug_eras'], 'r')}
FROM m LEFT JOIN x USING (person_id) LEFT JOIN r USING (person_id)
"""

PROCEDURE_FEATURES_SQL = f"""
WITH m AS ({MEMBERS}), a AS ({_proc_agg(None)})
SELECT m.person_id, {_zero(['distinct_procedures'], 'a')} FROM m LEFT JOIN a USING (person_id)
"""

CONDITION_CODE_FAMILIES_SQL = f"""
SELECT code, {_prefix('code')} AS prefix, {_family(_prefix('code'))} AS family, rows
FROM (SELECT condition_source_value AS code, count(*) AS rows FROM condition_occurrence
      WHERE condition_source_value IS NOT NULL GROUP BY 1)
"""

ELIGIBLE_MEMBERS_SQL = f"""
SELECT person_id FROM ({MEMBERS})
WHERE person_id IN (
  SELECT person_id FROM observation_period
  WHERE {_date('observation_period_start_date')} <= DATE '2008-12-31'
    AND {_date('observation_period_end_date')} >= DATE '2009-01-01')
"""

CENSORED_COHORT_SQL = f"""
SELECT person_id FROM ({ELIGIBLE_MEMBERS_SQL})
WHERE person_id NOT IN (
  SELECT person_id FROM death WHERE {_date('death_date')} <= DATE '2010-12-31' AND person_id IS NOT NULL)
"""

OUTCOME_SCORES_SQL = f"""
WITH c AS ({CENSORED_COHORT_SQL}), v AS ({_visit_agg(OUTCOME)}), r AS ({_era_agg(OUTCOME)}),
s AS (
  SELECT c.person_id, {_zero(['total_visits', 'inpatient_visits'], 'v')}, {_zero(['drug_eras'], 'r')}
  FROM c LEFT JOIN v USING (person_id) LEFT JOIN r USING (person_id))
SELECT person_id, total_visits, inpatient_visits, drug_eras,
       CAST(total_visits + 3 * inpatient_visits + drug_eras AS BIGINT) AS score
FROM s
"""

RISK_LABELS_SQL = f"""
WITH s AS ({OUTCOME_SCORES_SQL}),
h AS (SELECT score, count(*) AS ties FROM s GROUP BY score),
r AS (SELECT score, ties,
             coalesce(sum(ties) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM h),
n AS (SELECT count(*) AS n FROM s)
SELECT s.person_id, s.score,
       CASE WHEN 3 * (2 * r.below + r.ties + 1) <= 2 * n.n THEN 'Low'
            WHEN 3 * (2 * r.below + r.ties + 1) <= 4 * n.n THEN 'Medium' ELSE 'High' END AS risk_class
FROM s JOIN r USING (score) CROSS JOIN n
"""

STRATIFIED_SPLIT_SQL = f"""
WITH l AS ({RISK_LABELS_SQL}),
o AS (
  SELECT person_id, risk_class,
         row_number() OVER (PARTITION BY risk_class ORDER BY md5('42:' || CAST(person_id AS VARCHAR)), person_id) - 1
           AS pos,
         count(*) OVER (PARTITION BY risk_class) AS c
  FROM l)
SELECT person_id, risk_class,
       CASE WHEN pos < round_even(0.4 * c, 0) THEN 'train'
            WHEN pos < round_even(0.4 * c, 0) + round_even(0.1 * c, 0) THEN 'validation'
            WHEN pos < round_even(0.4 * c, 0) + 2 * round_even(0.1 * c, 0) THEN 'test'
            ELSE 'production' END AS split
FROM o
"""

MEMBER_FEATURES_SQL = f"""
WITH d AS ({DEMOGRAPHICS_SQL}), v AS ({_visit_agg(None)}), om AS ({_months_agg(None)}),
c AS ({_cond_agg(None)}), x AS ({_exposure_agg(None)}), r AS ({_era_agg(None)}), pr AS ({_proc_agg(None)})
SELECT d.person_id, d.age, d.age_band, d.gender, d.race, d.ethnicity, d.state,
       {_zero(_VISIT_COLS, 'v')}, CAST(coalesce(om.months, 0) AS BIGINT) AS observation_months,
       {_zero(_FLAGS, 'c')}, {_zero(['drug_exposures', 'distinct_drugs'], 'x')}, {_zero(['drug_eras'], 'r')},
       {_zero(['distinct_conditions'], 'c')}, {_zero(['distinct_procedures'], 'pr')}
FROM d LEFT JOIN v USING (person_id) LEFT JOIN om USING (person_id) LEFT JOIN c USING (person_id)
LEFT JOIN x USING (person_id) LEFT JOIN r USING (person_id) LEFT JOIN pr USING (person_id)
"""

TRAINING_TABLE_SQL = f"""
WITH sp AS ({STRATIFIED_SPLIT_SQL}), d AS ({DEMOGRAPHICS_SQL}), v AS ({_visit_agg(HISTORY)}),
om AS ({_months_agg(HISTORY)}), c AS ({_cond_agg(HISTORY)}), x AS ({_exposure_agg(HISTORY)}),
r AS ({_era_agg(HISTORY)}), pr AS ({_proc_agg(HISTORY)})
SELECT d.person_id, d.age, d.age_band, d.gender, d.race, d.state,
       CAST(coalesce(om.months, 0) AS BIGINT) AS observation_months,
       {_zero(['inpatient_visits', 'outpatient_visits', 'total_visits', 'distinct_care_sites'], 'v')},
       {_zero(_FLAGS, 'c')}, {_zero(['drug_exposures', 'distinct_drugs'], 'x')}, {_zero(['drug_eras'], 'r')},
       {_zero(['distinct_conditions'], 'c')}, {_zero(['distinct_procedures'], 'pr')},
       sp.risk_class, sp.split,
       'outcome_score_v1: score = total_visits + 3*inpatient_visits + drug_eras over 2009-2010; '
       || 'rank-based terciles (tie-safe) -> Low/Medium/High' AS label_rule_version
FROM sp JOIN d USING (person_id) LEFT JOIN v USING (person_id) LEFT JOIN om USING (person_id)
LEFT JOIN c USING (person_id) LEFT JOIN x USING (person_id) LEFT JOIN r USING (person_id)
LEFT JOIN pr USING (person_id)
"""

VISIT_TERCILES_SQL = f"""
WITH mf AS ({MEMBER_FEATURES_SQL}),
q AS (SELECT quantile_cont(total_visits, 1/3) AS e1, quantile_cont(total_visits, 2/3) AS e2 FROM mf)
SELECT person_id, total_visits,
       CASE WHEN total_visits <= e1 THEN 'Low' WHEN total_visits <= e2 THEN 'Medium' ELSE 'High' END AS tercile,
       e1, e2
FROM mf CROSS JOIN q
"""

MEMBERS_WITH_ANY_CONDITION_SQL = f"""
WITH c AS ({CONDITION_FEATURES_SQL})
SELECT person_id, CAST(diabetes + chf + copd + stroke + cancer + renal_disease AS BIGINT) AS n_families
FROM c WHERE diabetes + chf + copd + stroke + cancer + renal_disease > 0
"""


def _audit_part(table: str, col: str) -> str:
    d = _date(col)
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS null_text,
       count(*) FILTER (WHERE {d} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {col} IS NOT NULL AND {d} IS NULL) AS unparseable,
       count(*) FILTER (WHERE {_win(d, SPAN)}) AS in_span,
       count(*) FILTER (WHERE {_win(d, HISTORY)}) AS history,
       count(*) FILTER (WHERE {_win(d, OUTCOME)}) AS outcome
FROM {table}"""


_DATE_COLUMNS = [
    ("observation_period", "observation_period_start_date"), ("observation_period", "observation_period_end_date"),
    ("death", "death_date"), ("visit_occurrence", "visit_start_date"), ("visit_occurrence", "visit_end_date"),
    ("condition_occurrence", "condition_start_date"), ("drug_exposure", "drug_exposure_start_date"),
    ("drug_era", "drug_era_start_date"), ("drug_era", "drug_era_end_date"), ("procedure_occurrence", "procedure_date"),
]

DATE_PARSE_AUDIT_SQL = "\nUNION ALL\n".join(_audit_part(t, c) for t, c in _DATE_COLUMNS)

# The member feature table and training table as views for the reports built on them.
MEMBER_FEATURES_CTE = MEMBER_FEATURES_SQL
TRAINING_TABLE_CTE = TRAINING_TABLE_SQL
