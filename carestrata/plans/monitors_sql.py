"""Reference SQL (DuckDB dialect) for the traffic monitors, over views named after the tables.

Timestamps are cast to plain ``TIMESTAMP`` (UTC wall time, with the session time zone set to
UTC) so they compare with Spark's ``TimestampType`` values.
"""

# Captured predictions (status 200 with a prediction, one row per event) with the label of the
# latest-recorded labelled ground-truth row, ties going to the later class.
LABELLED_TRAFFIC_SQL = """
WITH cap AS (
    SELECT event_id, CAST(ts AS TIMESTAMP) AS ts, model_version, person_id, request, predicted_risk,
           proba_low, proba_medium, proba_high
    FROM inference_log
    WHERE status_code = 200 AND predicted_risk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts) = 1
), lab AS (
    SELECT event_id, recorded_at,
           CASE lower(trim(ground_truth.data)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium'
                                                WHEN 'high' THEN 'High' END AS label
    FROM ground_truth
), best AS (
    SELECT event_id, label AS true_class
    FROM lab
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY recorded_at DESC NULLS LAST,
                 CASE label WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END DESC) = 1
)
SELECT cap.*, best.true_class FROM cap JOIN best USING (event_id)
"""

_CLASSES = "(SELECT * FROM (VALUES ('Low'), ('Medium'), ('High')) t(c))"

CONFUSION_MATRIX_SQL = f"""
WITH d AS ({LABELLED_TRAFFIC_SQL}),
g AS (SELECT DISTINCT CAST(model_version AS VARCHAR) AS gv FROM d),
x AS (SELECT CAST(model_version AS VARCHAR) AS gv, true_class, predicted_risk, count(*) AS n
      FROM d GROUP BY ALL)
SELECT g.gv AS group_value, t.c AS true_class, p.c AS predicted_class, CAST(coalesce(x.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN {_CLASSES} t CROSS JOIN {_CLASSES} p
LEFT JOIN x ON x.gv IS NOT DISTINCT FROM g.gv AND x.true_class = t.c AND x.predicted_risk = p.c
"""

PER_CLASS_METRICS_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
pc AS (
    SELECT group_value, k.c AS class,
           CAST(sum(CASE WHEN true_class = k.c AND predicted_class = k.c THEN count ELSE 0 END) AS DOUBLE) AS tp,
           CAST(sum(CASE WHEN predicted_class = k.c THEN count ELSE 0 END) AS DOUBLE) AS pr,
           CAST(sum(CASE WHEN true_class = k.c THEN count ELSE 0 END) AS DOUBLE) AS su
    FROM cm CROSS JOIN {_CLASSES} k
    GROUP BY group_value, k.c
), pr AS (
    SELECT *, CASE WHEN pr > 0 THEN tp / pr ELSE 0.0 END AS p, CASE WHEN su > 0 THEN tp / su ELSE 0.0 END AS r
    FROM pc
)
SELECT group_value, class, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1, CAST(su AS BIGINT) AS support
FROM pr
"""

SUMMARY_METRICS_SQL = f"""
WITH m AS ({PER_CLASS_METRICS_SQL}),
cm AS ({CONFUSION_MATRIX_SQL}),
n AS (SELECT group_value, sum(count) AS n, sum(CASE WHEN true_class = predicted_class THEN count ELSE 0 END) AS hits
      FROM cm GROUP BY group_value)
SELECT n.group_value, CAST(n.n AS BIGINT) AS n,
       CASE WHEN n.n > 0 THEN CAST(n.hits AS DOUBLE) / n.n ELSE 0.0 END AS accuracy,
       (SELECT avg(f1) FROM m WHERE m.group_value IS NOT DISTINCT FROM n.group_value) AS macro_f1,
       (SELECT recall FROM m WHERE m.group_value IS NOT DISTINCT FROM n.group_value AND m.class = 'High')
           AS high_recall
FROM n
"""

LOG_LOSS_SQL = f"""
WITH d AS ({LABELLED_TRAFFIC_SQL})
SELECT CAST(model_version AS VARCHAR) AS group_value, CAST(count(*) AS BIGINT) AS n,
       avg(-ln(greatest(CASE true_class WHEN 'Low' THEN proba_low WHEN 'Medium' THEN proba_medium
                                         ELSE proba_high END, 1e-15))) AS log_loss
FROM d GROUP BY 1
"""

LABEL_AGREEMENT_SQL = f"""
WITH d AS ({LABELLED_TRAFFIC_SQL})
SELECT CAST(model_version AS VARCHAR) AS group_value, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE predicted_risk = true_class) AS BIGINT) AS agreements,
       count(*) FILTER (WHERE predicted_risk = true_class) / count(*) AS agreement_rate
FROM d GROUP BY 1
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE predicted_risk = true_class) AS BIGINT),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_risk = true_class) / count(*) END
FROM d
"""

# Five-minute windows aligned to the epoch; repeated rows of an event count once.
TRAFFIC_WINDOWS_SQL = """
WITH d AS (
    SELECT * FROM inference_log
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts) = 1
)
SELECT CAST(time_bucket(INTERVAL 300 SECONDS, ts) AS TIMESTAMP) AS window_start,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status_code <> 200) AS BIGINT) AS errors,
       avg(latency_us) AS mean_latency_us
FROM d GROUP BY 1
"""

THRESHOLD_ALARMS_SQL = f"""
WITH w AS ({TRAFFIC_WINDOWS_SQL})
SELECT window_start, 'errors' AS alarm, CAST(errors AS DOUBLE) AS value FROM w WHERE errors >= 1
UNION ALL
SELECT window_start, 'latency' AS alarm, mean_latency_us AS value FROM w WHERE mean_latency_us >= 30000
"""

REFERENCE_SQL: dict[str, str] = {
    "ground_truth_join": LABELLED_TRAFFIC_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "per_class_metrics": PER_CLASS_METRICS_SQL,
    "summary_metrics": SUMMARY_METRICS_SQL,
    "log_loss": LOG_LOSS_SQL,
    "label_agreement": LABEL_AGREEMENT_SQL,
    "traffic_windows": TRAFFIC_WINDOWS_SQL,
    "threshold_alarms": THRESHOLD_ALARMS_SQL,
}
