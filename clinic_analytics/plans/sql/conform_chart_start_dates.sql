-- Typed chart start dates with rejection marks.
WITH parsed AS (
  SELECT chart_id, start_date AS raw,
    CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM medical_chart
)
SELECT chart_id, raw AS start_date_raw, d AS start_date, (raw IS NOT NULL AND d IS NULL) AS rejected FROM parsed
