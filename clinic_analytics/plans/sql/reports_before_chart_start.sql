-- Consultation notes dated before their chart was opened.
WITH starts AS (
  SELECT chart_id,
    CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
         THEN try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d')::DATE END AS start_date
  FROM medical_chart
)
SELECT r.report_id, r.chart_id, r.create_time, s.start_date,
       CAST(s.start_date - r.create_time::DATE AS INTEGER) AS days_before
FROM report r JOIN starts s ON r.chart_id = s.chart_id
WHERE s.start_date IS NOT NULL AND r.create_time::DATE < s.start_date
