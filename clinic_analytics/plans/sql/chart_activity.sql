-- Notes, first and last note time and distinct doctors per chart.
SELECT c.chart_id, count(r.report_id) AS reports, min(r.create_time) AS first_report, max(r.create_time) AS last_report,
       count(DISTINCT r.doctor_id) AS doctors
FROM medical_chart c LEFT JOIN report r ON r.chart_id = c.chart_id GROUP BY c.chart_id
