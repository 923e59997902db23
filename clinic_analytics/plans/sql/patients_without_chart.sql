-- Registered patients with no medical chart.
SELECT person_id FROM patient p WHERE NOT EXISTS (SELECT 1 FROM medical_chart c WHERE c.chart_id = p.person_id)
