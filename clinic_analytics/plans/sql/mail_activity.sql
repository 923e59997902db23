SELECT person_id, month, count(*) FILTER (sent) AS sent, count(*) FILTER (NOT sent) AS received
FROM (
    SELECT sender AS person_id, date_trunc('month', write_time)::DATE AS month, true AS sent FROM mail
    UNION ALL SELECT reciever, date_trunc('month', write_time)::DATE, false FROM mail
)
WHERE person_id IN (SELECT person_id FROM staff) GROUP BY 1, 2
