-- Strings longer than their limit after removing trailing spaces.
SELECT 'person' AS table_name, 'ssn' AS column_name, 11 AS max_length, count(*) FILTER (WHERE length(rtrim(ssn, ' ')) > 11) AS violations FROM person
UNION ALL SELECT 'person', 'address', 100, count(*) FILTER (WHERE length(rtrim(address, ' ')) > 100) FROM person
UNION ALL SELECT 'person', 'name', 20, count(*) FILTER (WHERE length(rtrim(name, ' ')) > 20) FROM person
UNION ALL SELECT 'person', 'surname', 20, count(*) FILTER (WHERE length(rtrim(surname, ' ')) > 20) FROM person
UNION ALL SELECT 'person', 'sex', 1, count(*) FILTER (WHERE length(rtrim(sex, ' ')) > 1) FROM person
UNION ALL SELECT 'medicine', 'name', 50, count(*) FILTER (WHERE length(rtrim(name, ' ')) > 50) FROM medicine
UNION ALL SELECT 'medicine', 'description', 100, count(*) FILTER (WHERE length(rtrim(description, ' ')) > 100) FROM medicine
UNION ALL SELECT 'service', 'name', 20, count(*) FILTER (WHERE length(rtrim(name, ' ')) > 20) FROM service
UNION ALL SELECT 'service', 'description', 100, count(*) FILTER (WHERE length(rtrim(description, ' ')) > 100) FROM service
UNION ALL SELECT 'appointment', 'room', 50, count(*) FILTER (WHERE length(rtrim(room, ' ')) > 50) FROM appointment
