-- One replayable INSERT statement per person row.
SELECT 'INSERT INTO person (person_id, ssn, address, name, surname, date_of_birth, sex) VALUES ('
  || coalesce(CAST(person_id AS VARCHAR), 'NULL') || ', '
  || coalesce('''' || replace(ssn, '''', '''''') || '''', 'NULL') || ', '
  || coalesce('''' || replace(address, '''', '''''') || '''', 'NULL') || ', '
  || coalesce('''' || replace(name, '''', '''''') || '''', 'NULL') || ', '
  || coalesce('''' || replace(surname, '''', '''''') || '''', 'NULL') || ', '
  || coalesce('''' || strftime(date_of_birth, '%Y-%m-%d') || '''', 'NULL') || ', '
  || coalesce('''' || replace(sex, '''', '''''') || '''', 'NULL') || ');' AS statement
FROM person
