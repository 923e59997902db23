-- Format checks of id number, names and birth date per person.
SELECT person_id,
  CASE WHEN ssn IS NULL THEN NULL ELSE regexp_full_match(ssn, '9[0-9]{2}-[0-9]{2}-[0-9]{4}') END AS ssn_ok,
  (name IS NOT NULL AND surname IS NOT NULL AND name <> '' AND surname <> ''
   AND NOT regexp_matches(name, '^\s|\s$') AND NOT regexp_matches(surname, '^\s|\s$')) AS name_ok,
  coalesce(date_of_birth > DATE '1900-01-01'
   AND (year(DATE '$as_of') - year(date_of_birth) - CASE WHEN strftime(DATE '$as_of', '%m%d') < strftime(date_of_birth, '%m%d') THEN 1 ELSE 0 END) BETWEEN 0 AND 120, false) AS dob_ok
FROM person
