-- People whose name or surname, but not both, starts with M or L.
SELECT person_id, name, surname
FROM person
WHERE name IS NOT NULL AND surname IS NOT NULL
  AND ((name LIKE 'M%' OR name LIKE 'L%') <> (surname LIKE 'M%' OR surname LIKE 'L%'))
