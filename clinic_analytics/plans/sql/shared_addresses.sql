-- Normalised addresses held by two or more people, with the distinct surnames there.
WITH k AS (
  SELECT regexp_replace(trim(lower(address)), '\s+', ' ', 'g') AS address_key, person_id, surname
  FROM person WHERE address IS NOT NULL
)
SELECT address_key, count(DISTINCT person_id) AS persons, count(DISTINCT surname) AS surnames
FROM k GROUP BY address_key HAVING count(DISTINCT person_id) >= 2
