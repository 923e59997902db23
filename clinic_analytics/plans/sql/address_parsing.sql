-- Street, city, state and zip parsed from one-line addresses.
WITH s AS (SELECT person_id, address, string_split(address, ', ') AS parts FROM person),
ok AS (
  SELECT *, (address IS NOT NULL AND len(parts) >= 3 AND regexp_full_match(parts[len(parts)], '[A-Z]{2} [0-9]{5}')) AS good FROM s
)
SELECT person_id,
  CASE WHEN good THEN array_to_string(parts[1:len(parts) - 2], ', ') END AS street,
  CASE WHEN good THEN parts[len(parts) - 1] END AS city,
  CASE WHEN good THEN substr(parts[len(parts)], 1, 2) END AS state,
  CASE WHEN good THEN substr(parts[len(parts)], 4, 5) END AS zip
FROM ok
