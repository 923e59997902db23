WITH note AS (
    SELECT report_id, list_transform(regexp_extract_all(results_of_consultation, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM report
),
total AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM note),
hit AS (
    SELECT report_id, t.term, len(words) AS length, len(list_filter(words, lambda w: w = t.term)) AS f
    FROM note, (VALUES ('chest'), ('tightness'), ('fever')) t(term) WHERE list_contains(words, t.term)
),
known AS (SELECT term, count(*) AS d FROM hit GROUP BY 1),
scored AS (
    SELECT report_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM hit JOIN known USING (term), total GROUP BY 1
)
SELECT row_number() OVER (ORDER BY score DESC, report_id)::INT AS position, report_id, score
FROM scored ORDER BY score DESC, report_id LIMIT 20
