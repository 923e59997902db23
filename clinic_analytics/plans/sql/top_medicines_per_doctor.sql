-- The five medicines each doctor ordered most, ties at the cut kept.
WITH units AS (
  SELECT o.doc_id, om.medicine, count(*) AS units
  FROM order_medicine om JOIN med_order o ON om.order_id = o.order_id
  WHERE o.doc_id IS NOT NULL AND om.medicine IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT doc_id, medicine, units,
         CAST(1 + (SELECT count(*) FROM units u2 WHERE u2.doc_id = u.doc_id AND u2.units > u.units) AS INTEGER) AS rank
  FROM units u
)
SELECT * FROM ranked WHERE rank <= 5
