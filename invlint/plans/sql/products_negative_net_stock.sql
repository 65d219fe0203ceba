-- Known products whose stock over lines at known locations nets below zero.
WITH q AS (
  SELECT il.product_id,
         CASE WHEN il.quantity_on_hand IS NULL THEN NULL
              ELSE COALESCE(TRY_CAST(regexp_extract(il.quantity_on_hand, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0)
         END AS v
  FROM inventory_lines il
  WHERE EXISTS (SELECT 1 FROM locations l WHERE l.location_id = il.location_id)
)
SELECT p.product_id, p.name, p.sku, SUM(q.v) AS net_quantity, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(COUNT(*) FILTER (WHERE q.v < 0) AS BIGINT) AS negative_lines
FROM products p JOIN q ON q.product_id = p.product_id
GROUP BY p.product_id, p.name, p.sku
HAVING SUM(q.v) < 0
