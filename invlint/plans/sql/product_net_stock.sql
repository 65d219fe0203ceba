-- Per product id of the stock lines: lines, net quantity, quantity at active locations, negative lines.
WITH q AS (
  SELECT il.product_id,
         CASE WHEN il.quantity_on_hand IS NULL THEN NULL
              ELSE COALESCE(TRY_CAST(regexp_extract(il.quantity_on_hand, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0)
         END AS v,
         EXISTS (SELECT 1 FROM locations l WHERE l.location_id = il.location_id AND l.is_active = 1) AS active
  FROM inventory_lines il WHERE il.product_id IS NOT NULL
)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS line_count, SUM(v) AS net_quantity,
       SUM(v) FILTER (WHERE active) AS active_quantity,
       CAST(COUNT(*) FILTER (WHERE v < 0) AS BIGINT) AS negative_lines
FROM q GROUP BY product_id
